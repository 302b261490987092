"""Connected components of the bipartite user-movie rating graph.

Labels are propagated by alternating minimum steps over the distinct
(user, movie) edges: each user takes the smallest label of its movies, then
each movie the smallest label of its users. Every step is a join with a
one-row-per-node label table and a grouped minimum, so no node's edges are
ever collected in one place. After each round, every movie's label takes
the label of its label (pointer jumping), which shortens long chains to a
logarithmic number of rounds. The loop runs until no label changes, and
the label tables are checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(edges: DataFrame, user: str = "user_id", movie: str = "movie_id") -> DataFrame:
    """(user, component) where component is the smallest movie id reachable
    from the user."""
    edges = edges.select(user, movie).distinct().persist()
    movie_labels = edges.select(movie).distinct().select(movie, F.col(movie).alias("label")).checkpoint()
    while True:
        user_labels = (
            edges.join(movie_labels, movie).groupBy(user).agg(F.min("label").alias("label")).checkpoint()
        )
        propagated = edges.join(user_labels, user).groupBy(movie).agg(F.min("label").alias("label"))
        targets = propagated.select(F.col(movie).alias("_target"), F.col("label").alias("_jump"))
        updated = (
            propagated.join(targets, propagated["label"] == targets["_target"], "left")
            .select(movie, F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = (
            updated.join(movie_labels.withColumnRenamed("label", "_old"), movie)
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        movie_labels = updated
        if changed == 0:
            break
    edges.unpersist()
    return user_labels.withColumnRenamed("label", "component")
