"""Models fitted to the loaded ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.best_items import best_unseen_items
from marquee.operators.graph import bipartite_components
from marquee.plans.warehouse import Warehouse
from marquee.workspace import saved

BIAS_LAMBDA = 10.0
BIAS_TOLERANCE = 1e-9


def rating_graph_components(w: Warehouse) -> DataFrame:
    """Per rating user: the smallest movie id of its connected component and
    the component's numbers of users and movies."""
    edges = saved(w.ratings.select("user_id", "movie_id").distinct(), "edges")
    labels = bipartite_components(edges)
    movie_labels = edges.join(labels, "user_id").select("movie_id", "component").distinct()
    sizes_u = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_users"))
    sizes_m = movie_labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_movies"))
    return labels.join(sizes_u, "component").join(sizes_m, "component").select(
        "user_id", "component", "component_users", "component_movies"
    )


def movie_baseline_scores(w: Warehouse, lam: float = BIAS_LAMBDA, tol: float = BIAS_TOLERANCE) -> DataFrame:
    """Global mean plus regularised user and movie offsets.

    Minimises sum (score - mu - b_u - b_m)^2 + lam * (sum b_u^2 + sum b_m^2).
    Given the movie offsets, each user offset has a closed form. Put into the
    movies' equations, it leaves a linear system in the movie offsets alone,
    which conjugate gradients solve with one pass over the ratings per step.
    Ratings are reduced to (user, movie, count, sum) cells once. Steps continue
    until no movie offset would move by more than ``tol`` if it were fitted
    again to the users'.
    """
    cells = saved(
        w.ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").cast("double").alias("s")), "cells"
    )
    mu = cells.select(F.sum("s") / F.sum("n")).first()[0] or 0.0

    def per_movie(user_values: DataFrame) -> DataFrame:
        """Each movie's sum of its raters' values, times their ratings of it."""
        return (
            cells.join(user_values.hint("shuffle_hash"), "user_id")
            .groupBy("movie_id")
            .agg(F.sum(F.col("n") * F.col("value")).alias("pulled"), F.sum("n").alias("ratings"), F.sum("s").alias("s"))
        )

    alone = cells.groupBy("user_id").agg(((F.sum("s") - F.sum("n") * mu) / (F.sum("n") + lam)).alias("value"))
    weight = F.col("ratings") + F.lit(lam)
    # b_m: offset so far; left: what its equation lacks; way: next direction.
    state = per_movie(alone).select(
        "movie_id", "ratings", F.lit(0.0).alias("b_m"), (F.col("s") - F.col("ratings") * mu - F.col("pulled")).alias("left")
    ).withColumn("way", F.col("left") / weight)
    state = saved(state, "offsets")
    size, moved = state.select(F.sum(F.col("left") ** 2 / weight), F.max(F.abs(F.col("left") / weight))).first()
    while moved is not None and moved > tol:
        answers = (
            cells.join(state.select("movie_id", "way").hint("shuffle_hash"), "movie_id")
            .groupBy("user_id")
            .agg((F.sum(F.col("n") * F.col("way")) / (F.sum("n") + lam)).alias("value"))
        )
        met = state.join(per_movie(answers).select("movie_id", "pulled"), "movie_id")
        step = saved(met.withColumn("met", weight * F.col("way") - F.col("pulled")).drop("pulled"), "offsets")
        length = size / step.select(F.sum(F.col("way") * F.col("met"))).first()[0]
        state = step.withColumn("b_m", F.col("b_m") + length * F.col("way")).withColumn("left", F.col("left") - length * F.col("met")).drop("met")
        before = size
        size, moved = state.select(F.sum(F.col("left") ** 2 / weight), F.max(F.abs(F.col("left") / weight))).first()
        state = state.withColumn("way", F.col("left") / weight + size / before * F.col("way"))
    return state.select("movie_id", "ratings", (F.lit(mu) + F.col("b_m")).alias("adjusted_score"))


def movie_recommendations(w: Warehouse, k: int = 10, rank: int = 10, seed: int = 7) -> DataFrame:
    """Ten unseen movies per rating user from a low-rank (ALS) model of the
    loaded scores. Every user's best unseen movies are found among all movies,
    without a list of the movies that score below them."""
    from pyspark.ml.recommendation import ALS

    cells = saved(w.ratings.groupBy("user_id", "movie_id").agg(F.avg("score").alias("score")), "cells")
    model = ALS(
        userCol="user_id", itemCol="movie_id", ratingCol="score", rank=rank, regParam=0.1,
        maxIter=10, seed=seed, coldStartStrategy="drop", nonnegative=True,
    ).fit(cells)
    seen = cells.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen"))
    users = saved(model.userFactors.withColumnRenamed("id", "user_id").join(seen, "user_id"), "raters")
    return best_unseen_items(users, model.itemFactors, k).select(
        "user_id", "position", F.col("item_id").alias("movie_id"), F.col("score").alias("predicted_score")
    )


def score_prediction(w: Warehouse, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Train a regression of score on user, movie, genre, age and country
    features over a random part of the loaded ratings and predict the rest.

    Features: the user's and the movie's mean score on the training part
    (global mean when unseen), age, and one-hot genre and country."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from marquee.plans.marts import age_group

    rows = (
        w.ratings.join(w.movies.select(F.col("id").alias("movie_id"), "genre"), "movie_id")
        .join(w.users.select(F.col("id").alias("user_id"), "age", "country"), "user_id")
        .withColumn("age_group", age_group("age"))
        .withColumn("label", F.col("score").cast("double"))
        # Category labels get a prefix: '' is a real genre and country value,
        # and the encoder cannot name a category with the empty string.
        .withColumn("genre", F.concat(F.lit("genre:"), F.col("genre")))
        .withColumn("country", F.concat(F.lit("country:"), F.col("country")))
    )
    # Every step of the training reads its rows again.
    train, test = (saved(part, "rated") for part in rows.randomSplit([1 - test_share, test_share], seed))
    mu = train.select(F.avg("label")).first()[0]
    user_mean = train.groupBy("user_id").agg(F.avg("label").alias("user_mean"))
    movie_mean = train.groupBy("movie_id").agg(F.avg("label").alias("movie_mean"))

    def features(df):
        return (
            df.join(user_mean, "user_id", "left")
            .join(movie_mean, "movie_id", "left")
            .fillna({"user_mean": mu, "movie_mean": mu})
        )

    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["genre", "country", "age_group"], outputCols=["g_i", "c_i", "a_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["g_i", "c_i", "a_i"], outputCols=["g_v", "c_v", "a_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["user_mean", "movie_mean", "g_v", "c_v", "a_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])
    model = pipeline.fit(features(train))
    return model.transform(features(test)).select(
        "id", "user_id", "movie_id", "score", F.col("prediction").alias("predicted_score")
    )


def user_taste_clusters(w: Warehouse, k: int = 5, seed: int = 3) -> DataFrame:
    """Cluster users by their mean score per base genre (genre labels are
    lower-cased, trimmed and split on '|'), centred on each user's own mean
    so that clusters reflect taste rather than leniency."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    genres = w.movies.select(
        F.col("id").alias("movie_id"),
        F.explode(F.split(F.lower(F.col("genre")), r"\|")).alias("base_genre"),
    ).withColumn("base_genre", F.trim("base_genre")).where(F.col("base_genre") != "")
    ratings = saved(w.ratings.select("user_id", "movie_id", "score"), "ratings")
    per_user = ratings.groupBy("user_id").agg(F.avg("score").alias("user_mean"))
    per_genre = (
        ratings.join(genres, "movie_id")
        .groupBy("user_id", "base_genre")
        .agg(F.avg("score").alias("genre_mean"))
        .join(per_user, "user_id")
        .withColumn("taste", F.col("genre_mean") - F.col("user_mean"))
    )
    names = sorted(r[0] for r in genres.select("base_genre").distinct().collect())
    wide = per_genre.groupBy("user_id").pivot("base_genre", names).agg(F.first("taste")).fillna(0.0)
    columns = [c for c in wide.columns if c != "user_id"]
    renamed = saved(wide.select("user_id", *[F.col(f"`{c}`").alias(f"g{i}") for i, c in enumerate(columns)]), "tastes")
    vectors = VectorAssembler(inputCols=[f"g{i}" for i in range(len(columns))], outputCol="features").transform(renamed)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("user_id", F.col("cluster").cast("int").alias("cluster"))


def co_rated_movie_pairs(w: Warehouse, k: int = 10, **limits) -> DataFrame:
    """For each movie, its ``k`` partners with the most common raters (ties
    by the partner's id), from exact co-occurrence counts."""
    from pyspark.sql import Window

    from marquee.operators.cooccurrence import co_rated_counts

    counts = co_rated_counts(w.ratings.select("user_id", "movie_id"), **limits)
    order = Window.partitionBy("movie_id").orderBy(F.col("common_users").desc(), F.col("other_movie_id").asc())
    return (
        counts.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= k)
        .select("movie_id", "position", "other_movie_id", "common_users")
    )
