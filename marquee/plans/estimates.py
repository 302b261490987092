"""Approximate and model-based analyses over the loaded warehouse.

Approximate answers come from mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles), combined map-side like
any partial aggregate; where a cheaper exact answer exists (each user has
one country; per-movie counts are tiny after pre-aggregation) it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.marts import per_movie, per_user
from marquee.plans.warehouse import Warehouse
from marquee.workspace import saved

# Relative standard deviation asked of HyperLogLog++; 0.01 keeps every
# estimate well inside a 5% relative bound.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


# Below this estimate a sketch's absolute error of a rater or two is a large
# relative error, so such movies are counted exactly; they hold few raters.
EXACT_BELOW = 2_000


def approx_distinct_raters_per_movie(w: Warehouse, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct raters per movie: a HyperLogLog++ sketch for each movie with
    many ratings, and an exact count for the movies with few ratings or a small
    estimate. Most movies have few, and a sketch takes far more room than they
    do. The (movie, user) pairs are stored once, so all passes read them instead
    of cleaning the lake again."""
    pairs = saved(w.ratings.select("movie_id", "user_id"), "pairs")
    often = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= exact_below).select("movie_id")
    sketched = pairs.join(often, "movie_id", "left_semi").groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("raters_estimate")
    )
    large = saved(sketched.where(F.col("raters_estimate") >= exact_below), "estimates")
    exact = (
        pairs.join(large.select("movie_id"), "movie_id", "left_anti")
        .distinct()
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).cast("double").alias("raters_estimate"))
    )
    return large.unionByName(exact)


def approx_distinct_users_by_country(w: Warehouse) -> DataFrame:
    """Active raters and ratings per country. A user has one country, so
    the per-user pre-aggregate already holds each active user once and the
    count is exact."""
    users = w.users.select(F.col("id").alias("user_id"), "country")
    return (
        per_user(w.ratings)
        .join(users, "user_id")
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("double").alias("users_estimate"), F.sum("_n").alias("ratings"))
    )


def approx_median_score_by_genre(w: Warehouse) -> DataFrame:
    movies = w.movies.select(F.col("id").alias("movie_id"), "genre")
    return (
        w.ratings.join(movies, "movie_id")
        .groupBy("genre")
        .agg(
            F.percentile_approx("score", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_score"),
            F.count(F.lit(1)).alias("total_ratings"),
        )
    )


def approx_heavy_hitter_movies(w: Warehouse, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all loaded ratings. Per-movie
    counts are combined map-side, so they are exact at the cost of one
    partial aggregate."""
    total = w.ratings.select(F.count(F.lit(1))).scalar()
    return (
        per_movie(w.ratings)
        .where(F.col("_n") >= F.lit(share) * total)
        .select("movie_id", F.col("_n").cast("double").alias("est_ratings"))
    )
