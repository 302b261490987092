"""The warehouse: cleaned movies, users and ratings that pass the integrity
rules, plus the lines set aside and why.

The rules are those of the warehouse DDL: ids are unique and present, titles
and names are not null, scores lie in 1..5, and a rating's user and movie
exist. Parquet tables do not enforce constraints, so they are evaluated here
as joins and filters.

Rating references are checked with left-semi joins against the loaded ids
only. The anonymous user 0 never exists, so it is filtered out first, which
also takes that hot key out of the join. Movies are checked before users: the
rows then leave the joins dealt by user, and a report per movie adds up each
task's rows before it brings a movie's sums together. A popular movie's ratings
so never meet in one task; adaptive execution splits them in the movie join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_movies, clean_ratings, clean_users
from marquee.sources.lake import Lake

WAREHOUSE_COLUMNS = {
    "movies": ("id", "title", "genre", "year"),
    "users": ("id", "name", "age", "country"),
    "ratings": ("id", "user_id", "movie_id", "score"),
}
REQUIRED_TEXT = {"movies": "title", "users": "name"}


@dataclass(frozen=True)
class Warehouse:
    """Loaded warehouse tables. Each frame also carries ``line_no`` of the
    lake line it came from."""

    movies: DataFrame
    users: DataFrame
    ratings: DataFrame

    def table(self, name: str) -> DataFrame:
        return {"movies": self.movies, "users": self.users, "ratings": self.ratings}[name]


def anonymous_or_orphan(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose user or movie is not among ``users`` / ``movies`` ids,
    with ``missing`` = 'user', 'movie' or 'both'."""
    user_ids = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_has_user"))
    movie_ids = movies.select(F.col("id").alias("_mid"), F.lit(True).alias("_has_movie"))
    joined = (
        ratings.join(user_ids, ratings["user_id"] == user_ids["_uid"], "left")
        .join(movie_ids, F.col("movie_id") == movie_ids["_mid"], "left")
    )
    user_missing = F.col("_has_user").isNull() | (F.col("user_id") == 0)
    movie_missing = F.col("_has_movie").isNull()
    missing = (
        F.when(user_missing & movie_missing, F.lit("both"))
        .when(user_missing, F.lit("user"))
        .when(movie_missing, F.lit("movie"))
    )
    return joined.withColumn("missing", missing).where(F.col("missing").isNotNull()).drop(
        "_uid", "_has_user", "_mid", "_has_movie"
    )


def with_known_references(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose user and movie both exist (user 0 never does)."""
    cols = ratings.columns
    out = ratings.where(F.col("user_id") != 0)
    out = out.join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    out = out.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return out.select(*cols)


def loaded_warehouse(lake: Lake) -> Warehouse:
    """The tables the quarantining refresh loads, as lazy frames."""
    movies = clean_movies(lake.movies).where(F.col("title").isNotNull())
    users = clean_users(lake.users).where(F.col("name").isNotNull())
    ratings = with_known_references(clean_ratings(lake.ratings), users, movies)
    return Warehouse(movies=movies, users=users, ratings=ratings)


def classify_ratings(lines: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mark kept rating lines 'loaded' or 'foreign_key' in one pass: each
    kept line is left-joined to the user and movie id sets (one row per id),
    so the ratings are never joined against themselves."""
    cols = lines.columns
    user_ids = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_has_user"))
    movie_ids = movies.select(F.col("id").alias("_mid"), F.lit(True).alias("_has_movie"))
    kept = F.col("outcome") == "kept"
    joined = lines.join(user_ids, kept & (F.col("user_id") == F.col("_uid")), "left").join(
        movie_ids, kept & (F.col("movie_id") == F.col("_mid")), "left"
    )
    resolved = (F.col("user_id") != 0) & F.col("_has_user").isNotNull() & F.col("_has_movie").isNotNull()
    outcome = (
        F.when(~kept, F.col("outcome"))
        .when(resolved, F.lit("loaded"))
        .otherwise(F.lit("foreign_key"))
    )
    return joined.withColumn("outcome", outcome).select(*cols)

