"""The service's own reading of the lake: listings and the movie catalog.

The service reads the raw files directly: every value is trimmed, a missing
value is '', and null tokens stay as text. Ratings match a movie by exact id
text. The catalog's mean is the floor of the exact mean of every numeric
score ('' reads as 0; out-of-range scores count), so it differs from the
warehouse marts on purpose.

Ratings are reduced to one row per movie id text (count, numeric count and
exact sum) before they meet the movie lines, so the hot movie is
combined map-side and the join is between two tables of movie size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exact import exact_sums, floor_of_mean
from marquee.functions.text import blank_as_empty, is_number_text, read_lake_id
from marquee.sources.lake import MOVIE_FIELDS, USER_FIELDS, Lake

NO_RATING_LABEL = "—"
NO_YEAR_LABEL = "s/ano"


def service_view(raw: DataFrame, fields) -> DataFrame:
    """(line_no, fields...) with values trimmed and null read as ''."""
    return raw.select("line_no", *[blank_as_empty(f).alias(f) for f in fields])


def catalog_lines(raw_ratings: DataFrame) -> DataFrame:
    """(movie_id, score) of the raw rating lines as trimmed text. A score of ''
    reads as 0; one that is no number in decimal or exponent notation is null."""
    score = blank_as_empty("score")
    read = F.when(score == "", "0").when(is_number_text(score), score)
    return raw_ratings.select(blank_as_empty("movie_id").alias("movie_id"), read.alias("score"))


def catalog_stats(raw_ratings: DataFrame) -> DataFrame:
    """(movie_id text, ratings_count, numeric_scores, and their exact sum) per
    trimmed movie id text of the raw rating lines."""
    return catalog_lines(raw_ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_count"), F.count("score").alias("numeric_scores"), *exact_sums("score")
    )


def movie_catalog(raw_movies: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    movies = service_view(raw_movies, MOVIE_FIELDS)
    stats = catalog_stats(raw_ratings)
    joined = movies.join(stats, movies["id"] == stats["movie_id"], "left")
    joined = joined.withColumn("avg", floor_of_mean(F.coalesce("numeric_scores", F.lit(0))))
    avg = F.col("avg")
    return joined.select(
        "line_no",
        movies["id"],
        "title",
        "genre",
        F.when(F.col("year") == "", F.lit(NO_YEAR_LABEL)).otherwise(F.col("year")).alias("year"),
        avg.alias("avg_rating"),
        F.coalesce(avg.cast("string"), F.lit(NO_RATING_LABEL)).alias("avg_rating_label"),
        F.coalesce(F.col("ratings_count"), F.lit(0)).cast("long").alias("ratings_count"),
    )


def list_users(raw_users: DataFrame) -> DataFrame:
    return service_view(raw_users, USER_FIELDS)


def next_ids(lake: Lake, tables=("movies", "users", "ratings")) -> DataFrame:
    """Largest numeric id plus one per lake dataset; '' and null read as 0,
    other non-numbers are ignored, and an empty dataset gives 1."""
    parts = []
    for table in tables:
        top = F.max(read_lake_id("id"))
        parts.append(
            lake.table(table).agg(
                (F.coalesce(top, F.lit(0)) + 1).cast("long").alias("next_id")
            ).select(F.lit(table).alias("table"), "next_id")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
