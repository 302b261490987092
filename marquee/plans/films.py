"""Merging movies that stand for one film, such as those of client retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.stats import rounded_mean
from marquee.plans.audits import fold_text_udf
from marquee.plans.marts import per_movie
from marquee.plans.store import WarehouseStore
from marquee.plans.warehouse import WAREHOUSE_COLUMNS


def kept_movies(movies: DataFrame) -> DataFrame:
    """(id, kept_id) of every movie: the lowest id among those whose title,
    genre and year are equal, apart from case, accents and white space. A movie
    without a title stays alone."""
    # Spellings repeat across movies, so each is folded once.
    spellings = movies.select(F.explode(F.array("title", "genre")).alias("text")).distinct()
    folded = spellings.select("text", F.regexp_replace(fold_text_udf()("text"), r"(?U)\s+", " ").alias("folded"))
    for field in ("title", "genre"):
        key = folded.select(F.col("text").alias(field), F.col("folded").alias(f"_{field}"))
        movies = movies.join(key, field, "left")
    alone = F.when(F.coalesce("_title", F.lit("")) == "", F.col("id"))
    keyed = movies.select("id", F.struct("_title", "_genre", "year", alone.alias("alone")).alias("film"))
    lowest = keyed.groupBy("film").agg(F.min("id").alias("kept_id"))
    return keyed.join(lowest, keyed["film"].eqNullSafe(lowest["film"])).select("id", "kept_id")


def merge_duplicate_movies(store: WarehouseStore, staging_dir: str) -> DataFrame:
    """Keep one movie of each film in the warehouse and move the others'
    ratings to it. Returns the films with the ids merged into them and their
    ratings. Running it again changes nothing.

    Few movies are merged: only ratings of these are joined to their new ids,
    and a popular movie's ratings stay where they are."""
    spark, path = store.spark, f"{staging_dir.rstrip('/')}/kept_movies"
    kept_movies(store.table("movies")).write.mode("errorifexists").parquet(path)
    merged = spark.read.parquet(path).where("id <> kept_id")
    movies = store.table("movies").join(merged.select("id"), "id", "left_anti")
    ratings = store.table("ratings").join(merged.withColumnRenamed("id", "movie_id"), "movie_id", "left")
    ratings = ratings.withColumn("movie_id", F.coalesce("kept_id", "movie_id"))
    store.replace({"movies": movies.select(*WAREHOUSE_COLUMNS["movies"]), "ratings": ratings.select(*WAREHOUSE_COLUMNS["ratings"])})
    others = merged.groupBy(F.col("kept_id").alias("id")).agg(F.array_sort(F.collect_list("id")).alias("merged_ids"))
    stats = per_movie(store.table("ratings")).withColumnRenamed("movie_id", "id")
    count = F.coalesce("_n", F.lit(0)).cast("long")
    return store.table("movies").join(others, "id", "left").join(stats, "id", "left").select(
        *WAREHOUSE_COLUMNS["movies"],
        F.coalesce("merged_ids", F.array().cast("array<int>")).alias("merged_ids"),
        count.alias("total_ratings"),
        rounded_mean(F.coalesce("_s", F.lit(0)), count).alias("avg_score"),
    )
