"""Data-quality audits over the lake and the cleaned tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.operators import checks
from marquee.operators.cleaning import classify_lines, clean_movies, clean_ratings, clean_users
from marquee.plans.catalog import movie_catalog
from marquee.plans.marts import per_movie
from marquee.plans.warehouse import Warehouse, anonymous_or_orphan
from marquee.functions.stats import rounded_mean
from marquee.sources.lake import Lake

CONTENT_FIELDS = {
    "movies": ("title", "genre", "year"),
    "users": ("name", "age", "country"),
    "ratings": ("user_id", "movie_id", "score", "comment"),
}
TABLES = ("movies", "users", "ratings")


def union_all(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cast_failures(lake: Lake) -> DataFrame:
    return union_all([checks.cast_failures(t, lake.table(t)) for t in TABLES])


def check_primary_keys(lake: Lake) -> DataFrame:
    return union_all([checks.check_primary_key(t, lake.table(t)) for t in TABLES])


def check_required_text(lake: Lake) -> DataFrame:
    movies = checks.check_not_null(clean_movies(lake.movies), "title")
    users = checks.check_not_null(clean_users(lake.users), "name")
    return movies.select(F.lit("movies").alias("table"), "id", "line_no").unionByName(
        users.select(F.lit("users").alias("table"), "id", "line_no")
    )


def check_rating_references(lake: Lake) -> DataFrame:
    """Cleaned ratings whose user or movie is not a cleaned id (a null title
    or name does not matter here; user 0 is always missing)."""
    out = anonymous_or_orphan(clean_ratings(lake.ratings), clean_users(lake.users), clean_movies(lake.movies))
    return out.select("id", "user_id", "movie_id", "missing", "line_no")


def strict_refresh_violations(lake: Lake) -> DataFrame:
    """Every (table, line_no, rule) that makes the strict refresh fail."""
    lines = {t: classify_lines(t, lake.table(t)) for t in TABLES}
    cast = [
        lines[t].where(F.col("outcome") == "cast").select(
            F.lit(t).alias("table"), "line_no", F.lit("cast").alias("rule")
        )
        for t in TABLES
    ]
    kept = {t: lines[t].where(F.col("outcome") == "kept").drop("outcome") for t in TABLES}
    not_null = [
        kept[t].where(F.col(c).isNull()).select(F.lit(t).alias("table"), "line_no", F.lit("not_null").alias("rule"))
        for t, c in (("movies", "title"), ("users", "name"))
    ]
    fk = anonymous_or_orphan(kept["ratings"], kept["users"], kept["movies"]).select(
        F.lit("ratings").alias("table"), "line_no", F.lit("foreign_key").alias("rule")
    )
    return union_all(cast + not_null + [fk])


def duplicate_id_audit(lake: Lake) -> DataFrame:
    return union_all([checks.duplicate_ids(t, lake.table(t), CONTENT_FIELDS[t]) for t in TABLES])


def repeat_ratings(lake: Lake) -> DataFrame:
    """(user_id, movie_id) pairs with two or more cleaned ratings. The
    aggregate is combined map-side, so the hot anonymous/hot-movie pair never
    reaches one task as raw rows."""
    return (
        clean_ratings(lake.ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("ratings") > 1)
    )


def namesake_movies(lake: Lake) -> DataFrame:
    """Titles held by two or more cleaned movie ids, with the sorted ids."""
    movies = clean_movies(lake.movies).where(F.col("title").isNotNull())
    return (
        movies.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sort_array(F.collect_list("id")).alias("movie_ids"),
            F.count_distinct("genre").alias("genres"),
        )
        .where(F.col("movie_count") > 1)
    )


def fold_text_udf():
    """A pandas UDF folding text: trim, decompose (NFKD), drop combining
    marks, lower-case. Everything it uses is defined inside it, so it is
    shipped to the Python workers by value and does not need this package on
    their import path."""

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(value):
            if value is None:
                return None
            decomposed = ud.normalize("NFKD", value.strip())
            return "".join(ch for ch in decomposed if not ud.combining(ch)).lower()

        return values.map(one)

    return F.pandas_udf(fold, StringType())


def country_spelling_variants(lake: Lake) -> DataFrame:
    """Cleaned country spellings that fold to the same text.

    Users are first reduced to one row per distinct spelling, so the Python
    fold runs once per spelling, not once per user."""
    variants = (
        clean_users(lake.users)
        .groupBy(F.col("country").alias("variant"))
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("folded", fold_text_udf()("variant"))
    )
    shared = (
        variants.groupBy("folded")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select("folded")
    )
    return variants.join(shared, "folded").select("folded", "variant", "users")


def catalog_vs_mart_gap(lake: Lake, w: Warehouse) -> DataFrame:
    """Per loaded movie: the warehouse's rounded mean and count next to the
    catalog's floored raw mean and count of the same movie line."""
    stats = per_movie(w.ratings).withColumnRenamed("movie_id", "id")
    movies = w.movies.select("id", "line_no").join(stats, "id", "left")
    catalog = movie_catalog(lake.movies, lake.ratings).select(
        "line_no", F.col("avg_rating").alias("catalog_avg"), F.col("ratings_count").alias("catalog_count")
    )
    joined = movies.join(catalog, "line_no", "left")
    mart_count = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    mart_avg = rounded_mean(F.coalesce(F.col("_s"), F.lit(0)), mart_count)
    out = joined.select(
        F.col("id").alias("movie_id"),
        mart_avg.alias("mart_avg"),
        mart_count.alias("mart_count"),
        "catalog_avg",
        "catalog_count",
    )
    floor_mart = F.floor(F.col("mart_avg")).cast("long")
    differs = (
        ~F.col("catalog_count").eqNullSafe(F.col("mart_count"))
        | ~F.col("catalog_avg").eqNullSafe(floor_mart)
    )
    return out.withColumn("differs", differs)
