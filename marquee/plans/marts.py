"""Marts and reports over the loaded warehouse.

Every mart that groups ratings by a movie or user attribute first aggregates
the ratings by ``movie_id`` or ``user_id`` (sum and count, never means), so
the big table is combined map-side and the hot movie never reaches a single
task as raw rows; only the small per-key summaries are joined to the
dimension table and re-aggregated. Means are finished exactly from the
integer sums (see :func:`marquee.functions.rounded_mean`).

Sorts for "top k" reports become ``TakeOrderedAndProject``; positions are
numbered after the limit, on at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.stats import rounded_mean
from marquee.plans.warehouse import Warehouse

AGE_GROUPS = ("under 20", "20s", "30s", "40s", "50+")


def age_group(age: Column | str = "age") -> Column:
    """Age bucket; 0 (unknown after cleaning) is 'under 20', null is '50+'."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a < 20, F.lit("under 20"))
        .when(a < 30, F.lit("20s"))
        .when(a < 40, F.lit("30s"))
        .when(a < 50, F.lit("40s"))
        .otherwise(F.lit("50+"))
    )


def per_movie(ratings: DataFrame) -> DataFrame:
    """(movie_id, _s = sum of scores, _n = number of ratings)."""
    return ratings.groupBy("movie_id").agg(
        F.sum("score").cast("long").alias("_s"), F.count(F.lit(1)).alias("_n")
    )


def per_user(ratings: DataFrame) -> DataFrame:
    """(user_id, _s, _n)."""
    return ratings.groupBy("user_id").agg(
        F.sum("score").cast("long").alias("_s"), F.count(F.lit(1)).alias("_n")
    )


def rating_summary(partials: DataFrame, keys) -> DataFrame:
    """Re-aggregate partial sums to (keys..., avg_score, total_ratings)."""
    return partials.groupBy(*keys).agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("total_ratings")
    ).select(*keys, rounded_mean(F.col("_s"), F.col("total_ratings")).alias("avg_score"), "total_ratings")


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order``. Only for small, already reduced
    results (after a limit or a group-by over a bounded label)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return number_rows(df.orderBy(*order).limit(k), order)


def movie_groups(w: Warehouse) -> DataFrame:
    """(title, genre, avg_score, total_ratings) over ratings joined to movies."""
    movies = w.movies.select(F.col("id").alias("movie_id"), "title", "genre")
    return rating_summary(per_movie(w.ratings).join(movies, "movie_id"), ["title", "genre"])


def top_movies(w: Warehouse, k: int = 10) -> DataFrame:
    order = [
        F.col("avg_score").desc_nulls_first(),
        F.col("total_ratings").desc(),
        F.col("title").asc_nulls_last(),
        F.col("genre").asc_nulls_last(),
    ]
    return top_k(movie_groups(w), order, k).select(
        "position", "title", "genre", "avg_score", "total_ratings"
    )


def user_groups(w: Warehouse, key: str, expr: Column) -> DataFrame:
    users = w.users.select(F.col("id").alias("user_id"), expr.alias(key))
    return rating_summary(per_user(w.ratings).join(users, "user_id"), [key])


def avg_rating_by_country(w: Warehouse) -> DataFrame:
    order = [F.col("avg_score").desc_nulls_first(), F.col("country").asc_nulls_last()]
    return number_rows(user_groups(w, "country", F.col("country")), order).select(
        "position", "country", "avg_score", "total_ratings"
    )


def avg_rating_by_age_group(w: Warehouse) -> DataFrame:
    order = [F.col("avg_score").desc_nulls_first(), F.col("age_group").asc_nulls_last()]
    return number_rows(user_groups(w, "age_group", age_group("age")), order).select(
        "position", "age_group", "avg_score", "total_ratings"
    )


def best_genre(w: Warehouse, k: int = 1) -> DataFrame:
    movies = w.movies.select(F.col("id").alias("movie_id"), "genre")
    groups = rating_summary(per_movie(w.ratings).join(movies, "movie_id"), ["genre"])
    order = [
        F.col("avg_score").desc_nulls_first(),
        F.col("total_ratings").desc(),
        F.col("genre").asc_nulls_last(),
    ]
    return groups.orderBy(*order).limit(k).select("genre", "avg_score", "total_ratings")


def most_rated_movies(w: Warehouse, k: int = 5) -> DataFrame:
    movies = w.movies.select(F.col("id").alias("movie_id"), "title")
    groups = (
        per_movie(w.ratings)
        .join(movies, "movie_id")
        .groupBy("title")
        .agg(F.sum("_n").alias("total_ratings"))
    )
    order = [F.col("total_ratings").desc(), F.col("title").asc_nulls_last()]
    return top_k(groups, order, k).select("position", "title", "total_ratings")


def country_counts(w: Warehouse) -> DataFrame:
    users = w.users.select(F.col("id").alias("user_id"), "country")
    return (
        per_user(w.ratings)
        .join(users, "user_id")
        .groupBy("country")
        .agg(F.sum("_n").alias("total_ratings"))
    )


def top_country(w: Warehouse, k: int = 1) -> DataFrame:
    order = [F.col("total_ratings").desc(), F.col("country").asc_nulls_last()]
    return country_counts(w).orderBy(*order).limit(k).select("country", "total_ratings")


def top_movies_per_genre(w: Warehouse, k: int = 10) -> DataFrame:
    order = [
        F.col("avg_score").desc_nulls_first(),
        F.col("total_ratings").desc(),
        F.col("title").asc_nulls_last(),
    ]
    win = Window.partitionBy("genre").orderBy(*order)
    return (
        movie_groups(w)
        .withColumn("position", F.row_number().over(win).cast("int"))
        .where(F.col("position") <= k)
        .select("genre", "position", "title", "avg_score", "total_ratings")
    )


def per_user_genre(w: Warehouse) -> DataFrame:
    """(user_id, genre, _s, _n): ratings joined to their movie's genre and
    reduced per user and genre before meeting the users table."""
    movies = w.movies.select(F.col("id").alias("movie_id"), "genre")
    return (
        w.ratings.join(movies, "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("score").cast("long").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )


def genre_by_country(w: Warehouse) -> DataFrame:
    users = w.users.select(F.col("id").alias("user_id"), "country")
    return rating_summary(per_user_genre(w).join(users, "user_id"), ["country", "genre"])


def genre_by_age_group(w: Warehouse) -> DataFrame:
    users = w.users.select(F.col("id").alias("user_id"), age_group("age").alias("age_group"))
    return rating_summary(per_user_genre(w).join(users, "user_id"), ["age_group", "genre"])


def genre_by_decade(w: Warehouse) -> DataFrame:
    movies = w.movies.select(
        F.col("id").alias("movie_id"),
        "genre",
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
    )
    joined = movies.join(per_movie(w.ratings), "movie_id", "left")
    return joined.groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_ratings"),
        F.sum("_s").alias("_s"),
    ).select(
        "genre",
        "decade",
        "movies",
        "total_ratings",
        rounded_mean(F.coalesce(F.col("_s"), F.lit(0)), F.col("total_ratings")).alias("avg_score"),
    )


def movie_score_histogram(w: Warehouse) -> DataFrame:
    counts = w.ratings.groupBy("movie_id").agg(
        *[F.count_if(F.col("score") == s).alias(f"score_{s}") for s in range(1, 6)]
    )
    movies = w.movies.select(F.col("id").alias("movie_id"), "title")
    out = movies.join(counts, "movie_id", "left")
    bins = [F.coalesce(F.col(f"score_{s}"), F.lit(0)).cast("long").alias(f"score_{s}") for s in range(1, 6)]
    out = out.select("movie_id", "title", *bins)
    total = sum((F.col(f"score_{s}") for s in range(2, 6)), F.col("score_1"))
    return out.withColumn("total", total)


def movie_popularity_rank(w: Warehouse) -> DataFrame:
    """Rank = 1 + number of movies with strictly more ratings.

    Ranks come from the distribution of rating counts (at most about
    sqrt(2N) distinct values for N ratings) rather than a global sort of all
    movies in one task.
    """
    counts = per_movie(w.ratings).select("movie_id", F.col("_n").alias("total_ratings"))
    n_total = w.ratings.select(F.count(F.lit(1))).scalar()
    dist = counts.groupBy("total_ratings").agg(F.count(F.lit(1)).alias("_movies"))
    above = Window.orderBy(F.col("total_ratings").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = dist.select(
        "total_ratings",
        (F.coalesce(F.sum("_movies").over(above), F.lit(0)) + 1).cast("long").alias("popularity_rank"),
    )
    movies = w.movies.select(F.col("id").alias("movie_id"), "title")
    return (
        counts.join(ranks, "total_ratings")
        .join(movies, "movie_id")
        .select(
            "movie_id",
            "title",
            "total_ratings",
            "popularity_rank",
            (F.col("total_ratings") / n_total).alias("share"),
        )
    )


def user_activity(w: Warehouse) -> DataFrame:
    stats = w.ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        F.sum("score").cast("long").alias("_s"),
    )
    users = w.users.select(F.col("id").alias("user_id"), "name", "country")
    return stats.join(users, "user_id").select(
        "user_id",
        "name",
        "country",
        "total_ratings",
        "distinct_movies",
        (F.col("total_ratings") - F.col("distinct_movies")).alias("repeat_ratings"),
        rounded_mean(F.col("_s"), F.col("total_ratings")).alias("avg_score"),
    )


def unrated_movies(w: Warehouse) -> DataFrame:
    rated = w.ratings.select(F.col("movie_id").alias("id")).distinct()
    return w.movies.join(rated, "id", "left_anti").select("id", "title", "genre", "year")


def inactive_users(w: Warehouse) -> DataFrame:
    active = w.ratings.select(F.col("user_id").alias("id")).distinct()
    return w.users.join(active, "id", "left_anti").select("id", "name", "age", "country")


def report_rows(report: str, df: DataFrame, label: Column, has_avg: bool, order: list[Column]) -> DataFrame:
    """One report in the common (report, position, label, avg_score,
    total_ratings) layout."""
    if "position" not in df.columns:
        df = number_rows(df, order)
    avg = F.col("avg_score") if has_avg else F.lit(None).cast("decimal(3,2)")
    return df.select(
        F.lit(report).alias("report"),
        F.col("position").cast("int").alias("position"),
        label.alias("label"),
        avg.alias("avg_score"),
        F.col("total_ratings").cast("long").alias("total_ratings"),
    )


def title_genre_label() -> Column:
    return F.concat_ws(" / ", F.col("title"), F.col("genre"))


def run_etl_reports(w: Warehouse) -> DataFrame:
    """The refresh's report set, in order: top movies, best genre, top
    country, age groups."""
    parts = [
        report_rows("top_movies", top_movies(w), title_genre_label(), True, []),
        report_rows("best_genre", best_genre(w), F.col("genre"), True, [F.lit(1)]),
        report_rows("top_country", top_country(w), F.col("country"), False, [F.lit(1)]),
        report_rows("avg_rating_by_age_group", avg_rating_by_age_group(w), F.col("age_group"), True, []),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_script_reports(w: Warehouse) -> DataFrame:
    """The standalone analysis script's set: best genre, five most-rated
    titles, country with most ratings."""
    parts = [
        report_rows("best_genre", best_genre(w), F.col("genre"), True, [F.lit(1)]),
        report_rows("most_rated_movies", most_rated_movies(w), F.col("title"), False, []),
        report_rows("top_country", top_country(w), F.col("country"), False, [F.lit(1)]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
