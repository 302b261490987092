"""Validated ingestion of write requests, as set-based batch jobs.

The service applies requests one at a time; these jobs take a whole table
of requests ordered by ``_seq`` and give every request the outcome it would
get if applied in that order. Ids are consecutive in arrival order and are
computed with bucketed running counts (:mod:`marquee.operators.sequence`),
never with a single-task window over all requests.

Each ingestion job first stages its outcomes under the batch id, then
appends users before ratings. A rerun of the same batch reads the staged
outcomes instead of recomputing them against the already-appended lake, and
the appends themselves are skipped when their batch folder exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import DIGITS_PATTERN, number_from_trimmed, read_number, strip, whole_from_trimmed
from marquee.operators.sequence import ROWS_PER_BUCKET, assign_with_supplied, number_in_order
from marquee.plans.catalog import next_ids
from marquee.sources.appendable import AppendableLake, path_exists, rename
from marquee.sources.lake import Lake

MISSING = "missing_field"
OUT_OF_RANGE = "score_out_of_range"
UNKNOWN_MOVIE = "unknown_movie"
CONFLICT = "id_conflict"
INVALID_ID = "invalid_id"
CREATED = "created"
OK = "ok"


def is_blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def next_id_values(lake: Lake, tables=("movies", "users", "ratings")) -> dict[str, int]:
    return {r["table"]: int(r["next_id"]) for r in next_ids(lake, tables).collect()}


def request_score(score: str = "score") -> Column:
    """A request score as a number: '' is 0, decimal or exponent text is its
    value, anything else is not a number."""
    t = strip(score)
    return F.when(t == "", F.lit(0.0)).otherwise(number_from_trimmed(t))


def validate_rating_requests(requests: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Requests with ``status`` (first failing rule, else 'ok') and the
    numeric ``score_value``. The movie must be a lake movie line's trimmed
    id text, compared exactly."""
    known = raw_movies.select(strip("id").alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()
    scored = requests.withColumn("score_value", request_score("score"))
    joined = scored.join(known, scored["movie_id"] == known["_known_id"], "left")
    status = (
        F.when(is_blank(F.col("movie_id")) | F.col("score").isNull(), F.lit(MISSING))
        .when(F.col("score_value").isNull() | ~F.col("score_value").between(1, 5), F.lit(OUT_OF_RANGE))
        .when(F.col("_known_id").isNull(), F.lit(UNKNOWN_MOVIE))
        .otherwise(F.lit(OK))
    )
    return joined.withColumn("status", status).drop("_known_id")


def lake_user_names(raw_users: DataFrame) -> DataFrame:
    """(user_name, user_id) of the first lake line with each trimmed name.
    user_id is null if that line's id is missing or unreadable: the name is
    known all the same, so no second user is created for it."""
    lines = raw_users.select(strip("name").alias("user_name"), whole_from_trimmed(strip("id")).alias("_uid"), "line_no")
    return (
        lines.where(~is_blank(F.col("user_name")))
        .groupBy("user_name")
        .agg(F.min_by("_uid", "line_no").alias("user_id"))
    )


def resolve_rating_users(
    accepted: DataFrame, raw_users: DataFrame, next_user: int, span: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """(user_name, user_id, created, first_seq) for every non-empty trimmed
    rater name of accepted requests. Unknown names get consecutive ids from
    ``next_user`` in order of their first request."""
    named = accepted.select(strip("user_name").alias("user_name"), "_seq").where(~is_blank(F.col("user_name")))
    firsts = named.groupBy("user_name").agg(F.min("_seq").alias("first_seq"))
    known = lake_user_names(raw_users).withColumn("created", F.lit(False))
    resolved = firsts.join(known, "user_name", "left")
    existing = resolved.where(F.col("created").isNotNull())
    new = number_in_order(
        resolved.where(F.col("created").isNull()).drop("user_id", "created"),
        "first_seq",
        span.select(F.col("_seq").alias("first_seq")),
        next_user,
        "user_id",
        rows_per_bucket,
    ).withColumn("created", F.lit(True))
    cols = ["user_name", "user_id", "created", "first_seq"]
    return existing.select(*cols).unionByName(new.select(*cols))


def rating_outcomes(requests: DataFrame, lake: Lake, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """(_seq, status, rating_id, user_id, new_user, score, movie_id,
    user_name) for every rating request."""
    ids = next_id_values(lake, ("users", "ratings"))
    validated = validate_rating_requests(requests, lake.movies)
    accepted = validated.where(F.col("status") == OK)
    span = requests.select("_seq")
    numbered = number_in_order(accepted.select("_seq"), "_seq", span, ids["ratings"], "rating_id", rows_per_bucket)
    users = resolve_rating_users(accepted, lake.users, ids["users"], span, rows_per_bucket)
    with_names = accepted.select("_seq", strip("user_name").alias("_name"))
    resolved = with_names.join(users, with_names["_name"] == users["user_name"], "left").select(
        "_seq",
        F.when(is_blank(F.col("_name")), F.lit(0).cast("long")).otherwise(F.col("user_id")).alias("user_id"),
        (F.coalesce(F.col("created"), F.lit(False)) & (F.col("_seq") == F.col("first_seq"))).alias("new_user"),
    )
    created = numbered.join(resolved, "_seq")
    out = validated.join(created, "_seq", "left")
    accepted_flag = F.col("status") == OK
    return out.select(
        "_seq",
        F.when(accepted_flag, F.lit(CREATED)).otherwise(F.col("status")).alias("status"),
        "rating_id",
        "user_id",
        F.when(accepted_flag, F.coalesce(F.col("new_user"), F.lit(False))).alias("new_user"),
        F.when(accepted_flag, F.col("score_value")).alias("score"),
        "movie_id",
        strip("user_name").alias("user_name"),
        "sent_at",
    )


def movie_outcomes(requests: DataFrame, lake: Lake, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """(_seq, status, movie_id, title, genre, year) for every movie request."""
    start = next_id_values(lake, ("movies",))["movies"]
    status = F.when(is_blank(F.col("title")) | is_blank(F.col("genre")), F.lit(MISSING)).otherwise(F.lit(CREATED))
    judged = requests.withColumn("status", status)
    created = number_in_order(
        judged.where(F.col("status") == CREATED).select("_seq"), "_seq", requests.select("_seq"), start, "movie_id", rows_per_bucket
    )
    return judged.join(created, "_seq", "left").select("_seq", "status", "movie_id", "title", "genre", "year")


def user_outcomes(requests: DataFrame, lake: Lake, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """(_seq, status, user_id, name, age, country) for every user request.

    A supplied id is honoured unless a lake line, an earlier created user or
    an earlier supplied request already has it; requests without an id take
    one more than the largest id taken so far (see
    :func:`marquee.operators.sequence.assign_with_supplied`)."""
    base = next_id_values(lake, ("users",))["users"] - 1
    name = strip("name")
    supplied_text = strip("id")
    has_id = ~is_blank(F.col("id"))
    valid_id = supplied_text.rlike(DIGITS_PATTERN) & supplied_text.try_cast("long").between(1, 2**31 - 1)
    judged = requests.select(
        "_seq",
        name.alias("name"),
        "age",
        "country",
        F.when(is_blank(name), F.lit(MISSING)).when(has_id & ~valid_id, F.lit(INVALID_ID)).alias("_rejected"),
        F.when(has_id & valid_id, supplied_text.try_cast("long")).alias("_supplied"),
    )
    valid = judged.where(F.col("_rejected").isNull())
    ids = assign_with_supplied(
        valid, "_seq", requests.select("_seq"), F.col("_supplied").isNull(), F.col("_supplied"), base, rows_per_bucket
    )
    supplied = ids.where(F.col("_supplied").isNotNull())
    autos = ids.where(F.col("_supplied").isNull()).select(F.col("_auto_id").alias("_taken"), F.col("_seq").alias("_auto_seq"))
    lake_ids = lake.users.select(read_number("id").alias("_lake_id")).where(F.col("_lake_id").isNotNull()).distinct()
    first_supplied = supplied.groupBy("_supplied").agg(F.min("_seq").alias("_first_seq"))
    checked = (
        supplied.join(lake_ids, supplied["_supplied"] == lake_ids["_lake_id"], "left")
        .join(first_supplied, "_supplied")
        .join(autos, (F.col("_supplied") == F.col("_taken")) & (F.col("_auto_seq") < F.col("_seq")), "left")
    )
    conflict = (F.col("_supplied") <= F.col("_max_before")) & (
        F.col("_lake_id").isNotNull() | (F.col("_seq") > F.col("_first_seq")) | F.col("_taken").isNotNull()
    )
    supplied_out = checked.select(
        "_seq",
        F.when(conflict, F.lit(CONFLICT)).otherwise(F.lit(CREATED)).alias("status"),
        F.when(conflict, F.lit(None)).otherwise(F.col("_supplied")).cast("long").alias("user_id"),
    )
    auto_out = ids.where(F.col("_supplied").isNull()).select(
        "_seq", F.lit(CREATED).alias("status"), F.col("_auto_id").alias("user_id")
    )
    decided = supplied_out.unionByName(auto_out)
    out = judged.join(decided, "_seq", "left")
    return out.select(
        "_seq",
        F.coalesce(F.col("_rejected"), F.col("status")).alias("status"),
        "user_id",
        "name",
        "age",
        "country",
    )


def score_text(score: Column) -> Column:
    """A numeric score as lake text: whole numbers without a fraction."""
    return F.when(score == F.floor(score), score.cast("long").cast("string")).otherwise(score.cast("string"))


def staged(spark: SparkSession, path: str, compute) -> DataFrame:
    """Outcomes staged at ``path``: computed and written once, then read.

    The write goes to an attempt folder that is renamed into place when
    complete, so a stop during the write leaves nothing behind at ``path``."""
    if not path_exists(spark, path):
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        attempt = f"{parent}/_attempts/{leaf}-{uuid.uuid4().hex[:12]}"
        compute().write.mode("errorifexists").parquet(attempt)
        rename(spark, attempt, path)
    return spark.read.parquet(path)


def ingest_movie_requests(
    spark: SparkSession, requests: DataFrame, lake: AppendableLake, stage_dir: str, batch_id: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    out = staged(spark, f"{stage_dir}/movies/batch={batch_id}", lambda: movie_outcomes(requests, lake.lake(), rows_per_bucket))
    created = out.where(F.col("status") == CREATED).select(
        F.col("movie_id").alias("id"), "title", "genre", F.coalesce("year", F.lit("")).alias("year"), "_seq"
    )
    lake.append("lake_movies", created, "_seq", batch_id)
    return out.select("_seq", "status", "movie_id")


def ingest_user_requests(
    spark: SparkSession, requests: DataFrame, lake: AppendableLake, stage_dir: str, batch_id: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    out = staged(spark, f"{stage_dir}/users/batch={batch_id}", lambda: user_outcomes(requests, lake.lake(), rows_per_bucket))
    created = out.where(F.col("status") == CREATED).select(
        F.col("user_id").alias("id"),
        "name",
        F.coalesce("age", F.lit("")).alias("age"),
        F.coalesce("country", F.lit("")).alias("country"),
        "_seq",
    )
    lake.append("lake_users", created, "_seq", batch_id)
    return out.select("_seq", "status", "user_id")


def ingest_rating_requests(
    spark: SparkSession, requests: DataFrame, lake: AppendableLake, stage_dir: str, batch_id: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    out = staged(spark, f"{stage_dir}/ratings/batch={batch_id}", lambda: rating_outcomes(requests, lake.lake(), rows_per_bucket))
    new_users = out.where(F.col("new_user")).select(
        F.col("user_id").alias("id"), F.col("user_name").alias("name"), F.lit("").alias("age"), F.lit("").alias("country"), "_seq"
    )
    # User requests append batches of their own to the same table.
    lake.append("lake_users", new_users, "_seq", f"{batch_id}-raters")
    ratings = out.where(F.col("status") == CREATED).select(
        F.col("rating_id").alias("id"), "user_id", "movie_id", score_text(F.col("score")).alias("score"), "_seq"
    )
    lake.append("lake_ratings", ratings, "_seq", batch_id)
    return out.select("_seq", "status", "rating_id", "user_id", "new_user", "score")


def request_outcomes_daily(outcomes: DataFrame) -> DataFrame:
    """Requests per UTC send date and outcome."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    return outcomes.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("requests"))
