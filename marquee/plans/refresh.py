"""Batch refreshes of the warehouse.

A refresh runs in three steps:

1. **Stage.** Every lake line is classified once (see
   :func:`marquee.operators.cleaning.classify_lines`) and written to a staging
   folder. An :class:`~pyspark.sql.Observation` on that same write collects
   the per-table counts (lines, cast failures, cleaned, set aside, loaded), so
   no second pass over the lake is needed to report them. Ratings are
   classified against the *staged* users and movies, which cuts the lineage.
2. **Check.** The strict refresh fails here, before any warehouse table
   changes, if a line failed a cast or a cleaned row broke a rule.
3. **Publish.** Loaded rows are written to new folders of the warehouse and
   the catalog tables are pointed at them only after all three writes
   succeeded; the quarantine table and the four mart views follow.

Staging and the warehouse live under folders given by the caller (on a
cluster: shared storage, for example under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import read_strict_int
from marquee.operators.cleaning import classify_lines
from marquee.plans import mart_views
from marquee.plans.store import WarehouseStore
from marquee.plans.warehouse import REQUIRED_TEXT, WAREHOUSE_COLUMNS, classify_ratings
from marquee.sources.lake import Lake

TABLES = ("movies", "users", "ratings")
SET_ASIDE = ("cast", "not_null", "foreign_key")


class RefreshRejected(RuntimeError):
    """The strict refresh found violations; the warehouse was not changed."""


def _count_metrics():
    outcome = F.col("outcome")
    return [
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(outcome == "cast").alias("cast_failed"),
        F.count_if(outcome.isin("not_null", "foreign_key", "loaded")).alias("cleaned"),
        F.count_if(outcome.isin("not_null", "foreign_key")).alias("quarantined"),
        F.count_if(outcome == "loaded").alias("loaded"),
    ]


def stage_lake(spark: SparkSession, lake: Lake, staging_dir: str) -> tuple[dict[str, DataFrame], dict[str, dict]]:
    """Classify and write every lake line; return the staged frames and the
    counts observed during the writes."""
    staging_dir = staging_dir.rstrip("/")
    staged, counts = {}, {}

    def write(table: str, df: DataFrame) -> DataFrame:
        obs = Observation(f"stage_{table}")
        path = f"{staging_dir}/{table}"
        df.observe(obs, *_count_metrics()).write.mode("errorifexists").parquet(path)
        counts[table] = obs.get
        return spark.read.parquet(path)

    for table in ("movies", "users"):
        lines = classify_lines(table, lake.table(table))
        text = REQUIRED_TEXT[table]
        kept = F.col("outcome") == "kept"
        lines = lines.withColumn(
            "outcome",
            F.when(kept & F.col(text).isNull(), F.lit("not_null"))
            .when(kept, F.lit("loaded"))
            .otherwise(F.col("outcome")),
        )
        staged[table] = write(table, lines)
    ratings = classify_ratings(
        classify_lines("ratings", lake.ratings),
        staged["users"].where(F.col("outcome") == "loaded"),
        staged["movies"].where(F.col("outcome") == "loaded"),
    )
    staged["ratings"] = write("ratings", ratings)
    return staged, counts


def loaded_frames(staged: dict[str, DataFrame], with_line_no: bool = False) -> dict[str, DataFrame]:
    out = {}
    for t in TABLES:
        cols = list(WAREHOUSE_COLUMNS[t]) + (["line_no"] if with_line_no else [])
        out[t] = staged[t].where(F.col("outcome") == "loaded").select(*cols)
    return out


def quarantine_frame(staged: dict[str, DataFrame]) -> DataFrame:
    parts = [
        staged[t].where(F.col("outcome").isin(*SET_ASIDE)).select(
            F.lit(t).alias("table"), "line_no", F.col("outcome").alias("reason")
        )
        for t in TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_marts(spark: SparkSession, database: str) -> list[str]:
    """Create or replace the four mart views over ``database``'s tables.

    All four only select from one common view, so replacing that in a single
    statement replaces them together: no reader sees old and new ones side by
    side."""
    tables = {t: f"{database}.{t}" for t in TABLES}
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{mart_views.COMMON_VIEW} AS {mart_views.common_sql(tables)}")
    for view, columns in mart_views.VIEW_COLUMNS.items():
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{view} AS SELECT {', '.join(columns)}, avg_score, total_ratings "
            f"FROM {database}.{mart_views.COMMON_VIEW} WHERE mart = '{view}'"
        )
    return [f"{database}.{v}" for v in mart_views.VIEW_COLUMNS]


def published_mart_rows(spark: SparkSession, database: str) -> DataFrame:
    """(view, position, label, avg_score, total_ratings) read from the views."""
    parts = []
    for view, label in mart_views.VIEW_LABELS.items():
        df = spark.table(f"{database}.{view}")
        position = F.col("position") if "position" in df.columns else F.lit(1)
        parts.append(
            df.select(
                F.lit(view).alias("view"),
                position.cast("int").alias("position"),
                F.expr(label).alias("label"),
                F.col("avg_score").cast("decimal(3,2)").alias("avg_score"),
                F.col("total_ratings").cast("long").alias("total_ratings"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counts_frame(spark: SparkSession, counts: dict[str, dict], columns) -> DataFrame:
    rows = [(t, *[int(counts[t][c]) for c in columns]) for t in TABLES]
    schema = "table STRING, " + ", ".join(f"{c} BIGINT" for c in columns)
    return spark.createDataFrame(rows, schema)


def full_refresh_quarantine(spark: SparkSession, lake: Lake, store: WarehouseStore, staging_dir: str) -> DataFrame:
    """Set bad rows aside with a reason, load the rest, publish the marts.

    Returns (table, extracted, cast_failed, cleaned, quarantined, loaded)."""
    staged, counts = stage_lake(spark, lake, staging_dir)
    frames = loaded_frames(staged)
    frames["quarantine"] = quarantine_frame(staged)
    store.replace(frames)
    publish_marts(spark, store.database)
    return counts_frame(spark, counts, ("extracted", "cast_failed", "cleaned", "quarantined", "loaded"))


def full_refresh(spark: SparkSession, lake: Lake, store: WarehouseStore, staging_dir: str) -> DataFrame:
    """Strict refresh: any cast failure, null title or name, or rating whose
    user or movie is not a cleaned row rejects the whole run before the
    warehouse changes. On success, replaces the tables, publishes the marts,
    writes the ETL report set to ``<database>.etl_reports`` and returns
    (table, extracted, cleaned, loaded)."""
    from marquee.plans.marts import run_etl_reports

    staged, counts = stage_lake(spark, lake, staging_dir)
    broken = {t: counts[t]["cast_failed"] + counts[t]["quarantined"] for t in TABLES}
    if any(broken.values()):
        raise RefreshRejected(f"refresh rejected, violations per table: {broken}")
    store.replace(loaded_frames(staged))
    publish_marts(spark, store.database)
    store.replace({"etl_reports": run_etl_reports(store.warehouse())})
    return counts_frame(spark, counts, ("extracted", "cleaned", "loaded"))


# Bulk load: bind fields by position with no cleaning. '' and null are NULL,
# an integer is a sign and digits only, and one bad line fails its table.
BULK_TEXT = {"movies": ("title", "genre"), "users": ("name", "country"), "ratings": ()}
BULK_INTS = {"movies": ("id", "year"), "users": ("id", "age"), "ratings": ("id", "user_id", "movie_id", "score")}


def bulk_typed(table: str, raw: DataFrame) -> DataFrame:
    """Typed rows plus ``_bad`` (a field that does not bind)."""
    def empty_as_null(c):
        return F.when(F.col(c) != "", F.col(c))

    ints = {c: read_strict_int(empty_as_null(c)) for c in BULK_INTS[table]}
    bad_int = [empty_as_null(c).isNotNull() & ints[c].isNull() for c in BULK_INTS[table]]
    bad = bad_int[0]
    for b in bad_int[1:]:
        bad = bad | b
    cols = {**{c: ints[c] for c in ints}, **{c: empty_as_null(c) for c in BULK_TEXT[table]}}
    return raw.select(*[cols[c].alias(c) for c in WAREHOUSE_COLUMNS[table]], bad.alias("_bad"))


def bulk_load_strict(spark: SparkSession, lake: Lake, store: WarehouseStore) -> DataFrame:
    """Load each lake table as is; a table loads only if every line binds,
    ids are present and unique, titles and names are not null, scores lie in
    1..5 and references resolve to loaded rows. Tables load in the order
    movies, users, ratings; a failing table is left empty."""
    results, loaded = [], {}
    for table in TABLES:
        typed = bulk_typed(table, lake.table(table)).persist()
        checks = [
            F.count_if(F.col("_bad")).alias("bad"),
            F.count_if(F.col("id").isNull()).alias("null_id"),
            (F.count("id") - F.count_distinct("id")).alias("repeated"),
        ]
        if table in REQUIRED_TEXT:
            checks.append(F.count_if(F.col(REQUIRED_TEXT[table]).isNull()).alias("null_text"))
        else:
            checks.append(F.count_if(~F.col("score").between(1, 5)).alias("out_of_range"))
        verdict = typed.agg(*checks).first().asDict()
        failures = sum(verdict.values())
        if table == "ratings" and failures == 0:
            for col, parent in (("user_id", "users"), ("movie_id", "movies")):
                ids = loaded[parent].select(F.col("id").alias(col))
                failures += typed.where(F.col(col).isNotNull()).join(ids, col, "left_anti").count()
        rows = typed.drop("_bad")
        if failures:
            rows = rows.limit(0)
        run = uuid.uuid4().hex[:12]
        obs = Observation(f"bulk_{table}_{run}")
        path = store.write(table, rows.observe(obs, F.count(F.lit(1)).alias("n")), run)
        written = obs.get
        store.switch({table: path})
        loaded[table] = store.table(table)
        typed.unpersist()
        results.append((table, failures == 0, int(written["n"])))
    return spark.createDataFrame(results, "table STRING, loaded BOOLEAN, rows BIGINT")
