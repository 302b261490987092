"""Streaming aggregates over request and lake-line streams.

Running aggregates keep their state in the query checkpoint (Spark's state
store) and write the rows each micro-batch changed to a table folder, one
sub-folder per batch id; the current value of a key is its row from the
latest batch. Windowed counts use a watermark on ``sent_at`` so state for
old windows is dropped and each window is written once, when it can no
longer change.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.exact import SUM_COLUMNS, floor_of_mean
from marquee.plans.catalog import catalog_stats
from marquee.plans.ingest import OK, validate_rating_requests
from marquee.sources.appendable import write_once
from marquee.sources.lake import SCHEMAS

LATENESS = "4 days"


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_updates(folder: str):
    """foreachBatch sink: the batch's updated rows under ``batch=<id>``; a
    replayed batch finds its folder in place and writes nothing."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.sparkSession, batch, f"{folder}/batch={batch_id}")

    return sink


def latest_rows(spark: SparkSession, folder: str, keys, schema: str) -> DataFrame:
    """The newest row per key across the update batches in ``folder``."""
    from marquee.sources.appendable import path_exists

    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(folder)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")


def stream_rating_stats_by_movie(
    spark: SparkSession, requests: DataFrame, raw_movies: DataFrame, out_dir: str, checkpoint: str
) -> DataFrame:
    """Per movie id text: accepted requests, their mean score and the latest
    send time, updated after every micro-batch."""
    judged = validate_rating_requests(requests, raw_movies).where(F.col("status") == OK)
    stats = judged.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("score_value").alias("avg_score"),
        F.max("sent_at").alias("last_sent_at"),
    )
    _run(stats.writeStream.outputMode("update").foreachBatch(write_updates(out_dir)), checkpoint)
    return latest_rows(
        spark, out_dir, ["movie_id"], "movie_id STRING, requests BIGINT, avg_score DOUBLE, last_sent_at TIMESTAMP"
    )


def stream_catalog_counts(spark: SparkSession, rating_lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Per trimmed movie id text of appended rating lines: line count,
    numeric score count and the floored mean, as the catalog shows them."""
    state = catalog_stats(rating_lines)
    _run(state.writeStream.outputMode("update").foreachBatch(write_updates(out_dir)), checkpoint)
    sums = ", ".join(f"{name} {kind}" for name, kind in SUM_COLUMNS.items())
    latest = latest_rows(spark, out_dir, ["movie_id"], f"movie_id STRING, ratings_count BIGINT, numeric_scores BIGINT, {sums}")
    return latest.select("movie_id", "ratings_count", "numeric_scores", floor_of_mean(F.col("numeric_scores")).alias("avg_rating"))


def hourly_request_counts(requests: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of ``sent_at`` with a 4-day watermark."""
    judged = validate_rating_requests(requests, raw_movies)
    return (
        judged.withWatermark("sent_at", LATENESS)
        .groupBy(F.window("sent_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == OK).alias("accepted"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "requests",
            "accepted",
        )
    )


def end_of_stream_marker(spark: SparkSession, folder: str, after: datetime.datetime, table: str = "rating_requests") -> None:
    """Write two control files, each one row sent more than the lateness
    limit after ``after``. The first batch that reads one moves the
    watermark past every real window; the batch that reads the second then
    emits those windows in append mode. The control rows' own window never
    closes, so it is never emitted."""
    names = [f.strip().split(" ")[0] for f in SCHEMAS[table].split(",")]
    row = tuple(-1 if n == "_seq" else after + datetime.timedelta(days=5) if n == "sent_at" else None for n in names)
    for part in ("end-1", "end-2"):
        spark.createDataFrame([row], SCHEMAS[table]).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{part}")


def stream_hourly_request_counts(
    spark: SparkSession, requests: DataFrame, raw_movies: DataFrame, work_dir: str, last_sent: datetime.datetime
) -> DataFrame:
    """Hourly request counts, written in append mode as windows close.

    The stream is the request files together with a control folder. After
    all available requests are processed, control rows past the lateness
    limit are dropped into that folder and the query is restarted from its
    checkpoint, which advances the watermark and closes the remaining
    windows."""
    control = f"{work_dir}/control"
    jvm_mkdirs(spark, control)
    control_stream = (
        spark.readStream.schema(SCHEMAS["rating_requests"])
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(control)
    )
    counts = hourly_request_counts(requests.unionByName(control_stream), raw_movies)
    out_dir = f"{work_dir}/hourly"
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    _run(writer, f"{work_dir}/checkpoint")
    end_of_stream_marker(spark, control, last_sent)
    _run(counts.writeStream.outputMode("append").format("parquet").option("path", out_dir), f"{work_dir}/checkpoint")
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT, accepted BIGINT"
    ).parquet(out_dir)


def jvm_mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
