"""Per-request stream checks whose state is a small table of their own.

Both jobs process each micro-batch in ``_seq`` order with ``foreachBatch``
and keep what later batches need as a state snapshot per batch id next to
the query checkpoint: the newest send time seen, or the keys of kept
requests sent within the dedup horizon of it. Each batch reads only the
latest earlier snapshot, so state stays bounded by send time. A replayed
batch finds its output folder in place and does nothing, so the result does
not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.sequence import running_max_before
from marquee.sources.appendable import path_exists, write_once
from marquee.streaming.aggregates import LATENESS, write_updates

RETRY_KEY = ("sent_at", "movie_id", "user_name", "score")


def _batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _latest_state(spark: SparkSession, folder: str, before: int, schema: str) -> DataFrame:
    """The newest state snapshot written by a batch earlier than ``before``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(p)
        if st.getPath().getName().startswith("batch=")
    ]
    earlier = [i for i in ids if i < before]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={max(earlier)}")


def _run(stream: DataFrame, each_batch, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_late_requests(spark: SparkSession, requests: DataFrame, work_dir: str) -> DataFrame:
    """Requests sent more than an hour before the newest earlier send time."""
    out, state = f"{work_dir}/late", f"{work_dir}/high"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if path_exists(session, f"{out}/batch={batch_id}"):
            return
        prior = _latest_state(session, state, batch_id, "high TIMESTAMP").agg(F.max("high")).first()[0]
        rows = running_max_before(batch.select("_seq", "sent_at"), "_seq", "sent_at", "_high_in_batch")
        high = F.greatest(F.col("_high_in_batch"), F.lit(prior).cast("timestamp")) if prior else F.col("_high_in_batch")
        late = rows.withColumn("high", high).where(
            F.col("sent_at") < F.col("high") - F.expr("INTERVAL 1 HOUR")
        ).select(
            "_seq",
            "sent_at",
            "high",
            F.floor(F.unix_micros("high") / 1_000_000 - F.unix_micros("sent_at") / 1_000_000).cast("long").alias("lag_seconds"),
        )
        newest = batch.agg(F.max("sent_at").alias("high"))
        if prior is not None:
            newest = newest.select(F.greatest(F.col("high"), F.lit(prior).cast("timestamp")).alias("high"))
        write_once(session, newest, f"{state}/batch={batch_id}")
        write_once(session, late, f"{out}/batch={batch_id}")

    _run(requests, each_batch, f"{work_dir}/checkpoint")
    return _batches(spark, out, "_seq BIGINT, sent_at TIMESTAMP, high TIMESTAMP, lag_seconds BIGINT").select(
        "_seq", "sent_at", "high", "lag_seconds"
    )


def stream_retry_dedup(spark: SparkSession, requests: DataFrame, work_dir: str) -> DataFrame:
    """Requests that are not retries: the first copy (lowest ``_seq``) of
    each (sent_at, movie_id, user_name, score), nulls equal.

    Spark's own state keeps each request's first copy in the checkpoint until
    the watermark on its send time has passed."""
    firsts = requests.withWatermark("sent_at", LATENESS).groupBy(*RETRY_KEY).agg(F.min("_seq").alias("_seq"))
    writer = firsts.writeStream.outputMode("update").foreachBatch(write_updates(f"{work_dir}/kept"))
    writer.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    kept = _batches(spark, f"{work_dir}/kept", "_seq BIGINT, sent_at TIMESTAMP, movie_id STRING, user_name STRING, score STRING")
    return kept.groupBy(*RETRY_KEY).agg(F.min("_seq").alias("_seq")).select("_seq", *RETRY_KEY)
