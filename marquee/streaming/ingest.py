"""Continuous ingestion of write requests with Structured Streaming.

Request files are read as a stream; each micro-batch runs the batch
ingestion job of :mod:`marquee.plans.ingest` against the lake as it is at
that moment (the base tables plus everything earlier batches appended), keyed
by the micro-batch id. Progress lives in the query's checkpoint; outcomes are
staged per batch id and appends are written per batch id, so a batch that is
replayed after a stop finds its outcomes and appends already in place and
changes nothing. Ids therefore stay consecutive across batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import ingest
from marquee.sources.appendable import AppendableLake, path_exists
from marquee.sources.lake import SCHEMAS

INGESTERS = {
    "movie_requests": ("movies", ingest.ingest_movie_requests, ("_seq", "status", "movie_id")),
    "user_requests": ("users", ingest.ingest_user_requests, ("_seq", "status", "user_id")),
    "rating_requests": (
        "ratings",
        ingest.ingest_rating_requests,
        ("_seq", "status", "rating_id", "user_id", "new_user", "score"),
    ),
}


def request_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """A stream over the rows of ``table`` in ``source_dir``.

    The table, one file or a folder of part files, is read whole in the first
    micro-batch, so its requests apply in arrival order whatever the order of
    its files. With ``glob``, files of ``source_dir`` that match it are read
    ``files_per_batch`` at a time, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob is None:
        # Spark streams a plain path only if it is a folder; a pattern may match a file too.
        return reader.parquet(f"{source_dir.rstrip('/')}/{table}.parque[t]")
    return reader.option("pathGlobFilter", glob).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def run_ingest_stream(
    spark: SparkSession,
    requests: DataFrame,
    table: str,
    lake: AppendableLake,
    stage_dir: str,
    checkpoint: str,
    rows_per_bucket: int = ingest.ROWS_PER_BUCKET,
) -> DataFrame:
    """Run the ingestion stream until the available requests are processed
    and return every request's outcome so far."""
    kind, job, columns = INGESTERS[table]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        job(batch.sparkSession, batch, lake, stage_dir, str(batch_id), rows_per_bucket)
        batch.unpersist()

    query = (
        requests.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return staged_outcomes(spark, stage_dir, table)


def staged_outcomes(spark: SparkSession, stage_dir: str, table: str) -> DataFrame:
    kind, _, columns = INGESTERS[table]
    folder = f"{stage_dir}/{kind}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in columns)).limit(0)
    return spark.read.parquet(folder).select(*columns)
