"""Where jobs write their intermediate and output datasets.

Jobs that must write (the warehouse, lake appends, exports, staging) take an
explicit folder. When a caller does not give one, :func:`run_folder` makes a
fresh sub-folder of the session's ``spark.checkpoint.dir``, which on a
cluster names shared storage that every executor can reach. Only in local
mode, where that setting is unset, does it fall back to a new local temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Spark's own setting: drop an execution's shuffle files when it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs that write need a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="marquee-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written to and read back from the run's shared folder, so that
    later steps neither recompute them nor depend on one executor's disk."""
    spark: SparkSession = df.sparkSession
    folder, before = run_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
