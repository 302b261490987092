"""Session settings the jobs are designed around.

``configure`` only fills settings the caller has not set, so a cluster's own
configuration always wins.

- Adaptive query execution re-plans joins at run time: a dimension table
  that turns out small after filtering is broadcast (Spark checks its actual
  size against ``spark.sql.autoBroadcastJoinThreshold``), skewed join
  partitions such as the hot movie are split, and small shuffle partitions
  are coalesced toward ``advisoryPartitionSizeInBytes``.
- Timestamps are read and bucketed in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 << 20) -> int:
    """A starting number of shuffle partitions for ``input_bytes`` of input,
    about ``target_bytes`` each; adaptive execution coalesces from there."""
    return max(1, -(-input_bytes // target_bytes))
