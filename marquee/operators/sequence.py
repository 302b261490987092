"""Running counts and maxima in arrival order without a single-task window.

A window ordered over a whole table with no partition key runs in one task.
Here rows are cut into contiguous ranges of the order key (buckets); each
bucket computes its local running values in parallel, a table with one row
per bucket turns the bucket totals into offsets, and the offsets are joined
back. The bucket table has at most ``rows / rows_per_bucket + 1`` rows, a size
fixed by the caller's choice, so it is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def with_buckets(df: DataFrame, order: str, span: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of ``order``.

    ``span`` is a cheap frame holding every value of ``order`` (for example
    the raw request table); its min, max and count size the ranges."""
    lo, hi, n = span.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if not n:
        return df.withColumn("_bucket", F.lit(0).cast("long"))
    buckets = max(1, math.ceil(n / rows_per_bucket))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return df.withColumn("_bucket", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))


def _bucket_window(order: str, exclusive: bool = False):
    end = -1 if exclusive else Window.currentRow
    return Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, end)


def running_count(df: DataFrame, order: str, flag: Column, out: str) -> DataFrame:
    """``out`` = number of rows with ``flag`` true up to and including this
    row, in ``order`` (rows must carry ``_bucket``)."""
    f = F.when(flag, F.lit(1)).otherwise(F.lit(0))
    local = df.withColumn("_flag", f).withColumn("_local", F.sum("_flag").over(_bucket_window(order)))
    totals = local.groupBy("_bucket").agg(F.sum("_flag").alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_flag", "_local", "_offset")
    )


def number_in_order(df: DataFrame, order: str, span: DataFrame, start, out: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Consecutive numbers ``start, start + 1, ...`` in ``order``."""
    b = with_buckets(df, order, span, rows_per_bucket)
    numbered = running_count(b, order, F.lit(True), "_k")
    return numbered.withColumn(out, (F.col("_k") - 1 + start).cast("long")).drop("_k", "_bucket")


def assign_with_supplied(
    df: DataFrame, order: str, span: DataFrame, auto: Column, supplied: Column, base, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Ids in arrival order where some rows bring their own id.

    Each automatic row takes 1 + the largest id taken so far; a supplied id
    above that maximum raises it. With c(t) the number of automatic rows up
    to row t and d(j) = e(j) - c(j) for a supplied id e(j):

        max taken after t  = c(t) + max(base, max over supplied j <= t of d(j))

    Adds ``_auto_id`` (automatic rows) and ``_max_before`` (largest taken id
    before the row, for supplied rows)."""
    b = with_buckets(df, order, span, rows_per_bucket)
    a = F.when(auto, F.lit(1)).otherwise(F.lit(0))
    b = b.withColumn("_a", a).withColumn("_c_local", F.sum("_a").over(_bucket_window(order)))
    d_local = F.when(supplied.isNotNull(), supplied - F.col("_c_local"))
    b = (
        b.withColumn("_d_local", d_local)
        .withColumn("_k_incl", F.max("_d_local").over(_bucket_window(order)))
        .withColumn("_k_excl", F.max("_d_local").over(_bucket_window(order, exclusive=True)))
    )
    summary = b.groupBy("_bucket").agg(F.sum("_a").alias("_c_total"), F.max("_d_local").alias("_d_max"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_c_before", F.coalesce(F.sum("_c_total").over(before), F.lit(0)))
    summary = summary.withColumn(
        "_k_before",
        F.greatest(F.lit(base), F.coalesce(F.max(F.col("_d_max") - F.col("_c_before")).over(before), F.lit(base))),
    ).select("_bucket", "_c_before", "_k_before")
    out = b.join(F.broadcast(summary), "_bucket")
    c = F.col("_c_before") + F.col("_c_local")
    k_incl = F.greatest(F.col("_k_before"), F.col("_k_incl") - F.col("_c_before"))
    k_excl = F.greatest(F.col("_k_before"), F.col("_k_excl") - F.col("_c_before"))
    return out.select(
        *df.columns,
        F.when(auto, c + k_incl).cast("long").alias("_auto_id"),
        (c + k_excl).cast("long").alias("_max_before"),
    )


def running_max_before(df: DataFrame, order: str, value: str, out: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``out`` = largest ``value`` among rows strictly before this one in
    ``order`` (null for the first row)."""
    b = with_buckets(df, order, df.select(order), rows_per_bucket)
    local = b.withColumn("_local", F.max(value).over(_bucket_window(order, exclusive=True)))
    maxima = local.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("_bucket", F.max("_bucket_max").over(before).alias("_prefix"))
    return (
        local.join(F.broadcast(prefix), "_bucket")
        .withColumn(out, F.greatest(F.col("_prefix"), F.col("_local")))
        .drop("_local", "_prefix", "_bucket")
    )
