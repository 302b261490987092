"""A profile of the lake's columns: how full, varied and numeric they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import null_tokens_to_null, read_int
from marquee.sources.lake import Lake


def _values(table: str, lines: DataFrame) -> DataFrame:
    """(table, field, value, lines): the lines of each value of each column."""
    fields = [c for c in lines.columns if c != "line_no"]
    cells = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), null_tokens_to_null(f).alias("value")) for f in fields)))
    found = lines.select(cells.alias("cell")).groupBy("cell.field", "cell.value").agg(F.count(F.lit(1)).alias("lines"))
    # A column of an empty file has a profile, too.
    every = lines.sparkSession.createDataFrame([(f, None, 0) for f in fields], "field STRING, value STRING, lines BIGINT")
    return found.unionByName(every).select(F.lit(table).alias("table"), "*")


def lake_profile(lake: Lake) -> DataFrame:
    """One row per file and column: lines, those with a value, different
    values, those that read as whole numbers, their range, and the most frequent
    value (ties: first in binary order).

    Equal values are counted together first, so each is read as a number once
    and a value that fills a third of the lines weighs no more than others."""
    values = reduce(DataFrame.unionByName, (_values(t, lake.table(t)) for t in ("movies", "users", "ratings")))
    filled, number = F.col("value").isNotNull(), F.col("number")
    top = F.min(F.when(filled, F.struct(-F.col("lines"), "value")))
    return (
        values.withColumn("number", read_int("value"))
        .groupBy("table", "field")
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum(F.when(filled, F.col("lines"))), F.lit(0)).alias("filled"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.when(number.isNotNull(), F.col("lines"))), F.lit(0)).alias("numbers"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            top.alias("top"),
        )
        .select("*", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.col1"), F.lit(0)).alias("top_lines"))
        .drop("top")
    )
