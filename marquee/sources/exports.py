"""Sinks: JSON-lines listings and relational-database export.

Listings are written as one JSON object per line with every key present
(nulls are not dropped) and Unicode text unescaped, in ``line_no`` order
(range-partitioned, sorted within each file). Reading back recovers each
object's ``line_no`` from file order: the k-th object read is matched with
the k-th smallest line number written, using bucketed running counts rather
than one global sort. The objects themselves hold only the listing's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_object(*columns: str) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def with_extra_member(json_text: F.Column, key: str, raw_json_value: F.Column) -> F.Column:
    """Append ``"key": <raw_json_value>`` to a JSON object's text."""
    body = F.expr("substring(_obj, 1, length(_obj) - 1)")
    return F.concat(body, F.lit(f',"{key}":'), raw_json_value, F.lit("}"))


def catalog_json(catalog: DataFrame) -> DataFrame:
    """(line_no, json) for movie catalog rows. ``avg_rating`` is a JSON
    number, or the string label when the movie has no numeric score."""
    base = catalog.select(
        "line_no",
        "avg_rating",
        "avg_rating_label",
        json_object("id", "title", "genre", "year", "ratings_count").alias("_obj"),
    )
    label = F.regexp_replace(F.to_json(F.array("avg_rating_label"), JSON_OPTIONS), r"^\[|\]$", "")
    avg = F.when(F.col("avg_rating").isNull(), label).otherwise(F.col("avg_rating").cast("string"))
    return base.select("line_no", with_extra_member(F.col("_obj"), "avg_rating", avg).alias("json"))


def users_json(users: DataFrame) -> DataFrame:
    return users.select("line_no", json_object("id", "name", "age", "country").alias("json"))


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write the ``json`` column as text files, one object per line, in
    ``line_no`` order."""
    (
        rows.repartitionByRange("line_no")
        .sortWithinPartitions("line_no")
        .select("json")
        .write.mode("errorifexists")
        .text(folder)
    )


def read_json_lines(spark: SparkSession, folder: str, written: DataFrame) -> DataFrame:
    """(line_no, json) of the objects in ``folder``; ``written`` holds the
    ``line_no`` values that were written."""
    from marquee.operators.sequence import number_in_order
    from marquee.sources.csv import with_file_order

    back = with_file_order(spark.read.text(folder), "_order")
    read_rank = number_in_order(back, "_order", back.select("_order"), 0, "_rank")
    line_nos = written.select("line_no")
    written_rank = number_in_order(line_nos, "line_no", line_nos, 0, "_rank")
    return read_rank.join(written_rank, "_rank").select("line_no", F.col("value").alias("json"))


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append ``df`` to a table of an external relational database."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})
