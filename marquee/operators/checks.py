"""Integrity checks that return the violating rows.

Parquet tables do not enforce keys, not-null or check constraints, so each
warehouse rule is a job of its own. An empty result means the rule holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import null_tokens_to_null, read_int, read_strict_int
from marquee.operators.cleaning import NUMERIC_FIELDS, field_fails


def cast_failures(table: str, raw: DataFrame) -> DataFrame:
    """(table, line_no, field, value) for every numeric field of every line
    that the cleaning cannot read; ``value`` is the raw text."""
    spec = NUMERIC_FIELDS[table]
    fields = [(f, True) for f in spec["required"]] + [(f, False) for f in spec["optional"]]
    cells = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f).alias("value"),
                field_fails(f, required).alias("failed"),
            )
            for f, required in fields
        ]
    )
    return (
        raw.select("line_no", F.explode(cells).alias("cell"))
        .where(F.col("cell.failed"))
        .select(
            F.lit(table).alias("table"),
            "line_no",
            F.col("cell.field").alias("field"),
            F.col("cell.value").alias("value"),
        )
    )


def check_primary_key(table: str, raw: DataFrame) -> DataFrame:
    """(table, id, lines) for ids that are null on some line or repeated.

    Ids are read with the cleaning's number reading, so '7', ' 7' and '7.0'
    are the same key; an unreadable id reads as null."""
    ids = raw.select(read_int(null_tokens_to_null("id")).alias("id"))
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("id").isNull() | (F.col("lines") > 1)).select(
        F.lit(table).alias("table"), "id", "lines"
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_score_range(raw_ratings: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Raw rating lines whose strictly read integer score lies outside
    ``lo``..``hi``; scores that are not strict integers are not range
    failures."""
    score = read_strict_int("score")
    return raw_ratings.select("line_no", "id", score.alias("score")).where(
        F.col("score").isNotNull() & ~F.col("score").between(lo, hi)
    )


def duplicate_ids(table: str, raw: DataFrame, content_fields) -> DataFrame:
    """(table, id, lines, contents, kept_line) for ids on two or more lines.

    ``contents`` counts distinct tuples of the other raw fields, with null
    distinct from ''."""
    content = F.struct(*[F.col(f) for f in content_fields])
    lines = raw.select(
        read_int(null_tokens_to_null("id")).alias("id"), "line_no", content.alias("_content")
    ).where(F.col("id").isNotNull())
    return (
        lines.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("_content").alias("contents"),
            F.min("line_no").alias("kept_line"),
        )
        .where(F.col("lines") > 1)
        .select(F.lit(table).alias("table"), "id", "lines", "contents", "kept_line")
    )
