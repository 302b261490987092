"""Rewriting a lake dataset as CSV, in a given column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.sequence import number_in_order
from marquee.sources.csv import number_lines, overwrite_csv, scan_csv
from marquee.sources.lake import RATING_FIELDS


def rewrite_lake_dataset(spark: SparkSession, raw: DataFrame, folder: str, columns=RATING_FIELDS) -> DataFrame:
    """Write ``raw`` to ``folder`` in ``columns`` order (other columns are
    dropped, nulls become empty fields, file order follows ``line_no``) and
    return the dataset read back as (line_no, columns...).

    The files carry no line numbers, so the k-th line read back is matched
    with the k-th smallest ``line_no`` written; the ranks come from the files'
    sizes and from bucketed running counts, not a single global sort."""
    overwrite_csv(raw, folder, columns, "line_no")
    back = scan_csv(spark, folder, columns, multiline=True).withColumnRenamed("line_no", "_order")
    read_rank = number_lines(back, "_order", "_rank")
    written = raw.select("line_no")
    written_rank = number_in_order(written, "line_no", written, 0, "_rank")
    return read_rank.join(written_rank, "_rank").select(
        "line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]
    )
