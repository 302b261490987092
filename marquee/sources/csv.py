"""Raw lake files as CSV: reading with file order, appending and rewriting.

Reading keeps every field as text and adds ``line_no``, a BIGINT that grows
with file order: files are ranked by path and split start (a table with one
row per split), and rows inside a split keep their read order. Appends go to
new zero-padded numbered sub-folders, so path order is append order.

Quoting is standard CSV in both directions: a field holding the separator, a
quote or a line break is quoted, with inner quotes doubled. White space is
kept as written. Quoted line breaks need ``multiline=True`` on read, which
reads each file in one task, so it is opt-in.
"""

from __future__ import annotations

import re
import unicodedata
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import blank_as_empty
from marquee.sources.appendable import path_exists, rename

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}
ROW_BITS = 33
#: Line numbers reserved for each of several exports.
EXPORT_LINES = 1 << 53


def _letters(name: str) -> str:
    """A header's letters and digits, without case and accents."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", name.casefold()) if ch.isalnum())


def select_fields(df: DataFrame, fields) -> DataFrame:
    """The columns of ``df`` whose headers stand for ``fields``, under these
    names. Headers may differ from the fields in case, accents, padding and
    punctuation. A field that no header or several headers stand for is an
    error: guessing would load the wrong data."""
    chosen = []
    for field in fields:
        found = [i for i, header in enumerate(df.columns) if _letters(header) == _letters(field)]
        if len(found) != 1:
            raise ValueError(f"{len(found)} headers of {df.columns} stand for field {field!r}")
        chosen.append(found[0])
    positions = [f"_{i}" for i in range(len(df.columns))]
    return df.toDF(*positions).select(*[F.col(positions[i]).alias(f) for i, f in zip(chosen, fields)])


def _part_numbers(path: str):
    """The part numbers in a path as integers, so that part 100000 follows
    part 99999."""
    return F.transform(F.regexp_extract_all(path, F.lit("part[=-]([0-9]+)"), F.lit(1)), lambda n: n.cast("long"))


def with_file_order(df: DataFrame, out: str = "line_no") -> DataFrame:
    """Add a BIGINT that orders rows as they appear in the files."""
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))).alias("_row"),
    )
    splits = tagged.select("_file", "_start").distinct()
    ranked = splits.withColumn(
        "_split", (F.row_number().over(Window.orderBy(_part_numbers("_file"), "_file", "_start")) - 1).cast("long")
    )
    out_col = (F.col("_split") * F.lit(1 << ROW_BITS) + F.col("_row")).alias(out)
    # Without the hint, all lines would be shuffled to meet this small table.
    return tagged.join(F.broadcast(ranked), ["_file", "_start"]).select(*df.columns, out_col)


def number_lines(scan: DataFrame, order: str, out: str) -> DataFrame:
    """Number a whole scan's lines from 0, given the file order of ``scan_csv``.
    Lines of a split follow one another, so the splits' sizes are all it takes."""
    split = F.shiftright(order, ROW_BITS)
    sizes = scan.groupBy(split.alias("_split")).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_split", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return scan.join(F.broadcast(starts), split == F.col("_split")).select(*scan.columns, (F.col(order) + F.col("_shift")).alias(out))


def scan_csv(spark: SparkSession, path: str, fields, multiline: bool = False) -> DataFrame:
    """All-text CSV scan of ``fields``, matched to the file's headers, with
    ``line_no``. Blank lines are skipped, short rows are padded with nulls and
    extra fields dropped."""
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
    return with_file_order(select_fields(raw, fields))


def scan_exports(spark: SparkSession, paths: list[str], fields) -> DataFrame:
    """CSV exports of one dataset, one after another in the order given, with
    ``line_no``. Each has headers of its own: columns may be spelled and ordered
    differently, and others are ignored. An export without lines adds none; one
    that lacks a field is an error."""
    parts = []
    for i, path in enumerate(paths):
        rows = scan_csv(spark, path, fields, multiline=True)
        parts.append(rows.withColumn("line_no", F.col("line_no") + F.lit(i * EXPORT_LINES)))
    return reduce(DataFrame.unionByName, parts)


def scan_raw(spark: SparkSession, path: str, fields, multiline: bool = False) -> DataFrame:
    """The service's view of a lake file: (line_no, fields...) trimmed, with
    missing values as ''. A missing file gives no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line_no BIGINT, " + ", ".join(f"{f} STRING" for f in fields))
    df = scan_csv(spark, path, fields, multiline)
    return df.select("line_no", *[blank_as_empty(f).alias(f) for f in fields])


def init_lake(spark: SparkSession, lake_dir: str, headers: dict[str, tuple]) -> None:
    """Create each missing lake dataset with only its header; existing ones
    are left alone. The lake root must exist."""
    if not path_exists(spark, lake_dir):
        raise FileNotFoundError(lake_dir)
    for name, fields in headers.items():
        empty = spark.createDataFrame([], ", ".join(f"`{f}` STRING" for f in fields))
        empty.coalesce(1).write.mode("ignore").options(**WRITE_OPTIONS).csv(f"{lake_dir}/{name}/part=00000")


def _parts(spark: SparkSession, folder: str) -> dict[int, str]:
    """The dataset's parts: their folder names by number."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return {int(re.match("part=([0-9]+)", n)[1]): n for n in sorted(names) if n.startswith("part=")}


def append_csv(df: DataFrame, folder: str, columns, order: str | None = None, batch: str | None = None) -> str:
    """Append rows in ``columns`` order as a new numbered part of the
    dataset; returns the part folder.

    The part is complete before it joins the dataset. It carries the name of
    its ``batch``: appending that batch again finds it and writes nothing."""
    spark, parts = df.sparkSession, _parts(df.sparkSession, folder)
    suffix = "" if batch is None else f".{batch}"
    for name in parts.values():
        if batch is not None and name.partition(".")[2] == batch:
            return f"{folder}/{name}"
    rows = df
    if order:
        rows = rows.repartitionByRange(order).sortWithinPartitions(order)
    attempt = f"{folder.rstrip('/').rpartition('/')[0]}/_attempts/{uuid.uuid4().hex[:12]}"
    rows.select(*columns).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(attempt)
    part = f"{folder}/part={max(parts, default=-1) + 1:05d}{suffix}"
    rename(spark, attempt, part)
    return part


def overwrite_csv(df: DataFrame, folder: str, columns, order: str) -> None:
    """Write the dataset in ``columns`` order with nulls as empty fields,
    keeping ``order`` as file order (range-partitioned, sorted within).

    The new files are complete before they take the folder's place. What was
    there moves to a sibling folder, so ``df`` may read it until then."""
    spark, attempt = df.sparkSession, f"{folder}-new-{uuid.uuid4().hex[:12]}"
    rows = df.select(order, *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])
    (
        rows.repartitionByRange(order)
        .sortWithinPartitions(order)
        .select(*columns)
        .write.mode("errorifexists")
        .options(**WRITE_OPTIONS)
        .csv(attempt)
    )
    if path_exists(spark, folder):
        rename(spark, folder, attempt.replace("-new-", "-old-"))
    rename(spark, attempt, folder)
