"""A lake that ingestion can append to.

The base lake is a folder of read-only tables. Every accepted batch is
appended under ``append_root/<table>/batch=<id>/`` with ``line_no`` values
continuing after the largest one so far, so file order is kept. A batch
folder is written once: if it already exists the append
is skipped, which makes a rerun of the same batch id a no-op. A batch is
written to its own attempt folder first and renamed into place once complete,
so readers never see half of a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.sequence import number_in_order
from marquee.sources.lake import SCHEMAS, Lake, read_table

LAKE_FIELDS = {
    "lake_movies": ("id", "title", "genre", "year"),
    "lake_users": ("id", "name", "age", "country"),
    "lake_ratings": ("id", "user_id", "movie_id", "score", "comment"),
}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder into place (atomic on HDFS and local disks)."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")


def numbered_folders(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the sub-folders named ``<name>=<number>``, ascending."""
    fs, path = _fs_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.partition("=")[2]) for n in names if n.partition("=")[2].isdigit())


def write_once(spark: SparkSession, df: DataFrame, path: str, format: str = "parquet", attempts_in: str | None = None) -> None:
    """Write ``df`` to ``path`` unless a complete copy is already there; the
    rows go to an attempt folder, beside it or in ``attempts_in``, that is
    renamed into place when done."""
    if path_exists(spark, path):
        return
    parent, leaf = path.rstrip("/").rsplit("/", 1)
    attempt = f"{attempts_in or parent}/_attempts/{leaf}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").option("ignoreNullFields", "false").format(format).save(attempt)
    rename(spark, attempt, path)


class AppendableLake:
    def __init__(self, spark: SparkSession, base_dir: str, append_root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.append_root = append_root.rstrip("/")

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.append_root}/{table}/batch={batch_id}"

    def has_batch(self, table: str, batch_id: str) -> bool:
        return path_exists(self.spark, self.batch_path(table, batch_id))

    def table(self, name: str) -> DataFrame:
        base = read_table(self.spark, self.base_dir, name)
        folder = f"{self.append_root}/{name}"
        if not path_exists(self.spark, folder):
            return base
        added = (
            self.spark.read.schema(SCHEMAS[name])
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(folder)
        )
        return base.unionByName(added)

    def lake(self) -> Lake:
        return Lake(
            movies=self.table("lake_movies"), users=self.table("lake_users"), ratings=self.table("lake_ratings")
        )

    def append(self, table: str, rows: DataFrame, order: str, batch_id: str) -> None:
        """Append ``rows`` (text fields plus the ``order`` column) as one
        batch, numbering lines after the current last line."""
        if self.has_batch(table, batch_id):
            return
        last = self.table(table).agg(F.max("line_no")).first()[0]
        start = (last if last is not None else -1) + 1
        fields = LAKE_FIELDS[table]
        cols = [F.col(f).cast("string") if f in rows.columns else F.lit(None).cast("string") for f in fields]
        prepared = rows.select(*[c.alias(f) for c, f in zip(cols, fields)], F.col(order))
        numbered = number_in_order(prepared, order, prepared.select(order), start, "line_no")
        attempt = f"{self.append_root}/_attempts/{table}/{batch_id}-{uuid.uuid4().hex[:12]}"
        numbered.select(*fields, "line_no").write.mode("errorifexists").parquet(attempt)
        rename(self.spark, attempt, self.batch_path(table, batch_id))
