"""The warehouse as lasting catalog tables in a named database.

Tables have declared columns and are created once; opening a warehouse again
leaves their rows alone. A refresh writes new folders, records them together
as the next version, and points the tables there. The record is a single
rename, so a stop can't leave tables of two refreshes behind: whoever opens
the warehouse next, also in a session whose catalog is new, finds the tables of
the last complete version.

Parquet tables don't enforce constraints, so :meth:`WarehouseStore.append`
checks a delivery before it writes any of it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.warehouse import REQUIRED_TEXT, WAREHOUSE_COLUMNS, Warehouse, with_known_references
from marquee.sources.appendable import numbered_folders, write_once

DECLARED = {
    "movies": "id INT, title STRING, genre STRING, year INT",
    "users": "id INT, name STRING, age INT, country STRING",
    "ratings": "id INT, user_id INT, movie_id INT, score INT",
}


@dataclass
class WarehouseStore:
    """Tables ``<database>.movies|users|ratings``, and others that jobs add,
    stored as Parquet under ``root``."""

    spark: SparkSession
    root: str
    database: str = "marquee"

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")
        for table, path in self.locations().items():
            self.point(table, path)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def locations(self) -> dict[str, str]:
        """Each table's folder in the last complete version."""
        versions = numbered_folders(self.spark, f"{self.root}/_versions")
        if not versions:
            return {}
        rows = self.spark.read.schema("table STRING, path STRING").json(f"{self.root}/_versions/version={versions[-1]}").collect()
        return {r["table"]: r["path"] for r in rows}

    def create_tables(self) -> None:
        """Create the missing tables with their declared columns, empty."""
        missing = [t for t in DECLARED if not self.spark.catalog.tableExists(self.name(t))]
        if missing:
            self.replace({t: self.spark.createDataFrame([], DECLARED[t]) for t in missing})

    def write(self, table: str, df: DataFrame, run: str) -> str:
        path = f"{self.root}/{table}/run={run}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def point(self, table: str, path: str) -> None:
        name = self.name(table)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            columns = f"({DECLARED[table]})" if table in DECLARED else ""
            self.spark.sql(f"CREATE TABLE {name} {columns} USING parquet LOCATION '{path}'")

    def switch(self, paths: dict[str, str]) -> None:
        """Make these folders the tables' contents, all in one version."""
        versions = numbered_folders(self.spark, f"{self.root}/_versions")
        version = self.spark.createDataFrame(list((self.locations() | paths).items()), "table STRING, path STRING")
        write_once(self.spark, version.coalesce(1), f"{self.root}/_versions/version={versions[-1] + 1 if versions else 0}", "json")
        for table, path in paths.items():
            self.point(table, path)

    def replace(self, frames: dict[str, DataFrame]) -> None:
        """Write every frame first, then switch all tables."""
        run = uuid.uuid4().hex[:12]
        self.switch({t: self.write(t, df, run) for t, df in frames.items()})

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def warehouse(self) -> Warehouse:
        return Warehouse(movies=self.table("movies"), users=self.table("users"), ratings=self.table("ratings"))

    def append(self, delivery: dict[str, DataFrame], staging_dir: str) -> list[str]:
        """Append cleaned rows to their tables, or nothing at all: the rules
        that the delivery breaks, none if it was accepted.

        Loaded rows never change. A rating may refer to users and movies of the
        same delivery. Columns are matched by name."""
        staged = {}
        for table in DECLARED:
            if table in delivery:
                path = f"{staging_dir.rstrip('/')}/{table}"
                delivery[table].select(*WAREHOUSE_COLUMNS[table]).write.mode("errorifexists").parquet(path)
                staged[table] = self.spark.read.parquet(path)
        broken = [f"{table}: {rule}" for table in staged for rule, rows in self._violations(table, staged).items() if not rows.isEmpty()]
        if not broken:
            for table, rows in staged.items():
                self.spark.sql(f"INSERT INTO {self.name(table)} BY NAME SELECT * FROM {{rows}}", rows=rows)
        return broken

    def _violations(self, table: str, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Rows of the delivery that break each rule of the table."""
        rows = staged[table]
        low, high = rows.agg(F.min("id"), F.max("id")).first()
        # New ids usually lie above all stored ones: the range skips the rest.
        taken = self.table(table).where(F.col("id").between(low, high)).select("id")
        found = {
            "id missing": rows.where("id IS NULL"),
            "id repeated": rows.groupBy("id").count().where("count > 1"),
            "id already loaded": rows.select("id").join(taken, "id", "left_semi"),
        }
        if table in REQUIRED_TEXT:
            return found | {f"{REQUIRED_TEXT[table]} missing": rows.where(F.col(REQUIRED_TEXT[table]).isNull())}
        parents = {}
        for parent in ("users", "movies"):
            ids = self.table(parent).select("id")
            parents[parent] = ids.union(staged[parent].select("id")) if parent in staged else ids
        known = with_known_references(rows, parents["users"], parents["movies"])
        return found | {
            "score out of range": rows.where(~F.coalesce(F.col("score").between(1, 5), F.lit(False))),
            "user or movie not loaded": rows.select("id").join(known, "id", "left_anti"),
        }
