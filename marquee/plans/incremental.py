"""Incremental refresh: merge lake lines added since the last refresh.

Each run takes the lines up to a target that it writes down before it reads
any. Its state folder holds, as JSON lines with one object per table:

- ``run=<n>/target``: table, after_line and to_line, the range of lines to read;
- ``run=<n>/done``: table and loaded, the table's rows once all are complete.

A run that stopped has a target but isn't done. The next refresh finishes it
first, up to its own target, however much the lake has grown since.

Because the first line in file order wins, a loaded row never changes, and
merging means inserting rows with new ids. Rows whose ids are already in the
table are left out, so inserting again after a stop completes the table. Rows
set aside are kept beside the warehouse: an id whose first line lacks a title
or name stays taken, and ratings wait there for their user or movie. The tables
equal those of a full quarantining refresh over the same lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import COLUMNS, classify_lines
from marquee.plans.refresh import TABLES, publish_marts
from marquee.plans.store import DECLARED, WarehouseStore
from marquee.plans.warehouse import REQUIRED_TEXT, with_known_references
from marquee.sources.appendable import numbered_folders, path_exists, write_once
from marquee.sources.lake import Lake
from marquee.workspace import saved

TARGET = "table STRING, after_line BIGINT, to_line BIGINT"
DONE = "table STRING, loaded BIGINT"


class IncrementalRefresh:
    """Merges a growing lake into the tables of ``store``."""

    def __init__(self, spark: SparkSession, store: WarehouseStore, state_dir: str):
        self.spark, self.store, self.state = spark, store, state_dir.rstrip("/")
        self.aside = f"{store.root}/_set_aside"
        store.create_tables()

    def runs(self) -> list[int]:
        return [n for n in numbered_folders(self.spark, self.state) if path_exists(self.spark, f"{self.state}/run={n}/target")]

    def target(self, run: int) -> dict[str, tuple[int | None, int | None]]:
        rows = self.spark.read.schema(TARGET).json(f"{self.state}/run={run}/target").collect()
        return {r["table"]: (r["after_line"], r["to_line"]) for r in rows}

    def progress(self) -> DataFrame:
        """(run, table, after_line, to_line, loaded) of every run; loaded is
        null while a run isn't done."""
        kinds = {}
        for kind, schema in (("target", TARGET), ("done", DONE)):
            parts = [
                self.spark.read.schema(schema).json(path).select(F.lit(n).alias("run"), "*")
                for n in self.runs()
                if path_exists(self.spark, path := f"{self.state}/run={n}/{kind}")
            ]
            kinds[kind] = reduce(DataFrame.union, parts, self.spark.createDataFrame([], f"run INT, {schema}"))
        return kinds["target"].join(kinds["done"], ["run", "table"], "left")

    def refresh(self, lake: Lake) -> int | None:
        """Finish a stopped run, then merge the lines above its target.
        Returns the number of the new run, or null without new lines."""
        runs = self.runs()
        if runs and not path_exists(self.spark, f"{self.state}/run={runs[-1]}/done"):
            self._merge(lake, runs[-1])
        reached = {t: to for t, (_, to) in self.target(runs[-1]).items()} if runs else dict.fromkeys(TABLES)
        ends = reduce(DataFrame.union, (lake.table(t).agg(F.max("line_no")).select(F.lit(t), "*") for t in TABLES))
        latest = {table: end for table, end in ends.collect()}
        if latest == reached:
            return None
        run = runs[-1] + 1 if runs else 1
        self._write([(t, reached[t], latest[t]) for t in TABLES], TARGET, f"run={run}/target")
        self._merge(lake, run)
        return run

    def _write(self, rows: list[tuple], schema: str, name: str) -> None:
        write_once(self.spark, self.spark.createDataFrame(rows, schema).coalesce(1), f"{self.state}/{name}", "json", self.state)

    def _set_aside(self, table: str, run: int) -> DataFrame:
        """Rows of ``table`` that the run left set aside."""
        schema, path = f"{DECLARED[table]}, line_no BIGINT", f"{self.aside}/run={run}/{table}"
        return self.spark.read.schema(schema).parquet(path) if run else self.spark.createDataFrame([], schema)

    def _insert(self, table: str, rows: DataFrame) -> None:
        """Add the rows whose ids the table doesn't have yet."""
        new = rows.join(self.store.table(table).select("id"), "id", "left_anti").drop("line_no")
        self.spark.sql(f"INSERT INTO {self.store.name(table)} BY NAME SELECT * FROM {{new}}", new=new)

    def _merge(self, lake: Lake, run: int) -> None:
        for table in TABLES:
            after, to = self.target(run)[table]
            lines = lake.table(table).where((F.col("line_no") > (-1 if after is None else after)) & (F.col("line_no") <= (-1 if to is None else to)))
            fresh = classify_lines(table, lines).where("outcome = 'kept'").select(*COLUMNS[table])
            waiting = self._set_aside(table, run - 1)
            fresh = fresh.join(waiting.select("id"), "id", "left_anti")
            # Lines are read as numbers once, however often the rows are used below.
            if table == "ratings":
                fresh = saved(fresh.join(self.store.table(table).select("id"), "id", "left_anti").unionByName(waiting), "fresh")
                good = saved(with_known_references(fresh, self.store.table("users"), self.store.table("movies")), "known")
                aside = fresh.join(good.select("id"), "id", "left_anti")
            else:
                fresh = saved(fresh, "fresh")
                named = F.col(REQUIRED_TEXT[table]).isNotNull()
                good = fresh.where(named)
                taken = self.store.table(table).select("id")
                aside = fresh.where(~named).join(taken, "id", "left_anti").unionByName(waiting)
            # What waits is written first: inserted rows would change it.
            write_once(self.spark, aside, f"{self.aside}/run={run}/{table}")
            self._insert(table, good)
        publish_marts(self.spark, self.store.database)
        self._write([(t, self.store.table(t).count()) for t in TABLES], DONE, f"run={run}/done")
