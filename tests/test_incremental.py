"""The incremental refresh ends with the tables of a full refresh, also after
a stop between any two of its writes."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tables import tables_dir
from marquee.plans import incremental
from marquee.plans.incremental import IncrementalRefresh
from marquee.plans.store import WarehouseStore
from marquee.plans.warehouse import WAREHOUSE_COLUMNS, loaded_warehouse
from marquee.sources.lake import Lake

TABLES = ("movies", "users", "ratings")


def up_to(lake, share):
    """The lake's lines below this share of its line numbers."""
    return Lake(**{t: lake.table(t).where(F.col("line_no") < lake.table(t).agg(F.max("line_no")).first()[0] * share) for t in TABLES})


def assert_loaded(store, lake):
    full = loaded_warehouse(lake)
    for table, columns in WAREHOUSE_COLUMNS.items():
        assert_same_rows(store.table(table).select(*columns).collect(), full.table(table).select(*columns).collect())


def job_in(spark, root, database):
    return IncrementalRefresh(spark, WarehouseStore(spark, f"{root}/warehouse", database), f"{root}/state")


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [0, 1, 4, 7])
def test_a_stopped_run_is_finished_first(spark, monkeypatch, writes):
    """Runs of a refresh write a target, then for each table what waits and
    what is loaded, and last that they are done."""
    lake = Lake.read(spark, tables_dir("odd"))
    job = job_in(spark, tempfile.mkdtemp(prefix="stopped-"), f"stopped_{writes}")
    assert job.refresh(up_to(lake, 0.4)) == 1
    left = [writes]

    def counted(write):
        def call(*args, **kwargs):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return write(*args, **kwargs)

        return call

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_once", counted(incremental.write_once))
        patched.setattr(IncrementalRefresh, "_insert", counted(IncrementalRefresh._insert))
        with pytest.raises(Stopped):
            job.refresh(up_to(lake, 0.7))
    job.refresh(lake)
    assert_loaded(job.store, lake)
    progress = {(r["run"], r["table"]): r for r in job.progress().collect()}
    assert max(run for run, _ in progress) == (3 if writes else 2)
    for run in range(2, 4 if writes else 3):
        for table in TABLES:
            assert progress[run, table]["after_line"] == progress[run - 1, table]["to_line"]
    middle = loaded_warehouse(up_to(lake, 0.7))
    if writes:
        assert {t: progress[2, t]["loaded"] for t in TABLES} == {t: middle.table(t).count() for t in TABLES}


def test_no_new_lines_no_run(spark):
    lake = Lake.read(spark, tables_dir("odd"))
    root = tempfile.mkdtemp(prefix="unchanged-")
    assert job_in(spark, root, "unchanged").refresh(up_to(lake, 0)) is None
    assert job_in(spark, root, "unchanged").refresh(lake) == 1
    assert job_in(spark, root, "unchanged").refresh(lake) is None
    assert_loaded(job_in(spark, root, "unchanged").store, lake)


def test_rows_are_stored_before_they_are_checked_and_inserted(spark, monkeypatch):
    plans, insert = [], IncrementalRefresh._insert

    def noted(job, table, rows):
        plans.append(rows._jdf.queryExecution().toString())
        insert(job, table, rows)

    monkeypatch.setattr(IncrementalRefresh, "_insert", noted)
    job_in(spark, tempfile.mkdtemp(prefix="stored-"), "stored").refresh(Lake.read(spark, tables_dir("odd")))
    assert len(plans) == 3 and not any("Window" in plan for plan in plans)
