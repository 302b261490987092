"""Refresh jobs load the warehouse that the session names."""

import tempfile

from tables import tables_dir
from marquee import jobs
from marquee.plans.store import WarehouseStore


def test_jobs_share_a_named_warehouse(spark):
    root, folder = tempfile.mkdtemp(prefix="named-"), tables_dir("sf0.001")
    spark.conf.set(jobs.WAREHOUSE_FOLDER, root)
    spark.conf.set(jobs.WAREHOUSE_DATABASE, "named_test")
    try:
        loaded = {r.table: r.loaded for r in jobs.full_refresh(spark, folder).collect()}
        assert {t: spark.table(f"named_test.{t}").count() for t in loaded} == loaded
        loaded = {r.table: r.loaded for r in jobs.full_refresh_quarantine(spark, folder).collect()}
        assert {t: spark.table(f"named_test.{t}").count() for t in loaded} == loaded
    finally:
        spark.conf.unset(jobs.WAREHOUSE_FOLDER)
        spark.conf.unset(jobs.WAREHOUSE_DATABASE)
    assert WarehouseStore(spark, root, "named_test").table("quarantine").count() > 0
