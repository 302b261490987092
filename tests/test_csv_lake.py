"""CSV lake files: header-only creation, appends in file order, the
service's trimmed reading, and the cleaning helpers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import sequential_model as model
from tables import tables_dir
from marquee.operators.cleaning import dedup_keep_first, filter_score_range
from marquee.sources.csv import append_csv, init_lake, overwrite_csv, scan_csv, scan_raw, select_fields
from marquee.sources.lake import read_table

FIELDS = ("id", "name", "age", "country")


def test_init_append_and_scan_raw(spark):
    root = tempfile.mkdtemp(prefix="csv-lake-")
    init_lake(spark, root, {"users": FIELDS})
    assert scan_raw(spark, f"{root}/users", FIELDS).count() == 0
    init_lake(spark, root, {"users": FIELDS})
    # Made-up user rows with padding, a comma, a quote and a missing value.
    first = spark.createDataFrame(
        [(1, " 1 ", "Ana, Jr.", "19", None), (2, "2", 'Ben "B"', None, " Peru ")],
        "_seq BIGINT, id STRING, name STRING, age STRING, country STRING",
    )
    second = spark.createDataFrame([(3, "3", "Caio", "39", "Chile")], first.schema)
    append_csv(first, f"{root}/users", FIELDS, order="_seq")
    append_csv(second, f"{root}/users", FIELDS, order="_seq")
    got = [tuple(r) for r in scan_raw(spark, f"{root}/users", FIELDS).orderBy("line_no").collect()]
    assert [row[1:] for row in got] == [
        ("1", "Ana, Jr.", "19", ""),
        ("2", 'Ben "B"', "", "Peru"),
        ("3", "Caio", "39", "Chile"),
    ]
    assert sorted(os.listdir(f"{root}/users")) == ["part=00000", "part=00001", "part=00002"]


def test_missing_dataset_reads_as_empty(spark):
    assert scan_raw(spark, tempfile.mkdtemp() + "/absent", FIELDS).count() == 0


def test_each_field_needs_exactly_one_header(spark):
    df = spark.createDataFrame([("1", "2", "3", "4")], [" ID ", "Títle", "User ID", "movie-id"])
    got = select_fields(df, ["movie_id", "user_id", "id", "title"])
    assert got.columns == ["movie_id", "user_id", "id", "title"] and tuple(got.first()) == ("4", "3", "1", "2")
    for fields in (["genre"], ["movie id", "id", "score"]):
        with pytest.raises(ValueError):
            select_fields(df, fields)
    with pytest.raises(ValueError):
        select_fields(df.toDF("id", "ID.", "a", "b"), ["id"])


def test_parts_follow_their_numbers(spark):
    # Made-up part folders around the number where text order breaks.
    root = tempfile.mkdtemp(prefix="csv-parts-")
    for number, value in ((100000, "later"), (99999, "earlier")):
        spark.createDataFrame([(value,)], "name STRING").write.option("header", "true").csv(f"{root}/part={number}")
    assert [r.name for r in scan_csv(spark, root, ["name"]).orderBy("line_no").collect()] == ["earlier", "later"]


def test_overwrite_replaces_an_existing_dataset(spark):
    root = tempfile.mkdtemp(prefix="csv-rewrite-") + "/users"
    for value in ("first", "second"):
        overwrite_csv(spark.createDataFrame([(1, value)], "line_no BIGINT, name STRING"), root, ["name"], "line_no")
        assert [r.name for r in scan_csv(spark, root, ["name"]).collect()] == [value]


def test_range_filter_then_first_line_per_id(spark):
    rows = spark.createDataFrame(
        [(4, 9, 10), (4, 3, 11), (5, 2, 12), (5, 5, 13)], "id INT, score INT, line_no BIGINT"
    )
    kept = dedup_keep_first(filter_score_range(rows)).orderBy("id").collect()
    assert [(r["id"], r["score"]) for r in kept] == [(4, 3), (5, 2)]
    assert dedup_keep_first(rows).where(F.col("id") == 4).first()["score"] == 9


def as_text(values):
    """One record as the files hold it."""
    quoted = ('"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v for v in (v or "" for v in values))
    return ",".join(quoted)
