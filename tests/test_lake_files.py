"""Rewriting the ratings dataset as CSV reads back unchanged, in order."""

import tempfile

from tables import tables_dir
from marquee.plans.lake_files import rewrite_lake_dataset
from marquee.sources.csv import append_csv, number_lines, scan_csv
from marquee.sources.lake import read_table


def test_rewrite_round_trip(spark):
    raw = read_table(spark, tables_dir("odd"), "lake_ratings")
    folder = tempfile.mkdtemp(prefix="rewrite-") + "/ratings"
    got = {r["line_no"]: tuple(r)[1:] for r in rewrite_lake_dataset(spark, raw, folder).collect()}
    fields = ("id", "user_id", "movie_id", "score")
    want = {r["line_no"]: tuple("" if r[f] is None else r[f] for f in fields) for r in raw.collect()}
    assert got == want


def test_quoted_text_round_trips(spark):
    # Made-up field values with separators, quotes, line breaks and padding.
    rows = [(0, "1", " 2 ", "3", 'say "hi", ok'), (1, "2", "", None, "line\nbreak"), (2, None, "x,y", '"', "5")]
    raw = spark.createDataFrame(rows, "line_no BIGINT, id STRING, user_id STRING, movie_id STRING, score STRING")
    folder = tempfile.mkdtemp(prefix="rewrite-") + "/ratings"
    got = sorted(tuple(r) for r in rewrite_lake_dataset(spark, raw, folder).collect())
    assert got == [
        (0, "1", " 2 ", "3", 'say "hi", ok'),
        (1, "2", "", "", "line\nbreak"),
        (2, "", "x,y", '"', "5"),
    ]


def test_lines_read_from_several_files_are_numbered_without_moving_them(spark, tmp_path):
    rows = spark.createDataFrame([(i, str(i), "a\nb" if i % 7 == 0 else "c") for i in range(500)], "line_no LONG, id STRING, comment STRING")
    for part in range(3):
        append_csv(rows.where(f"line_no % 3 = {part}").repartition(part + 1, "id"), f"{tmp_path}/lines", ("id", "comment"))
    scan = scan_csv(spark, f"{tmp_path}/lines", ("id", "comment"), multiline=True)
    numbered = number_lines(scan, "line_no", "place")
    found = numbered.orderBy("line_no").collect()
    assert [r["place"] for r in found] == list(range(500))
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
