"""Streams give the batch answers whatever the micro-batch split, and a
restart from the checkpoint neither repeats nor loses requests."""

import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import sequential_model as model
from tables import tables_dir
from marquee import jobs
from marquee.sources.appendable import AppendableLake
from marquee.sources.lake import Lake
from marquee.streaming import aggregates
from marquee.streaming import requests as request_checks
from marquee.streaming.ingest import request_stream, run_ingest_stream

PARTS = 4


@pytest.fixture(scope="module")
def folder():
    return tables_dir("odd")


def split_requests(folder, table, target, parts=PARTS):
    """Write the request table as ``parts`` files in _seq order."""
    rows = pq.read_table(f"{folder}/{table}.parquet").sort_by("_seq")
    step = -(-rows.num_rows // parts)
    os.makedirs(target, exist_ok=True)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), f"{target}/part-{i:03d}.parquet")
    return rows


@pytest.mark.parametrize("table", ["movie_requests", "user_requests", "rating_requests"])
def test_ingest_stream_with_restart_matches_sequential_model(spark, folder, table):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    source = f"{work}/source"
    rows = pq.read_table(f"{folder}/{table}.parquet").sort_by("_seq")
    step = -(-rows.num_rows // PARTS)
    os.makedirs(source)
    lake = AppendableLake(spark, folder, f"{work}/lake")
    for i in range(PARTS):
        # New request files arrive; the query restarts from its checkpoint each time.
        pq.write_table(rows.slice(i * step, step), f"{source}/part-{i:03d}.parquet")
        stream = request_stream(spark, source, table, glob="part-*.parquet")
        got = run_ingest_stream(spark, stream, table, lake, f"{work}/stage", f"{work}/checkpoint", 53).collect()
    assert len(got) == rows.num_rows
    if table == "movie_requests":
        assert {r["_seq"]: (r["status"], r["movie_id"]) for r in got} == model.movie_outcomes(folder)
    elif table == "user_requests":
        assert {r["_seq"]: (r["status"], r["user_id"]) for r in got} == model.user_outcomes(folder)
    else:
        actual = {r["_seq"]: (r["status"], r["rating_id"], r["user_id"], r["new_user"], r["score"]) for r in got}
        assert actual == model.rating_outcomes(folder)


def test_late_requests_and_retries_match_brute_force(spark, folder):
    work = tempfile.mkdtemp(prefix="stream-checks-")
    rows = split_requests(folder, "rating_requests", f"{work}/source").to_pylist()
    late = request_checks.stream_late_requests(
        spark, request_stream(spark, f"{work}/source", "rating_requests", glob="part-*.parquet"), f"{work}/late"
    ).collect()
    expected, high = {}, None
    for r in rows:
        if high is not None and (high - r["sent_at"]).total_seconds() > 3600:
            expected[r["_seq"]] = int((high - r["sent_at"]).total_seconds() // 1)
        high = r["sent_at"] if high is None else max(high, r["sent_at"])
    assert {r["_seq"]: r["lag_seconds"] for r in late} == expected
    kept = request_checks.stream_retry_dedup(
        spark, request_stream(spark, f"{work}/source", "rating_requests", glob="part-*.parquet"), f"{work}/dedup"
    ).collect()
    seen, firsts = set(), set()
    for r in rows:
        key = (r["sent_at"], r["movie_id"], r["user_name"], r["score"])
        if key not in seen:
            seen.add(key)
            firsts.add(r["_seq"])
    assert {r["_seq"] for r in kept} == firsts


def test_hourly_counts_and_movie_stats_match_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="stream-aggs-")
    rows = split_requests(folder, "rating_requests", f"{work}/source").to_pylist()
    movies = Lake.read(spark, folder).movies
    stream = request_stream(spark, f"{work}/source", "rating_requests", glob="part-*.parquet")
    last = max(r["sent_at"] for r in rows)
    hourly = aggregates.stream_hourly_request_counts(spark, stream, movies, f"{work}/hourly", last).collect()
    per_hour = defaultdict(int)
    for r in rows:
        per_hour[r["sent_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)] += 1
    assert {r["window_start"].replace(tzinfo=None): r["requests"] for r in hourly} == dict(per_hour)
    stream = request_stream(spark, f"{work}/source", "rating_requests", glob="part-*.parquet")
    stats = aggregates.stream_rating_stats_by_movie(spark, stream, movies, f"{work}/stats/out", f"{work}/stats/cp").collect()
    outcomes = model.rating_outcomes(folder)
    counts = defaultdict(int)
    for r in rows:
        if outcomes[r["_seq"]][0] == "created":
            counts[r["movie_id"]] += 1
    assert {r["movie_id"]: r["requests"] for r in stats} == dict(counts)


def test_table_in_several_files_streams_whole(spark, tmp_path):
    source = tables_dir("sf0.001")
    for name in ("lake_movies", "lake_users", "lake_ratings"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    requests = spark.read.parquet(f"{source}/rating_requests.parquet")
    requests.repartition(5).write.parquet(f"{tmp_path}/rating_requests.parquet")
    results = [{tuple(r) for r in jobs.stream_ingest_ratings(spark, folder).collect()} for folder in (source, str(tmp_path))]
    assert len(results[0]) == requests.count() and results[0] == results[1]
