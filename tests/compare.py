"""Compare a Spark result with rows from DuckDB as multisets."""

import datetime
import decimal
import math
from collections import Counter

import duckdb

LAKE_VIEWS = ("lake_movies", "lake_users", "lake_ratings", "movie_requests", "user_requests", "rating_requests")


def normalize(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    for name in LAKE_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, expected_rows):
    got = Counter(tuple(normalize(v) for v in r) for r in spark_rows)
    want = Counter(tuple(normalize(v) for v in r) for r in expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
