"""Plan shape and determinism: no cartesian products or Python UDFs in the
marts, cleaning independent of partitioning, refresh repeatable."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tables import tables_dir
from marquee import jobs
from marquee.operators.cleaning import clean_ratings
from marquee.plans.refresh import WarehouseStore, full_refresh_quarantine
from marquee.sources.lake import Lake, read_table

MARTS = [
    "top_movies", "avg_rating_by_country", "avg_rating_by_age_group", "best_genre", "most_rated_movies",
    "top_country", "top_movies_per_genre", "genre_by_country", "genre_by_age_group", "genre_by_decade",
    "movie_score_histogram", "movie_popularity_rank", "user_activity", "movie_catalog", "repeat_ratings",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_mart_plans_have_no_cartesian_product_or_python(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in text]


def test_cleaning_does_not_depend_on_partitioning(spark):
    raw = read_table(spark, tables_dir("odd"), "lake_ratings")
    base = clean_ratings(raw).collect()
    for n in (1, 3, 17):
        shuffled = raw.repartition(n, F.rand(seed=n))
        assert_same_rows(clean_ratings(shuffled).collect(), base)


def test_refresh_twice_gives_identical_tables(spark):
    lake = Lake.read(spark, tables_dir("odd"))
    root = tempfile.mkdtemp(prefix="twice-")
    store = WarehouseStore(spark, f"{root}/warehouse", "twice_test")
    first_counts = full_refresh_quarantine(spark, lake, store, f"{root}/stage-1").collect()
    first = {t: store.table(t).collect() for t in ("movies", "users", "ratings", "quarantine")}
    second_counts = full_refresh_quarantine(spark, lake, store, f"{root}/stage-2").collect()
    assert first_counts == second_counts
    for t, rows in first.items():
        assert_same_rows(store.table(t).collect(), rows)


def test_country_spelling_variants_match_python_folding(spark):
    import unicodedata
    from collections import defaultdict

    folder = tables_dir("odd")
    users = jobs.clean_users(spark, folder).collect()
    counts = defaultdict(int)
    for r in users:
        counts[r["country"]] += 1
    groups = defaultdict(set)
    for variant in counts:
        decomposed = unicodedata.normalize("NFKD", variant.strip())
        groups["".join(c for c in decomposed if not unicodedata.combining(c)).lower()].add(variant)
    expected = {(f, v, counts[v]) for f, vs in groups.items() if len(vs) > 1 for v in vs}
    got = {tuple(r) for r in jobs.country_spelling_variants(spark, folder).collect()}
    assert got == expected


PER_MOVIE = ["top_movies", "best_genre", "most_rated_movies", "movie_popularity_rank", "movie_score_histogram", "catalog_vs_mart_gap"]


@pytest.mark.parametrize("name", PER_MOVIE)
def test_a_popular_movie_is_added_up_before_it_meets_in_one_task(spark, name):
    """Without broadcasts, every sum per movie takes partial sums from an exchange."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001"))).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sums = [i for i, line in enumerate(lines) if re.search(r"HashAggregate\(keys=\[movie_id#\d+\], functions=\[(?!partial)", line)]
    assert sums and all("Exchange hashpartitioning(movie_id#" in lines[i + 1] for i in sums)
