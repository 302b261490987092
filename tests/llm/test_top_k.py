import random

from marquee.llm.top_k import _ranges, top_k

SCHEMA = "vec_id long, v array<long>, score string"


def expected(rows, queries, k):
    out = set()
    for q, v in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w, _ in rows if i != q)
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])}
    return out


def test_matches_scoring_of_all_pairs(spark):
    rng = random.Random(6)
    rows = [(i * 3, [rng.randrange(-4, 5) for _ in range(6)], "x") for i in range(1500)]
    rows += [(9000 + i, [3, 3, 3, 3, 3, 3], "x") for i in range(30)] + [(20_000, [10**12, 0, 0, 0, 0, 1], "x")]
    vectors = spark.createDataFrame(rows + [(7, None, "x"), (None, [1] * 6, "x"), (8, [None] * 6, "x")], SCHEMA)
    queries = vectors.where("vec_id % 100 = 0")
    got = {tuple(r) for r in top_k(vectors, queries).collect()}
    assert got == expected(rows, [(i, v) for i, v, _ in rows if i % 100 == 0], 10)


def test_groups_and_batches_meet_in_every_partition(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.top_k.BLOCK_ROWS", 4)
    monkeypatch.setattr("marquee.llm.top_k.QUERY_ROWS", 3)
    rng = random.Random(7)
    rows = [(i * 10, [rng.randrange(-9, 10) for _ in range(3)], "x") for i in range(600)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in top_k(vectors, vectors.where("vec_id % 100 = 0")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == expected(rows, [(i, v) for i, v, _ in rows if i % 100 == 0], 10)


def test_a_long_query_finds_matches_in_its_own_block(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.top_k.BLOCK_ROWS", 4)
    rows = [(1, [100, 1], "x")] + [(i, [i % 7, 1], "x") for i in range(2, 50)] + [(0, [4 * 10**9, 10**9], "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in top_k(vectors, vectors.where("vec_id = 0")).collect()}
    assert got == expected(rows, [(0, rows[-1][1])], 10)


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1, 2], "x"), (1, [3, 4], "x")], SCHEMA)
    assert {tuple(r) for r in top_k(vectors, vectors.where("vec_id = 0")).collect()} == {(0, 1, 1, 11)}
    assert top_k(vectors, vectors.limit(0)).collect() == [] == top_k(vectors.limit(0), vectors).collect()


def test_ranges_hold_equally_many_rows_whatever_the_ids(spark):
    rows = [(i, [i]) for i in range(2000)] + [(700, [1])] * 1000 + [(10**12, [5])]
    found = _ranges(spark.createDataFrame(rows, "vec_id long, v array<long>"), 300, "part").groupBy("part").count().collect()
    assert sum(r["count"] for r in found) == 3001 and max(r["count"] for r in found) < 600
