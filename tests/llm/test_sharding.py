from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm.sharding import lookup_table, with_shard


def test_shares_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table, fewer = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    assert set(Counter(table).values()) <= {100, 101}
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * len(table)
    with pytest.raises(ValueError):
        lookup_table(["a", "a"])


def test_odd_keys(spark):
    rows = [(1, "x"), (1, "y"), (None, "z"), (None, "w"), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    got = with_shard(df.withColumn("own", F.col("shard")), F.col("doc_id"), ["a", "b", "c"], slots=101).collect()
    assert len(got) == 5 and {r.shard for r in got} <= {"a", "b", "c"}
    for key in (1, None):
        assert len({r.shard for r in got if r.doc_id == key}) == 1
    assert with_shard(df.limit(0), F.col("doc_id"), ["a"], slots=101).count() == 0
