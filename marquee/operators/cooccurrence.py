"""Exact co-occurrence counts of movies over users, robust to heavy users.

common(a, b) is the number of users who rated both a and b. Users are split
by activity:

- a *light* user (at most ``light_limit`` distinct movies) contributes its
  movie pairs a < b through a self-join on the user, fewer than
  ``light_limit``^2 / 2 rows per user;
- a *heavy* user contributes per pair of movie blocks (``block`` movie ids
  per block): the user's in-block offsets are collected per block, one row
  is formed per (user, block pair), and each block pair accumulates the
  outer products in a dense ``block`` x ``block`` matrix inside
  ``applyInPandas`` (or, when the group's outer products are small, counts
  encoded offset pairs directly). Heavy users are further spread over
  ``shards`` groups per block pair, so no group grows with one user's
  history.

Both parts are summed per pair a < b in one shuffle, which has a partition for
each ``PAIRS`` pairs of light users, and only then mirrored to (b, a). Nothing is
sampled or capped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import saved

LIGHT_LIMIT = 256
BLOCK = 1024
SHARDS = 16
#: Pairs before counting in one partition.
PAIRS = 4_000_000

PAIR_SCHEMA = "movie_id INT, other_movie_id INT, common_users BIGINT"


def _block_pair_counts(block: int):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        offs_a = [np.asarray(o, dtype=np.int64) for o in pdf["offs_a"]]
        offs_b = [np.asarray(o, dtype=np.int64) for o in pdf["offs_b"]]
        work = sum(len(a) * len(b) for a, b in zip(offs_a, offs_b))
        if work * 4 < block * block:
            # Few increments: count encoded (a, b) offsets directly.
            keys = np.concatenate([np.add.outer(a * block, b).ravel() for a, b in zip(offs_a, offs_b)])
            uniq, counts = np.unique(keys, return_counts=True)
            ia, ib = np.divmod(uniq, block)
        else:
            matrix = np.zeros((block, block), dtype=np.int64)
            for a, b in zip(offs_a, offs_b):
                matrix[np.ix_(a, b)] += 1
            ia, ib = np.nonzero(matrix)
            counts = matrix[ia, ib]
        base_a = int(pdf["block_a"].iloc[0]) * block
        base_b = int(pdf["block_b"].iloc[0]) * block
        return pd.DataFrame(
            {
                "movie_id": (base_a + ia).astype("int32"),
                "other_movie_id": (base_b + ib).astype("int32"),
                "common_users": counts.astype("int64"),
            }
        )

    return count


def co_rated_counts(
    cells: DataFrame, light_limit: int = LIGHT_LIMIT, block: int = BLOCK, shards: int = SHARDS
) -> DataFrame:
    """(movie_id, other_movie_id, common_users) for every ordered pair of
    different movies with at least one common user. ``cells`` holds
    (user_id, movie_id) rows; repeats are removed here, and the distinct
    cells are stored because every branch below reads them."""
    cells = saved(cells.select("user_id", "movie_id").distinct(), "cells")
    activity = cells.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    tagged = cells.join(activity, "user_id")

    light = tagged.where(F.col("_k") <= light_limit).select("user_id", "movie_id")
    other = light.select("user_id", F.col("movie_id").alias("other_movie_id"))
    light_pairs = (
        light.join(other, "user_id")
        .where(F.col("movie_id") < F.col("other_movie_id"))
        .select("movie_id", "other_movie_id", F.lit(1).cast("long").alias("common_users"))
    )
    n = activity.where(F.col("_k") <= light_limit).agg(F.sum(F.col("_k") * (F.col("_k") - 1) / 2)).first()[0] or 0
    parts = max(int(n // PAIRS) + 1, cells.sparkSession.sparkContext.defaultParallelism)

    heavy = tagged.where(F.col("_k") > light_limit).select(
        "user_id",
        F.floor(F.col("movie_id") / block).cast("long").alias("_block"),
        F.pmod(F.col("movie_id"), F.lit(block)).cast("int").alias("_off"),
    )
    per_block = heavy.groupBy("user_id", "_block").agg(F.collect_list("_off").alias("_offs"))
    a = per_block.select("user_id", F.col("_block").alias("block_a"), F.col("_offs").alias("offs_a"))
    b = per_block.select("user_id", F.col("_block").alias("block_b"), F.col("_offs").alias("offs_b"))
    heavy_pairs = (
        a.join(b, "user_id")
        .where(F.col("block_a") <= F.col("block_b"))
        .withColumn("_shard", F.pmod(F.hash("user_id"), F.lit(shards)))
        .groupBy("block_a", "block_b", "_shard")
        .applyInPandas(_block_pair_counts(block), PAIR_SCHEMA)
        .where(F.col("movie_id") < F.col("other_movie_id"))
    )
    counts = (
        light_pairs.unionByName(heavy_pairs)
        .repartition(parts, "movie_id", "other_movie_id")
        .groupBy("movie_id", "other_movie_id")
        .agg(F.sum("common_users").cast("long").alias("common_users"))
    )
    low, high = F.col("movie_id"), F.col("other_movie_id")
    both = F.array(F.struct(low.alias("a"), high.alias("b")), F.struct(high.alias("a"), low.alias("b")))
    return counts.select(F.explode(both).alias("pair"), "common_users").select(
        F.col("pair.a").alias("movie_id"), F.col("pair.b").alias("other_movie_id"), "common_users"
    )
