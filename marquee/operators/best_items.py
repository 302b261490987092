"""The best unseen items for every user of a low-rank model.

A score is the inner product of a user's and an item's factors. Items are put
in groups of falling length, and users in batches. All users meet the group of
the longest items first, which gives each a score to beat. No item can score
more than its length times the user's, so a user meets another group only if
its longest item could still beat that score. A task holds one group and one
batch, and returns at most ``k`` items per user.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.workspace import saved

#: Items in a group, users in a batch, and how many of both are scored at a time.
GROUP_ITEMS, BATCH_USERS = 65_536, 32_768
STEP_ITEMS, STEP_USERS = 4_096, 512
#: Room for the rounding of 32-bit scores.
MARGIN = 1 + 1e-5
FOUND = "user_id INT, items ARRAY<INT>, scores ARRAY<FLOAT>"


def best_unseen(users: np.ndarray, seen: list[np.ndarray], ids: np.ndarray, items: np.ndarray, k: int, beat: np.ndarray):
    """(row of users, item id, score) of each user's ``k`` best unseen items
    that reach the score in ``beat``, best first; ties go to the smaller id.
    Items come longest first."""
    # Hidden scores lie below any score to beat.
    lowest = np.finfo(np.float32).min
    beat = np.maximum(beat, lowest).astype(np.float32)
    by_id, lengths, reach = np.argsort(ids), np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1) * MARGIN
    found = []
    for start in range(0, len(users), STEP_USERS):
        own = np.arange(start, min(start + STEP_USERS, len(users)))
        gone = np.concatenate([seen[u] for u in own])
        at = by_id[np.minimum(np.searchsorted(ids, gone, sorter=by_id), len(ids) - 1)]
        here = ids[at] == gone
        rows, at = np.repeat(own, [len(seen[u]) for u in own])[here], at[here]
        best = (np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0, np.float32))
        for a in range(0, len(ids), STEP_ITEMS):
            live = own[reach[own] * lengths[a] >= beat[own]]
            if not len(live):
                break
            scores = users[live] @ items[a : a + STEP_ITEMS].T
            hidden = (at >= a) & (at < a + STEP_ITEMS) & np.isin(rows, live)
            scores[np.searchsorted(live, rows[hidden]), at[hidden] - a] = -np.inf
            fresh = beat[live] == lowest
            if scores.shape[1] >= k and fresh.any():
                beat[live[fresh]] = np.maximum(np.partition(scores[fresh], -k, axis=1)[:, -k], lowest)
            row, column = np.divmod(np.flatnonzero(scores >= beat[live, None]), scores.shape[1])
            new = (live[row], ids[a + column], scores[row, column])
            who, what, score = (np.concatenate(pair) for pair in zip(best, new, strict=True))
            order = np.lexsort((what, -score, who))
            who, what, score = who[order], what[order], score[order]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            beat[who[rank == k - 1]] = score[rank == k - 1]
            best = (who[rank < k], what[rank < k], score[rank < k])
        found.append(best)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def best_unseen_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user_id, position, item_id, score): for each user the ``k`` unseen items
    with the highest scores, all if there are fewer.

    users: user_id, features, seen (array of item ids). items: id, features."""
    spark = users.sparkSession
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    sized = saved(items.select(F.col("id").cast("int").alias("id"), "features", length.alias("length")), "items")
    groups = -(-sized.count() // GROUP_ITEMS)
    if not groups:
        return spark.createDataFrame([], "user_id INT, position INT, item_id INT, score FLOAT")
    ranged = sized.repartitionByRange(groups, F.col("length").desc(), "id").withColumn("group", F.spark_partition_id())

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id"], ascending=[False, True])
        matrix = np.stack(group["features"]).astype(np.float32)
        return pd.DataFrame({"group": group["group"][:1], "longest": group["length"].max(), "ids": [group["id"].to_numpy(np.int32).tobytes()], "matrix": [matrix.tobytes()]})

    packed = saved(ranged.groupBy("group").applyInPandas(pack, "group INT, longest DOUBLE, ids BINARY, matrix BINARY"), "packed")
    longest = sorted(packed.select("group", "longest").collect())
    batches = max(1, -(-users.count() // BATCH_USERS))
    dealt = users.select("user_id", "features", "seen", F.pmod(F.hash("user_id"), F.lit(batches)).alias("batch"))

    def search(wanted: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or group.empty:
            return pd.DataFrame(columns=["user_id", "items", "scores"])
        ids = np.frombuffer(group["ids"][0], np.int32)
        matrix = np.frombuffer(group["matrix"][0], np.float32).reshape(len(ids), -1)
        users = np.stack(wanted["features"]).astype(np.float32)
        row, item, score = best_unseen(users, list(wanted["seen"]), ids, matrix, k, wanted["beat"].to_numpy())
        ends = np.searchsorted(row, np.arange(1, len(users)))
        return pd.DataFrame({"user_id": wanted["user_id"], "items": np.split(item, ends), "scores": np.split(score, ends)})

    def met(some: DataFrame, groups: DataFrame) -> DataFrame:
        copies = groups.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
        return some.groupBy("group", "batch").cogroup(copies.groupBy("group", "batch")).applyInPandas(search, FOUND)

    first = longest[0]["group"]
    found = met(dealt.withColumn("group", F.lit(first)).withColumn("beat", F.lit(float("-inf"))), packed.where(F.col("group") == first))
    if len(longest) > 1:
        found = saved(found, "found")
        beat = F.when(F.size("scores") == k, F.element_at("scores", -1).cast("double")).otherwise(F.lit(float("-inf")))
        groups, sizes = (F.array(*map(F.lit, column)) for column in zip(*longest[1:], strict=True))
        near = F.size(F.filter(sizes, lambda size: size * length * MARGIN >= F.col("beat")))
        again = dealt.join(found.select("user_id", beat.alias("beat")), "user_id").withColumn("group", F.explode(F.slice(groups, F.lit(1), near)))
        found = found.unionByName(met(again, packed.where(F.col("group") != first)))
    pairs = F.transform(F.arrays_zip("items", "scores"), lambda p: F.struct((-p["scores"]).alias("order"), p["items"].alias("item_id"), p["scores"].alias("score")))
    best = found.groupBy("user_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k).alias("best"))
    return best.select("user_id", F.posexplode("best").alias("at", "b")).select(
        "user_id", (F.col("at") + 1).cast("int").alias("position"), F.col("b.item_id").alias("item_id"), F.col("b.score").alias("score")
    )
