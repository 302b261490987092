"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are stored in blocks of neighbouring ids. Each block keeps, for every
dimension, its largest and smallest value, which bound the score that any of
its vectors can reach for a query. A query visits the blocks in the order of
these bounds, scores a block through its stored rows, and stops at the first
bound that falls below the k-th best score found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.linking import saved

#: Vectors in a block, blocks that one task holds, and queries that meet them
#: at a time.
BLOCK_ROWS, GROUP_BLOCKS, QUERY_ROWS = 512, 32, 2048


def _ranges(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """vec_id, v and the number of the range a row falls in. Ranges follow
    vec_id and hold about ``rows`` rows each, however the ids are spread; the
    place in the input splits rows that share an id."""
    placed = vectors.withColumn("_place", F.monotonically_increasing_id())
    dealt = placed.repartitionByRange(max(1, -(-vectors.count() // rows)), "vec_id", "_place")
    return dealt.drop("_place").withColumn(name, F.spark_partition_id().cast("long"))


def _merge(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row: highest score, then smallest id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_blocks(query_ids, queries, blocks, k: int, exclude_self: bool = True):
    """(scores, ids) of each query's k best rows among ``blocks``, a list of
    (ids, matrix); missing places have the lowest score. Integers whose inner
    products fit in 53 bits are multiplied as floats, which is exact."""
    lowest = np.iinfo(np.int64).min + 1
    largest = max([float(np.abs(m).max(initial=0)) for _, m in blocks] + [0.0]) * float(np.abs(queries).max(initial=0))
    kind = np.float64 if largest * queries.shape[1] < 2**52 else np.int64
    wide = queries.astype(kind)
    top = np.stack([m.max(axis=0) for _, m in blocks]).astype(np.float64)
    low = np.stack([m.min(axis=0) for _, m in blocks]).astype(np.float64)
    rough = queries.astype(np.float64)
    bounds = np.maximum(rough, 0) @ top.T + np.minimum(rough, 0) @ low.T
    if kind is np.int64:
        # A bound may exceed 64 bits where no score does; floats need a margin.
        bounds += 1e-12 * (np.abs(rough) @ np.maximum(np.abs(top), np.abs(low)).T)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), lowest, np.int64)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    live = np.arange(len(queries))
    for rank in range(len(blocks)):
        visit = order[live, rank]
        # An equal bound may still bring a smaller id.
        go = bounds[live, visit] >= scores[live, -1]
        live, visit = live[go], visit[go]
        if not len(live):
            break
        for b in np.unique(visit):
            own, (block_ids, matrix) = live[visit == b], blocks[b]
            found = (wide[own] @ matrix.T.astype(kind)).astype(np.int64)
            if exclude_self:
                found[query_ids[own][:, None] == block_ids[None, :]] = lowest
            take = min(k, len(block_ids))
            best = np.argsort(-found, axis=1, kind="stable")[:, :take]
            new = np.take_along_axis(found, best, 1)
            new_ids = np.where(new == lowest, np.iinfo(np.int64).max, block_ids[best])
            scores[own], ids[own] = _merge(np.hstack([scores[own], new]), np.hstack([ids[own], new_ids]), k)
    return scores, ids


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k highest inner
    products with vectors of another id, all if there are fewer; ties go to
    the smaller vec_id.

    vectors and queries: vec_id, v (array of long), of one length. Rows whose
    vec_id, v or a component of v is null take no part. Rows that repeat a
    vec_id are candidates each; a query id that repeats is searched once, with
    its largest vector.
    """
    usable = "vec_id is not null and v is not null and size(v) > 0 and not exists(v, x -> x is null)"
    rows = saved(_ranges(vectors.select("vec_id", "v").where(usable), BLOCK_ROWS * GROUP_BLOCKS, "group"), "vectors")
    asked = queries.select("vec_id", "v").where(usable).groupBy("vec_id").agg(F.max("v").alias("v"))
    asked = saved(_ranges(asked, QUERY_ROWS, "batch"), "queries")
    last = rows.agg(F.max("group")).first()[0]
    last_batch = asked.agg(F.max("batch")).first()[0]
    if last is None or last_batch is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Both sides need keys of one type, or equal numbers go to different partitions.
    stored = rows.withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_batch).cast("long"))))
    spread = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        candidates = candidates.sort_values("vec_id")
        matrix, ids = np.stack(candidates["v"]), candidates["vec_id"].to_numpy()
        blocks = [(ids[a : a + BLOCK_ROWS], matrix[a : a + BLOCK_ROWS]) for a in range(0, len(ids), BLOCK_ROWS)]
        query_ids = wanted["vec_id"].to_numpy()
        scores, found = search_blocks(query_ids, np.stack(wanted["v"]), blocks, k)
        real = found != np.iinfo(np.int64).max
        return pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})

    best = (
        stored.groupBy("group", "batch")
        .cogroup(spread.groupBy("group", "batch"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
        .groupBy("query_id")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k).alias("best"))
    )
    return best.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("b.vec_id").alias("vec_id"), F.col("b.score").alias("score")
    )
