"""Mixing of text sources to target weights.

The words of a source form one stream that is packed into blocks of a fixed
length. The mix is written in shards: for each shard a multinomial draw says
how many of its slots each source fills. A source's slots run through its
blocks in a pseudorandom order, a new one for every pass over the source, so
a block is never used more often than the passes begun. Slots and blocks meet
in a join on the block's index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.linking import saved
from marquee.llm.text_hash import mix

BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 16
WORD = r"[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Words to take from each source: shares of the total size by weight, but
    at most ``most`` times a source's size; the excess goes to the others."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in over or open_:
            targets[s] = float(most * sizes[s]) if over else unit * weights[s]
        if not over:
            break
        left -= sum(targets[s] for s in over)
        open_ -= over
    return targets


def draw_counts(slots: Sequence[int], shard_slots: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source, first slot number of the source, count) so that source
    s fills slots[s] slots in all. Each shard is a multinomial draw from what
    the sources have left; what a draw exceeds that by is drawn again."""
    left, rows, shard = np.array(slots, np.int64), [], 0
    used, rng = np.zeros_like(left), np.random.default_rng(seed)
    while left.sum():
        need, counts = min(shard_slots, int(left.sum())), np.zeros_like(left)
        while missing := need - int(counts.sum()):
            rest = left - counts
            counts += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        rows += [(shard, int(s), int(used[s]), int(counts[s])) for s in np.flatnonzero(counts)]
        used, left, shard = used + counts, left - counts, shard + 1
    return rows


def shuffled_index(at: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of range(size) for each key, applied to
    ``at``: a four-round Feistel network on the next power of four, walked
    until it lands inside the range."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), at.astype(np.uint64), np.arange(len(at))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        high, low = out[todo] >> h, out[todo] & m
        for r in range(4):
            high, low = low, high ^ (mix(low + k * np.uint64(4) + np.uint64(r)) & m)
        out[todo] = high << h | low
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _streams(docs: DataFrame, place: Column) -> DataFrame:
    """(doc_id, text_hash, source, size, start): where each document begins in
    the stream of its source. Documents of a source are spread over pieces by
    hash; sums run within a piece and over the pieces, both about as long as
    the square root of the table, so that no source meets in one task."""
    sized = saved(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            "source",
            place.alias("place"),
            F.coalesce(F.expr(f"regexp_count(text, '{WORD}')"), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    pieces = max(1, math.isqrt(sized.count()))
    sized = sized.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(pieces)))
    inside = Window.partitionBy("place", "piece").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("place").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sized.groupBy("place", "piece")
        .agg(F.sum("size").alias("_n"))
        .select("place", "piece", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before"))
    )
    start = F.col("_before") + F.coalesce(F.col("_inside"), F.lit(0))
    return (
        sized.withColumn("_inside", F.sum("size").over(inside))
        .join(offsets, ["place", "piece"])
        .select("doc_id", "text_hash", "source", "place", "size", start.alias("start"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix as large as ``docs``, counted in words.

    docs: doc_id, text, source; other columns are ignored. Sources, ordered by
    code point with null last, get the weights in turn, over and over. Words
    are what stands between ASCII white space; a null text has none.

    Returns two frames. documents has a row for each row of docs: doc_id,
    text_hash, source, place (of the source in the order), size, start (of the
    document in the source's stream), source_size and target (words). slots
    has the mix: shard, place, pass, block, and for each part of a document in
    the block its start in the stream, from_word and to_word.

    Rows without words take no part. Repeated rows count each. Two runs with
    the same seed agree. The driver holds one row for each source, and one for
    each source and shard of 65,536 blocks.
    """
    spark = docs.sparkSession
    names = [r[0] for r in docs.select("source").distinct().collect()]
    names.sort(key=lambda s: (s is None, s or ""))
    order = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "_source string, _place int")
    placed = docs.join(F.broadcast(order), F.col("source").eqNullSafe(F.col("_source")))
    streams = saved(_streams(placed, F.col("_place")), "streams")
    sizes = [0] * len(names)
    for r in streams.groupBy("place").agg(F.sum("size").alias("n")).collect():
        sizes[r.place] = r.n
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], most)
    blocks = [-(-n // block_words) for n in sizes]
    slots = [round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, sizes)]

    facts = spark.createDataFrame(
        [(i, sizes[i], targets[i]) for i in range(len(names))], "place int, source_size long, target double"
    )
    draws = spark.createDataFrame(draw_counts(slots, shard_slots, seed), "shard int, place int, first long, count long")
    sizes_of = np.array(blocks or [0], np.int64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, place, number = (np.asarray(c) for c in batch.columns)
            size = sizes_of[place]
            turn = number // size
            key = mix((turn * len(sizes_of) + place + seed * 1_000_003).astype(np.uint64))
            block = shuffled_index(number % size, size, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(place), pa.array(turn), pa.array(block)], ["shard", "place", "pass", "block"]
            )

    filled = draws.select(
        "shard", "place", F.explode(F.expr("sequence(first, first + count - 1)")).alias("number")
    ).mapInArrow(fill, "shard int, place int, pass long, block long")
    end = F.col("start") + F.col("size")
    parts = streams.where("size > 0").select(
        "place",
        "start",
        "size",
        F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"),
    )
    taken = filled.join(parts, ["place", "block"]).select(
        "shard",
        "place",
        "pass",
        "block",
        "start",
        (F.greatest(F.col("start"), F.col("block") * block_words) - F.col("start")).alias("from_word"),
        (F.least(end, (F.col("block") + 1) * block_words) - F.col("start")).alias("to_word"),
    )
    return streams.join(F.broadcast(facts), "place"), taken


def words_taken(documents: DataFrame, slots: DataFrame) -> DataFrame:
    """The rows of documents with ``taken``: words the mix takes, repeats counted."""
    sums = slots.groupBy("place", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    has_words = documents.where("size > 0").join(sums, ["place", "start"], "left")
    columns = [*documents.columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken")]
    return has_words.select(*columns).union(documents.where("size = 0").withColumn("taken", F.lit(0).cast("long")))


def mixed_texts(docs: DataFrame, documents: DataFrame, slots: DataFrame) -> DataFrame:
    """The mix as rows of ``docs``: for each pass over a document, a row for
    each stretch of it that the mix takes, with that stretch as text and its
    length as n_chars, if docs has that column. A document taken whole keeps
    its text as it is. Rows that repeat a doc_id and text are one document,
    with the columns of one of them."""
    stretches = (
        slots.groupBy("place", "start", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("parts"))
        .join(documents.where("size > 0").select("doc_id", "text_hash", "place", "start"), ["place", "start"])
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_list("parts").alias("_passes"))
    )
    own = docs.withColumn("_hash2", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash2"])
    joined = own.join(stretches, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash2") == F.col("_hash")))
    columns = docs.columns
    text_at = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for i, (text, passes) in enumerate(zip(batch.column(text_at).to_pylist(), batch.column(len(columns)).to_pylist())):
                edges = None
                for parts in passes:
                    for a, b in _joined(parts):
                        edges = edges or _word_starts(text)
                        rows.append(i)
                        texts.append(text[edges[a] if a else 0 : edges[b] if b < len(edges) else len(text)])
            arrays = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[: len(columns)]]
            arrays[text_at] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                at = columns.index("n_chars")
                arrays[at] = pa.array([len(t) for t in texts], pa.int64()).cast(arrays[at].type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return joined.select(*columns, "_passes").mapInArrow(cut, docs.schema)


def _joined(parts: list[dict]) -> list[tuple[int, int]]:
    """Stretches of words from parts in order, adjacent ones as one."""
    out: list[tuple[int, int]] = []
    for p in parts:
        if out and out[-1][1] == p["from_word"]:
            out[-1] = (out[-1][0], p["to_word"])
        else:
            out.append((p["from_word"], p["to_word"]))
    return out


def _word_starts(text: str) -> list[int]:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    return np.flatnonzero(inside & ~np.append(False, inside[:-1])).tolist()
