"""Removal of lines that repeat, word for word or nearly, across a corpus.

Lines become sets of character shingles with minwise signatures. Bands of
signature values bring similar lines into common buckets with high recall,
an exact Jaccard check on the full shingle sets confirms them, and union-find
joins them into components. Lines too short for that comparison match only
word for word, by their hash. The first line of a component, by document and
position, stays; the others leave their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import linking
from marquee.llm.text_hash import SPACE, chunks, distinct, greatest_likeness, minwise, odd_sketch, run_hashes, sorted_set

#: Characters in a shingle.
SHINGLE = 6
#: 12 bands of 4 values find a pair with a similarity of 0.8 with a
#: probability of 99.8%, and one of 0.9 always but for one in 200,000.
BANDS, ROWS = 12, 4


def _split(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """Byte bounds and text number of the lines that count, their hashes,
    which of them have ``min_chars`` or more characters, and the byte positions
    where characters start. Shorter lines count unless they are blank."""
    breaks = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.union1d(breaks[:-1] + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(breaks[np.searchsorted(breaks, starts)], offsets[text + 1])
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    long = np.searchsorted(chars, ends) - np.searchsorted(chars, starts) >= min_chars
    ink = np.concatenate([[0], np.cumsum(~SPACE[data])])
    counts = long | (ink[ends] > ink[starts])
    starts, ends, text = starts[counts], ends[counts], text[counts]
    return starts, ends, text, run_hashes(data, starts, ends), long[counts], chars


def _shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, chars: np.ndarray):
    """Hashes of the character shingles of each line, repeats included, and
    each line's bounds in them. Lines have SHINGLE characters or more."""
    first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends) - SHINGLE + 1
    bounds = np.concatenate([[0], np.cumsum(last - first)])
    at = np.repeat(first - bounds[:-1], last - first) + np.arange(bounds[-1])
    return run_hashes(data, chars[at], chars[at + SHINGLE]), bounds


def _lines(docs: DataFrame, min_chars: int, signed: bool) -> DataFrame:
    """(doc_id, position, item[, signature]) of every line that counts. Lines
    shorter than ``min_chars`` characters have no signature: minwise values
    for the bands, then an odd_sketch."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.arange(len(batch))
            for at, data, offsets in chunks(batch.column(1)):
                starts, ends, text, items, long, chars = _split(data, offsets, min_chars)
                columns = [
                    batch.column(0).take(pa.array(ids[at + text])).cast(pa.int64()),
                    pa.array(starts - offsets[text]),
                    pa.array(items.view(np.int64)),
                ]
                if signed:
                    shingles = _shingles(data, starts[long], ends[long], chars)
                    tokens = minwise(*shingles, BANDS * ROWS).astype(np.uint16)
                    signatures = np.concatenate([tokens.view(np.uint8), odd_sketch(*distinct(*shingles))], axis=1)
                    own = pa.array(np.cumsum(long) - 1, pa.int64(), mask=~long)
                    columns.append(pa.array([row.tobytes() for row in signatures], pa.binary()).take(own))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "position", "item"] + ["signature"] * signed
    schema = "doc_id long, position long, item long" + ", signature binary" * signed
    return docs.select("doc_id", "text").mapInArrow(lines, schema)


def _confirm(pairs: DataFrame, items: DataFrame, docs: DataFrame, min_chars: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    pairs = linking.saved(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("item")).union(pairs.select("b")).distinct()
    places = items.join(wanted, "item").groupBy(F.col("place.doc_id").alias("_id")).agg(F.collect_list("item").alias("items"))
    texts = docs.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("_id"))).select("items", "text")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            bounds, listed = np.asarray(lists.offsets), np.asarray(lists.values)
            for at, data, offsets in chunks(batch.column(1)):
                starts, ends, _, found, _, _ = _split(data, offsets, min_chars)
                keep = np.isin(found.view(np.int64), listed[bounds[at] : bounds[at + len(offsets) - 1]])
                own = [data[a:b].tobytes().decode() for a, b in zip(starts[keep], ends[keep])]
                yield pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(own, pa.string())], ["item", "line"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in chunks(pa.concat_arrays([batch.column(2), batch.column(3)])):
                chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                hashes, cuts = _shingles(data, offsets[:-1], offsets[1:], chars)
                found += [sorted_set(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            keep = []
            for x, y in zip(found[: len(batch)], found[len(batch) :]):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            kept = batch.filter(pa.array(keep, pa.bool_()))
            yield pa.RecordBatch.from_arrays(kept.columns[:2], ["a", "b"])

    full = linking.saved(texts.mapInArrow(lines, "item long, line string").dropDuplicates(["item"]), "texts")
    return (
        pairs.join(full.select(F.col("item").alias("a"), F.col("line").alias("line_a")), "a")
        .join(full.select(F.col("item").alias("b"), F.col("line").alias("line_b")), "b")
        .select("a", "b", "line_a", "line_b")
        .mapInArrow(similar, "a long, b long")
    )


def repeated_lines(docs: DataFrame, min_chars: int = 20, percent: int = 80) -> DataFrame:
    """(doc_id, position, item) of every line that repeats an earlier one.

    position is the line's first byte in the UTF-8 text, item its hash."""
    items = linking.saved(
        _lines(docs, min_chars, True)
        .groupBy("item")
        .agg(F.min(F.struct("doc_id", "position")).alias("place"), F.count(F.lit(1)).alias("times"), F.min("signature").alias("signature")),
        "lines",
    )
    signed = items.where("signature is not null")
    sketches = signed.select("item", F.expr(f"substring(signature, {2 * BANDS * ROWS + 1})").alias("signature"))
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)])
    members = linking.saved(linking.shared_buckets(signed.select("item", F.explode(bands).alias("bucket"))), "buckets")
    least = percent / 100
    spots = linking.spot_pairs(members, sketches, greatest_likeness, least)
    links = linking.saved(_confirm(spots, items, docs, min_chars, percent), "links")
    labels = linking.components(links)
    labelled = linking.relabel(members, labels)
    rest = linking.cross_pairs(labelled, linking.open_buckets(labelled), sketches, greatest_likeness, least)
    more = linking.saved(_confirm(rest, items, docs, min_chars, percent), "links")
    if not more.isEmpty():
        labels = linking.components(links.union(more))

    grouped = items.join(labels, "item", "left").withColumn("label", F.coalesce("label", "item"))
    first = grouped.groupBy("label").agg(F.min("place").alias("first"), F.sum("times").alias("n")).where("n > 1")
    stays = linking.saved(grouped.join(first, "label").select("item", "first"), "stays")
    return (
        _lines(docs, min_chars, False)
        .join(stays, "item")
        .where(~F.struct("doc_id", "position").eqNullSafe(F.col("first")))
        .select("doc_id", "position", "item")
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, percent: int = 80) -> DataFrame:
    """Documents without the lines that repeat an earlier line, exactly or
    with a Jaccard similarity of ``percent`` / 100 or more between their sets
    of character shingles.

    docs: doc_id, text and any other columns, which pass through. The columns
    lines_removed and chars_removed are added (replacing any of that name).
    "Earlier" means a smaller doc_id (null first), then an earlier position.
    Lines shorter than ``min_chars`` characters leave only if they repeat an
    earlier line exactly, and stay if they are blank. Null texts stay null.
    Rows that repeat a doc_id and text lose the same lines each.
    """
    min_chars = max(min_chars, SHINGLE)
    drops = (
        repeated_lines(docs, min_chars, percent)
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list(F.struct("position", "item")).alias("_drop"))
    )
    columns = [c for c in docs.columns if c not in ("lines_removed", "chars_removed")]
    joined = docs.select(columns).join(drops, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    schema = docs.select(columns).schema.add("lines_removed", "integer").add("chars_removed", "long")
    text_at = columns.index("text")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at).to_pylist(), []
            for i, drops_ in enumerate(batch.column(len(columns)).to_pylist()):
                gone = {(d["position"], d["item"]) for d in drops_ or ()}
                lines = chars = 0
                if gone:
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    starts, ends, _, items, _, _ = _split(data, np.array([0, len(data)]), min_chars)
                    rest, at = [], 0
                    for a, b, item in zip(starts.tolist(), ends.tolist(), items.view(np.int64).tolist()):
                        if (a, item) in gone:
                            rest.append(data[at:a].tobytes())
                            at, lines = b + 1, lines + 1
                    kept = (b"".join(rest) + data[at:].tobytes()).decode()
                    kept = kept.removesuffix("\n") if at > len(data) else kept
                    chars, texts[i] = len(texts[i]) - len(kept), kept
                removed.append((lines, chars))
            arrays = batch.columns[: len(columns)]
            arrays[text_at] = pa.array(texts, pa.string())
            arrays += [pa.array([r[0] for r in removed], pa.int32()), pa.array([r[1] for r in removed], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return joined.mapInArrow(drop, schema)
