"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. Documents descend trees of
buckets: a bucket picks some of the signature's minwise tokens, and its
documents move on to one bucket for each token they hold there. Similar
documents hold mostly the same tokens and stay together; others part soon.
Once the documents outside a bucket's largest known component are few enough,
they are compared with all of it, and the bucket ends there. Independent trees repeat the search until a
pair at the threshold is missed with a probability of about 1e-6.

Links are confirmed on the full shingle sets and joined by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import linking
from marquee.llm.text_hash import (
    bin_sketch,
    chunks,
    greatest_likeness,
    minwise,
    mix,
    odd_sketch,
    shingle_sets,
    sketch_likeness,
    word_hashes,
)

TOKENS = 128
TREES = 9
#: Buckets that a document of a large bucket moves on to.
BRANCHES = 2
#: Levels after which large buckets are compared as they are, in parts.
DEPTH = 6
#: Bins of the sketch that pairs are compared by before their full sets are.
BINS = 512
#: Four standard deviations of the likeness of two sketches whose sets are at
#: the threshold; it is lower with a probability of 3e-5.
SLACK = 0.07


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, item, signature, sketch): item identifies the set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, hashes = batch.columns
            for at, data, offsets in chunks(texts):
                sets = shingle_sets(*word_hashes(data, offsets), words)
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(flat), dtype=np.uint64)])
                item = mix(total[bounds[1:]] - total[bounds[:-1]])
                signature = minwise(flat, bounds, TOKENS)
                sketch = np.concatenate([bin_sketch(flat, bounds, BINS), odd_sketch(flat, bounds)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(at, len(sets)).cast(pa.int64()),
                        hashes.slice(at, len(sets)),
                        pa.array(np.diff(bounds)),
                        pa.array(item.view(np.int64)),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                        pa.array([row.tobytes() for row in sketch], pa.binary()),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "item", "signature", "sketch"],
                )

    schema = "doc_id long, text_hash long, n_shingles long, item long, signature binary, sketch binary"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(profile, schema)


def _confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    pairs = linking.saved(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("item")).union(pairs.select("b")).distinct()
    named = sets.join(wanted, "item").select("item", F.col("doc_id").alias("_id"))
    texts = docs.select("doc_id", "text").join(named, F.col("doc_id").eqNullSafe(F.col("_id"))).select("item", "text")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, column = batch.columns
            for at, data, offsets in chunks(column):
                found = shingle_sets(*word_hashes(data, offsets), words)
                total = np.array([mix(s).sum(dtype=np.uint64) for s in found], np.uint64)
                own = np.asarray(items)[at : at + len(found)]
                # Rows that repeat a doc_id with another text have another item.
                keep = np.flatnonzero(mix(total).view(np.int64) == own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[keep]), pa.array([found[k].view(np.int64) for k in keep], pa.list_(pa.int64()))],
                    ["item", "shingles"],
                )

    full = linking.saved(texts.mapInArrow(shingles, "item long, shingles array<long>").dropDuplicates(["item"]), "sets")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (
        pairs.join(full.select(F.col("item").alias("a"), F.col("shingles").alias("s_a")), "a")
        .join(full.select(F.col("item").alias("b"), F.col("shingles").alias("s_b")), "b")
        .where(100 * common >= percent * (F.size("s_a") + F.size("s_b") - common))
        .select("a", "b")
    )


def _children(members: DataFrame, signatures: DataFrame, branches: int, tree: bool = False) -> DataFrame:
    """The next buckets of each row: the bucket's hash picks the tokens."""
    picks = []
    for k in range(branches):
        token = F.lit(k) if tree else F.pmod(F.xxhash64("bucket", F.lit(k)), F.lit(TOKENS)).cast("int")
        value = F.substring(F.col("signature"), 4 * token + 1, F.lit(4))
        picks.append(F.xxhash64("bucket", token, value))
    rows = members if tree else members.join(signatures, "item")
    return rows.select("item", F.explode(F.array(*picks)).alias("bucket"))


def surplus_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_hash) of every document but the first of its group: the
    one with the smallest doc_id (null last), then the smallest text_hash, which
    is Spark's xxhash64 of the text. Groups are those of near_duplicates."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    rows = _labelled(docs, words, percent).where("label is not null").select("label", row.alias("row")).distinct()
    first = rows.groupBy("label").agg(F.min("row").alias("first"))
    return rows.join(first, "label").where(~F.col("row").eqNullSafe(F.col("first"))).select("row.doc_id", "row.text_hash")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    docs: doc_id, text; other columns are ignored. Returns one row for each
    row of docs: doc_id, n_shingles (size of the set), component_id (smallest
    doc_id of the group) and kept (doc_id = component_id).

    Texts that are null, empty or white space only have no shingles and stay
    alone; a text shorter than ``words`` words is one shingle. Repeated rows
    each get the same result. A null doc_id takes part and is never kept,
    unless its whole group has none: then component_id is null and kept false.
    """
    grouped = _labelled(docs, words, percent)
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def _labelled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, label) of each row: near-duplicates
    share a label, and texts without shingles have none."""
    least = percent / 100 - SLACK

    def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimated similarity, or 0 if it is surely under the threshold."""
        possible = greatest_likeness(a[:, BINS // 2 :], b[:, BINS // 2 :]) >= percent / 100
        return np.where(possible, sketch_likeness(a[:, : BINS // 2], b[:, : BINS // 2]), 0)

    profiles = linking.saved(_profiles(docs, words), "profiles")
    sets = linking.saved(
        profiles.where("n_shingles > 0")
        .groupBy("item")
        .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature"), F.min("sketch").alias("sketch")),
        "items",
    )
    signatures = sets.select("item", "signature")
    sketches = sets.select("item", F.col("sketch").alias("signature"))
    members = linking.saved(
        linking.shared_buckets(_children(signatures.withColumn("bucket", F.lit(0).cast("long")), signatures, TREES, True)),
        "buckets",
    )
    spots = linking.spot_pairs(members, sketches, likeness, least)
    links = linking.saved(_confirm(spots, sets, docs, words, percent), "links")
    labels = linking.components(links)

    found = None
    for depth in range(DEPTH + 1):
        labelled = linking.relabel(members, labels)
        mixed = linking.saved(linking.open_buckets(labelled), "open")
        small = F.col("outside") * F.col("size") <= linking.COMPARISONS
        ready = mixed if depth == DEPTH else mixed.where(small)
        pairs = linking.saved(linking.cross_pairs(labelled, ready, sketches, likeness, least), "pairs")
        found = pairs if found is None else found.union(pairs)
        large = mixed.where(~small).select("bucket")
        if depth == DEPTH or large.isEmpty():
            break
        members = linking.saved(
            linking.shared_buckets(_children(members.join(large, "bucket"), signatures, BRANCHES)), "buckets"
        )
    more = linking.saved(_confirm(found.distinct(), sets, docs, words, percent), "links")
    if not more.isEmpty():
        labels = linking.components(links.union(more))

    return profiles.join(labels, "item", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("label", "item")).alias("label"),
    )
