"""Linking similar items that share buckets, without listing all pairs.

Similarity operators put items into buckets and must then find which members
of a bucket are truly similar. A bucket may hold thousands of near-copies of
one item, whose pairs are far too many to list. Two facts keep the work in
proportion: members already known to be connected need no comparison with
each other, and a short signature tells which of the others can be similar
at all. Only those pairs are returned for an exact check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.workspace import saved

#: Members of a bucket in one list.
PROBES = 32
#: Signature comparisons in a bucket that need no further division.
COMPARISONS = 1 << 22
#: Comparisons made at a time.
STEP = 1 << 15
#: Estimated similarity of each row of one signature matrix to that of another.
Likeness = Callable[[np.ndarray, np.ndarray], np.ndarray]


def binary_rows(column: pa.Array) -> np.ndarray:
    """Equal-length binary values as the rows of a byte matrix."""
    values = column.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.reshape(len(values), -1)


def candidate_pairs(
    members: DataFrame, probes: DataFrame, signatures: DataFrame, likeness: Likeness, least: float, closest: bool = False
) -> DataFrame:
    """Pairs (a, b) of a probe and a member of the same bucket that carry
    different labels and whose signatures have a likeness of ``least`` or more.
    ``closest`` keeps only the best one of each member and list of probes.

    members and probes: bucket, part, item, label; signatures: item, signature.
    Every part of a bucket's members is one list and meets every part of its
    probes, so that no list outgrows a task."""

    def lists(rows: DataFrame, name: str) -> DataFrame:
        of = F.collect_list(F.struct("item", "label", "signature"))
        return rows.join(signatures, "item").groupBy("bucket", "part").agg(of.alias(name)).drop("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (bounds, item, label, signature), (starts, probe, probe_label, probe_signature) = map(_unpacked, batch.columns)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            width = np.diff(starts)[row]
            first, at = np.append(0, np.cumsum(width)), 0
            shift = starts[row] - first[:-1]
            while at < len(row):
                to = max(at + 1, int(np.searchsorted(first, first[at] + STEP, side="right")) - 1)
                own = np.repeat(np.arange(at, to), width[at:to])
                other = np.arange(first[at], first[to]) + shift[own]
                differ = label[own] != probe_label[other]
                own, other = own[differ], other[differ]
                share = likeness(signature[own], probe_signature[other])
                alike = np.flatnonzero(share >= least)
                if closest:
                    alike = alike[np.lexsort((-share[alike], own[alike]))]
                    alike = alike[np.unique(own[alike], return_index=True)[1]]
                a, b = item[own[alike]], probe[other[alike]]
                found = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
                at = to

    rows = lists(members, "members").join(lists(probes, "probes"), "bucket").select("members", "probes")
    return rows.mapInArrow(compare, "a long, b long").distinct()


def _unpacked(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the lists, and their items, labels and signatures."""
    offsets = np.asarray(lists.offsets).astype(np.int64)
    item, label, signature = lists.flatten().flatten()
    return offsets - offsets[0], np.asarray(item), np.asarray(label), binary_rows(signature)


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (bucket, item) of buckets with two or more items, and size,
    the number of these."""
    several = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(several, "bucket").select("bucket", "item", "size")


def open_buckets(members: DataFrame) -> DataFrame:
    """For buckets whose members carry more than one label: the most frequent
    label, the number of members, and that of members outside the label.
    members: bucket, item, label."""
    return (
        members.groupBy("bucket", "label")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("_n", "label")).alias("_top"), F.sum("_n").alias("_all"))
        .select(
            "bucket", F.col("_top.label").alias("main"), F.col("_all").alias("size"), (F.col("_all") - F.col("_top._n")).alias("outside")
        )
        .where("outside > 0")
    )


def _part(members: str) -> Column:
    """Deals so many members of a bucket into lists of about PROBES."""
    return F.pmod(F.xxhash64("item"), F.ceil(F.col(members) / F.lit(PROBES))).alias("part")


def spot_pairs(members: DataFrame, signatures: DataFrame, likeness: Likeness, least: float) -> DataFrame:
    """The closest match of each member among about PROBES members of its
    bucket. In a group with many links this connects nearly all of it.
    members: bucket, item, size (from shared_buckets)."""
    own = members.select("bucket", "item", "size", F.col("item").alias("label"), _part("size"))
    drawn = F.pmod(F.xxhash64("item", "bucket"), F.col("size")) < PROBES
    probes = own.where(drawn).withColumn("part", F.lit(0))
    return candidate_pairs(own, probes, signatures, likeness, least, True)


def cross_pairs(members: DataFrame, buckets: DataFrame, signatures: DataFrame, likeness: Likeness, least: float) -> DataFrame:
    """Candidate pairs between differently labelled members of ``buckets``
    (from open_buckets): each member outside the main label meets all."""
    joined = members.join(buckets, "bucket")
    probes = joined.where("label != main").select("bucket", "item", "label", _part("outside"))
    return candidate_pairs(joined.select("bucket", "item", "label", _part("size")), probes, signatures, likeness, least)


def components(edges: DataFrame) -> DataFrame:
    """Distributed union-find: (item, label) for every item on an edge (a, b),
    label being the same within a component and one of its items.

    Each round points every item at its smallest neighbour, replaces items by
    where they point, and drops edges that closed. Items are hashes, so their
    order is random and the edges shrink by a constant factor a round."""
    live = saved(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = None
    while True:
        points = saved(live.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "points")
        if labels is None:
            labels = points.select(F.col("a").alias("item"), F.col("to").alias("label"))
        else:
            labels = labels.join(points, F.col("label") == F.col("a"), "left").select(
                "item", F.coalesce("to", "label").alias("label")
            )
        live = saved(
            live.join(points.withColumnRenamed("to", "to_a"), "a")
            .join(points.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .distinct(),
            "edges",
        )
        if live.isEmpty():
            return saved(labels, "labels")


def relabel(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(bucket, item, label): items without a component keep their own."""
    return members.join(labels, "item", "left").select("bucket", "item", F.coalesce("label", "item").alias("label"))
