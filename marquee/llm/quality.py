"""Text quality scores from word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of its neighbours' vectors over the
whole corpus. Words share a fixed number of hashed slots, so the vectors have
a fixed size however large the vocabulary grows. A document is the pooled
vectors of its words. A network with one hidden layer, trained with numpy on
a bounded sample of labelled documents, turns them into a probability, which
a temperature fitted on documents that it hasn't seen calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.linking import saved
from marquee.llm.text_hash import SPACE, chunks, mix, run_hashes

SLOTS, WIDTH = 8192, 32
#: Non-zero entries of a word's random vector, at most.
MARKS = 2
FEATURES = 2 * WIDTH + 1

#: Letters, digits and punctuation form words of their own.
KIND = np.full(256, 3, np.uint8)
KIND[SPACE] = 0
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[48:58] = 2

_marks = mix(np.arange(1, SLOTS * MARKS + 1, dtype=np.uint64)).reshape(MARKS, SLOTS)
MARK_AT = (_marks % np.uint64(WIDTH)).astype(np.int64)
MARK_SIGN = np.where(_marks >> np.uint64(63), 1.0, -1.0)


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's slot, and the index of each text's first word."""
    kind = KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    words = kind[starts] > 0
    starts, ends = starts[words], ends[words]
    slots = run_hashes(data, starts, ends) % np.uint64(SLOTS)
    return slots.astype(np.int64), np.searchsorted(starts, offsets)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """(SLOTS, WIDTH) vectors of unit length from all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                slots, bounds = _slots(data, offsets) if len(data) else (np.zeros(0, np.int64), offsets)
                inner = np.ones(max(0, len(slots) - 1), bool)
                inner[bounds[(bounds > 0) & (bounds < len(slots))] - 1] = False
                left, right = slots[:-1][inner], slots[1:][inner]
                for own, other in ((left, right), (right, left)):
                    for at, sign in zip(MARK_AT, MARK_SIGN):
                        total += np.bincount(own * WIDTH + at[other], sign[other], len(total))
        table = total.reshape(SLOTS, WIDTH)
        seen = np.flatnonzero(table.any(axis=1))
        columns = [pa.array(seen), *(pa.array(table[seen, k]) for k in range(WIDTH))]
        yield pa.RecordBatch.from_arrays(columns, ["slot", *names])

    names = [f"v{k}" for k in range(WIDTH)]
    sums = docs.select("text").mapInArrow(count, ", ".join(["slot long", *(f"{n} double" for n in names)]))
    rows = sums.groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    vectors = np.zeros((SLOTS, WIDTH), np.float32)
    vectors[rows["slot"].to_numpy(np.int64)] = rows[names].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, text_hash, features): mean and spread of a text's word vectors, and how
    much neighbouring words resemble each other; zeros for a text without words."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, hashes = batch.columns
            for at, data, offsets in chunks(texts, 1 << 19):
                out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
                if len(data):
                    slots, bounds = _slots(data, offsets)
                    sizes = np.diff(bounds)
                    full = np.flatnonzero(sizes)
                    own, starts, n = vectors[slots], bounds[:-1][full], sizes[full, None]
                    if len(full):
                        mean = np.add.reduceat(own, starts, axis=0) / n
                        square = np.add.reduceat(own * own, starts, axis=0) / n
                        alike = np.einsum("ij,ij->i", own, np.roll(own, -1, axis=0))
                        alike[bounds[1:][full] - 1] = 0
                        out[full, :WIDTH] = mean
                        out[full, WIDTH:-1] = np.sqrt(np.maximum(square - mean * mean, 0))
                        out[full, -1] = np.add.reduceat(alike, starts) / n[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(at, len(out)).cast(pa.int64()),
                        hashes.slice(at, len(out)),
                        pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * FEATURES, out.ravel()),
                    ],
                    ["doc_id", "text_hash", "features"],
                )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(pool, "doc_id long, text_hash long, features array<float>")


@dataclass
class Network:
    """Two layers with a temperature; ``probability`` maps features to (0, 1)."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self._wide((features - self.centre) / self.scale) @ self.first)
        return self._wide(hidden) @ self.second

    @staticmethod
    def _wide(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.ones(len(x))])

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 600, seed: int = 7) -> Network:
        """Adam on the log loss of four fifths of the rows, the temperature on
        the rest. Without both labels, the share of ones is the answer."""
        rng = np.random.default_rng(seed)
        features = np.asarray(features, float)
        width = features.shape[1]
        net = cls(np.zeros(width), np.ones(width), np.zeros((width + 1, hidden)), np.zeros(hidden + 1))
        if len(set(labels)) < 2:
            net.second[-1] = 0 if not len(labels) else (6 if labels[0] else -6)
            return net
        net.centre, net.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        net.first = rng.normal(0, 1 / np.sqrt(width), (width + 1, hidden))
        net.second = rng.normal(0, 1 / np.sqrt(hidden), hidden + 1)
        spare = rng.random(len(labels)) < 0.2
        x, y = net._wide((features[~spare] - net.centre) / net.scale), labels[~spare]
        moments = [np.zeros_like(w) for w in (net.first, net.second) for _ in range(2)]
        for step in range(1, steps + 1):
            inner = np.tanh(x @ net.first)
            error = (1 / (1 + np.exp(-np.clip(net._wide(inner) @ net.second, -30, 30))) - y) / len(y)
            back = np.outer(error, net.second[:-1]) * (1 - inner * inner)
            for k, (w, slope) in enumerate(((net.first, x.T @ back), (net.second, net._wide(inner).T @ error))):
                slope = slope + 1e-4 * w
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * slope
                moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * slope**2
                w -= 0.02 * moments[2 * k] / (1 - 0.9**step) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**step)) + 1e-8)
        if spare.any():
            logits, truth = net.logits(features[spare]), labels[spare]
            choices = np.geomspace(0.25, 8, 60)
            losses = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in choices]
            net.temperature = float(choices[int(np.argmin(losses))])
        return net


def score_quality(docs: DataFrame, labelled: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """(doc_id, text_hash, score): the probability that a document's label is
    1. text_hash is Spark's xxhash64 of the text, which tells rows apart whose
    doc_id is null or repeats.

    docs: doc_id, text; labelled: doc_id, label (0 or 1; other values and
    nulls are ignored). Word vectors cover every text; the network learns from
    about ``sample_rows`` labelled documents, drawn by a hash of their id.

    Every row of docs gives one row. Texts that are null, empty or white space
    only are scored like any other, from features that are all zero. Repeated
    rows get equal scores. Without any usable label each score is 0.5.
    """
    features = saved(pooled(docs, word_vectors(docs)), "features")
    usable = labelled.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    sample = features.join(usable.where(drawn), "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    x = np.stack(sample["features"]) if len(sample) else np.zeros((0, FEATURES))
    net = Network.fit(x, sample["label"].to_numpy(int))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(net.probability(rows))], ["doc_id", "text_hash", "score"])

    return features.mapInArrow(score, "doc_id long, text_hash long, score double")
