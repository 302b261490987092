"""How likely texts are, by a hidden Markov model of their words.

The model moves through hidden states, each with its own mix of words, and so
follows a text's language and style. It learns from whole texts: every task
adds up how often it expects each state, move and word (Baum-Welch), and the
sums over all tasks give the next model.

Each of the most frequent words is a class of its own; the others share classes
by their hash, and within a class a word is as likely as its count says. All
counts cover all texts. Only the most frequent words' counts travel to every
task; a text's other words meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frequent import FrequentKeys, frequent_keys
from marquee.llm.hidden_markov import HiddenMarkov, expected_counts, log_likelihood
from marquee.llm.linking import saved
from marquee.llm.text_hash import chunks, mix, word_hashes

CHUNK_BYTES = 1 << 20
#: Stands after the last word of each text, as a word of its own.
END = mix(np.arange(1, dtype=np.uint64) + np.uint64(0x656E64))[0]
#: Added to every word's count, and to that of an unknown word.
UNSEEN = 0.1
#: Most words with a class of their own, and classes that the others share.
OWN_CLASSES, SHARED_CLASSES = 1 << 14, 1 << 12
#: The texts are dealt into so many parts, and each step of the training takes
#: the parts from one number to another. The first steps go through all texts
#: once and tell the states apart, the last one sums over all of them.
PARTS = 16
STEPS = (*((k, k + 1) for k in range(8)), (8, 12), (12, 16), (0, 16))
#: Tokens of the overall mix that every state is given.
PRIOR = 1000.0


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of lower-cased words and ends, bounds of the texts)."""
    for at, data, offsets in chunks(column, CHUNK_BYTES):
        words, bounds = word_hashes(data, offsets)
        yield at, np.insert(words, bounds[1:], END).view(np.int64), bounds + np.arange(len(bounds))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in tokens(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(words, return_counts=True)], ["word", "n"])

    return docs.select("text").mapInArrow(work, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the words: own classes, the counts of the most
    frequent ones, the weight of each shared class, and totals."""

    own: FrequentKeys
    frequent: FrequentKeys
    shared: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        own = frequent_keys(counts, "word", "n", OWN_CLASSES)
        place = F.shiftrightunsigned("word", 32) % SHARED_CLASSES
        sums = counts.groupBy(place.alias("place")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
        tokens_in, words_in = np.zeros((2, SHARED_CLASSES), np.int64)
        tokens_in[sums["place"].to_numpy()], words_in[sums["place"].to_numpy()] = sums["n"].to_numpy(), sums["words"].to_numpy()
        total, distinct = int(tokens_in.sum()), int(words_in.sum())
        np.subtract.at(tokens_in, shared_class(own.keys), own.values)
        np.subtract.at(words_in, shared_class(own.keys), 1)
        return cls(own, frequent_keys(counts, "word", "n"), tokens_in + UNSEEN * (words_in + 1), total, distinct)

    @property
    def frequency(self) -> np.ndarray:
        weights = np.append(self.own.values, self.shared)
        return weights / weights.sum()

    def classes(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.own.keys, words)
        own = self.own.find(words)[0]
        return np.where(own, at, len(self.own.keys) + shared_class(words))


def shared_class(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> np.uint64(32)).astype(np.int64) % SHARED_CLASSES


@dataclass(frozen=True)
class LanguageModel:
    hidden: HiddenMarkov
    vocabulary: Vocabulary
    counts: DataFrame


def train(docs: DataFrame, states: int = 8) -> LanguageModel:
    """Learn from all texts of ``docs``. Null texts count as empty ones."""
    counts = saved(word_counts(docs), "word_counts")
    words = Vocabulary.of(counts)
    model = HiddenMarkov.begin(words.frequency, states)
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS))
    for first, end in STEPS:
        found = summed_counts(docs.where((part >= first) & (part < end)), model, words)
        if found[0].any():
            model = HiddenMarkov.fitted(*found, words.frequency, PRIOR)
    return LanguageModel(model, words, counts)


def summed_counts(docs: DataFrame, model: HiddenMarkov, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and classes over all texts. A task returns one
    row for each state and class, with a column for each state."""
    states = len(model.start)
    names = [f"s{i}" for i in range(states)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + states + model.emit.shape[1], states))
        for batch in batches:
            for _, found, bounds in tokens(batch.column(0)):
                start, move, emit = expected_counts(model, words.classes(found), bounds)
                total += np.concatenate([start[None], move, emit.T])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in total[used].T)], ["place", *names])

    parts = docs.select("text").mapInArrow(work, "place bigint, " + ", ".join(f"{name} double" for name in names))
    sums = parts.groupBy("place").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    total = np.zeros((1 + states + model.emit.shape[1], states))
    total[sums["place"].to_numpy()] = np.stack([sums[name].to_numpy() for name in names], axis=1)
    return total[0], total[1 : states + 1], np.ascontiguousarray(total[states + 1 :].T)


def score_texts(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and, of each whole text:

    - n_tokens: its words and its end;
    - n_known: those that the training texts have;
    - base_score: log10 of its probability by the counts of single words;
    - score: log10 of its probability by the model.

    Words are lower-cased from A to Z and stand between ASCII white space. Null
    and empty texts consist of their end. Repeated rows and rows without an id
    stay as they are.
    """
    schema = docs.select(*keep).schema
    more = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<struct<word:bigint,times:bigint>>"
    for field in docs.sparkSession.createDataFrame([], more).schema:
        schema = schema.add(field)
    hidden, words = model.hidden, model.vocabulary

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found, bounds in tokens(batch.column(len(keep))):
                rows = batch.slice(at, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *_scored(hidden, words, found, bounds)], schema.names)

    scored = docs.select(*keep, F.col("text")).mapInArrow(work, schema)
    stored = saved(scored.withColumn("_row", F.monotonically_increasing_id()), "text_scores")
    gain = F.log10(F.col("n") + UNSEEN) - F.log10(F.lit(UNSEEN))
    rare = (
        stored.select("_row", F.inline("rare"))
        .join(model.counts, "word")
        .groupBy("_row")
        .agg(F.sum("times").alias("_known"), F.sum(F.col("times") * gain).alias("_gain"))
    )
    known, gained = F.coalesce("_known", F.lit(0)), F.coalesce("_gain", F.lit(0.0))
    return stored.join(rare, "_row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        (F.col("base_score") + gained).alias("base_score"),
        (F.col("score") + gained).alias("score"),
    )


def _scored(hidden: HiddenMarkov, words: Vocabulary, found: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Scores that take every word outside the frequent ones for unknown, and
    these words."""
    texts = len(bounds) - 1
    text = np.repeat(np.arange(texts), np.diff(bounds))
    classes = words.classes(found)
    known, counts = words.frequent.find(found)
    single = np.log10(counts + UNSEEN)
    # A word that has its class for itself is certain within it.
    weight = np.append(words.own.values + UNSEEN, words.shared)[classes]
    within = single - np.log10(weight)
    base = np.bincount(text, single - np.log10(words.total + UNSEEN * (words.distinct + 1)), texts)
    score = log_likelihood(hidden, classes, bounds) / np.log(10) + np.bincount(text, within, texts)
    order = np.lexsort((found[~known], text[~known]))
    text_of, rare = text[~known][order], found[~known][order]
    fresh = np.flatnonzero((np.diff(text_of, prepend=-1) != 0) | np.append(True, rare[1:] != rare[:-1])[: len(rare)])
    times = np.diff(np.append(fresh, len(rare)))
    items = pa.StructArray.from_arrays([pa.array(rare[fresh]), pa.array(times)], ["word", "times"])
    return [
        pa.array(np.diff(bounds)),
        pa.array(np.bincount(text, known, texts).astype(np.int64)),
        pa.array(base),
        pa.array(score),
        pa.ListArray.from_arrays(np.searchsorted(text_of[fresh], np.arange(texts + 1)).astype(np.int32), items),
    ]
