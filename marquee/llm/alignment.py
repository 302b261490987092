"""Alignment of two tokenizers' tokens, and how often tokens meet.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end, a
group closes; within it, tokens whose bytes overlap are linked. Most groups are
one token of A and the token of B with the same bytes. An array over A's
vocabulary names that token, so the documents with such a link are counted in
vectors as long as the vocabulary. Only the links of other groups are shuffled
as pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frequent import FrequentKeys, frequent_keys
from marquee.llm.linking import saved
from marquee.llm.text_hash import chunks

CHUNK_BYTES = 1 << 18
#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What stands after a token of A and of B: within its side of a group, at its end.
MARKS = (",", "|", ";", "")

ALIGNED = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "same array<struct<a:int,n:int>>, crossing array<struct<pair:bigint,n:int>>"
)


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level BPE file (A, JSON) and of a SentencePiece
    model (B). They travel with the work, so executors need no files."""

    a: bytes
    b: bytes

    @classmethod
    def read(cls, a: str, b: str) -> TokenizerFiles:
        with open(a, "rb") as first, open(b, "rb") as second:
            return cls(first.read(), second.read())


class Tokens:
    """Vocabularies of A and B: encoders, the bytes of each id, and the id in B
    with the same bytes as each id of A (-1 if none)."""

    def __init__(self, files: TokenizerFiles):
        model = json.loads(files.a)["model"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items()}
        self.first = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece(i) for i in range(self.second.get_piece_size())]
        by_bytes = {token: i for i, token in enumerate(self.b_bytes) if token}
        self.same = np.array([by_bytes.get(token, -1) for token in self.a_bytes])
        self.a_pool, self.b_pool = pa.array(self.a_bytes, pa.large_binary()), pa.array(self.b_bytes, pa.large_binary())
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.written = pa.array([f"{i}{mark}" for mark in MARKS for i in range(size)], pa.large_string())
        self.size = size

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.second.is_control(i) or self.second.is_unknown(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def tokens_of(files: TokenizerFiles) -> Tokens:
    return Tokens(files)


def _spelled(pool: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the tokens one after another, and where each one ends."""
    taken = pool.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[1 : len(ids) + 1]
    return np.frombuffer(taken.buffers()[2] or b"", np.uint8), ends


def _encoded(tokens: Tokens, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids of each text by A and B; none where their bytes are not the text's."""
    empty = np.zeros(0, np.int64)
    first = [tokens.first.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) if t else empty for t in texts]
    second = [np.array(ids, np.int64) for ids in tokens.second.encode(texts, num_threads=1)]
    for i, text in enumerate(texts):
        own = (" " + text).encode()
        if text and any(_spelled(pool, ids)[0].tobytes() != own for pool, ids in ((tokens.a_pool, first[i]), (tokens.b_pool, second[i]))):
            first[i] = second[i] = empty
    return first, second


def _bounds(parts: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, parts)])


def _counted(text: np.ndarray, keys: np.ndarray, rows: int, name: str, kind: pa.DataType) -> pa.Array:
    """Of each text its distinct keys and how often each occurs in it."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    fresh = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(keys, prepend=-1) != 0))
    times = np.diff(np.append(fresh, len(keys)))
    items = pa.StructArray.from_arrays([pa.array(keys[fresh], kind), pa.array(times, pa.int32())], [name, "n"])
    return pa.ListArray.from_arrays(np.searchsorted(text[fresh], np.arange(rows + 1)).astype(np.int32), items)


def align(tokens: Tokens, texts: list[str]) -> list[pa.Array]:
    """The columns ALIGNED for the texts."""
    first, second = _encoded(tokens, texts)
    a, b, a_bounds, b_bounds = np.concatenate([*first, []]).astype(np.int64), np.concatenate([*second, []]).astype(np.int64), _bounds(first), _bounds(second)
    (data, a_ends), (_, b_ends) = _spelled(tokens.a_pool, a), _spelled(tokens.b_pool, b)
    ending = np.zeros(len(data) + 1, np.uint8)
    ending[a_ends] |= 1
    ending[b_ends] |= 2
    # Each stretch between two ends belongs to one token of A and one of B.
    ends = np.flatnonzero(ending)
    kinds = ending[ends]
    a_at, b_at = np.cumsum(kinds & 1) - (kinds & 1), np.cumsum(kinds >> 1) - (kinds >> 1)
    link_text = np.searchsorted(a_bounds, a_at, side="right") - 1
    same = tokens.same[a[a_at]] == b[b_at]
    # Groups are written in order: its tokens of A, then those of B.
    a_last, b_last = ending[a_ends] == 3, ending[b_ends] == 3
    group_a, group_b = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    b_before, a_before = np.append(0, np.flatnonzero(b_last) + 1), np.append(0, np.flatnonzero(a_last) + 1)
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + b_before[group_a]] = a + tokens.size * a_last
    b_marks = 2 * b_last
    b_marks[b_bounds[1:][np.diff(b_bounds) > 0] - 1] = 3
    order[np.arange(len(b)) + a_before[group_b + 1]] = b + tokens.size * b_marks
    written = tokens.written.take(pa.array(order))
    cuts = np.frombuffer(written.buffers()[1], np.int64)[a_bounds + b_bounds]
    groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(cuts.tobytes()), written.buffers()[2] or pa.py_buffer(b""))
    per_text = [np.diff(a_bounds), np.diff(b_bounds), np.diff(np.append(0, np.cumsum(a_last))[a_bounds]), np.bincount(link_text, minlength=len(texts))]
    return [
        *(pa.array(column, pa.int64()) for column in per_text),
        groups.cast(pa.string()),
        _counted(link_text[same], a[a_at[same]], len(texts), "a", pa.int32()),
        _counted(link_text[~same], a[a_at[~same]] << 32 | b[b_at[~same]], len(texts), "pair", pa.int64()),
    ]


def align_texts(docs: DataFrame, files: TokenizerFiles, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the alignment of each row's text:

    - n_a, n_b, n_groups, n_links: its tokens, groups and links;
    - groups: token ids as ``a1,a2|b1;a3|b2,b3``;
    - same: links between tokens with the same bytes (a, times);
    - crossing: all other links (pair = a * 2**32 + b, times).

    A starts with a space before the text, as B does by itself. Texts are
    encoded whole; names of special tokens in them are plain text. Null and
    empty texts have no tokens, nor have texts that B can't spell. Repeated
    rows and rows without an id stay as they are.
    """
    schema = docs.select(*keep).schema
    for field in docs.sparkSession.createDataFrame([], ALIGNED).schema:
        schema = schema.add(field)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(files)
        for batch in batches:
            column = batch.column(len(keep))
            for at, _, offsets in chunks(column, CHUNK_BYTES):
                texts = [text or "" for text in column.slice(at, len(offsets) - 1).to_pylist()]
                rows = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *align(tokens, texts)], schema.names)

    return docs.select(*keep, F.col("text")).mapInArrow(work, schema)


def same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """In how many rows each token of A is linked to the one with its bytes:
    one vector for each task, added up for each token."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().field(0).to_numpy(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["a", "n"])

    counts = aligned.select("same").mapInArrow(work, "a int, n bigint").groupBy("a").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[counts["a"].to_numpy()] = counts["n"].to_numpy()
    return total


def with_link_counts(aligned: DataFrame, size: int) -> DataFrame:
    """Add to stored alignments how often their links occur. A link counts as
    often as there are rows with the same pair of ids.

    - n_best: links with the highest count that their token of A has;
    - count_sum: the counts of all links.

    ``size`` is that of A's vocabulary; ``aligned`` must be a stored table with
    a column ``row`` that no two rows share.
    """
    same = same_counts(aligned, size)
    pairs = aligned.select(F.explode("crossing.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    pairs = saved(pairs, "pair_counts")
    best = same.copy()
    highest = pairs.groupBy(F.shiftright("pair", 32).cast("int").alias("a")).agg(F.max("count").alias("count")).toArrow()
    a = highest["a"].to_numpy()
    best[a] = np.maximum(best[a], highest["count"].to_numpy())
    frequent = frequent_keys(pairs, "pair", "count")
    schema = "row bigint, n_best bigint, count_sum bigint, rare array<struct<pair:bigint,n:int>>"
    found = aligned.select("row", "same", "crossing").mapInArrow(lambda batches: _scored(batches, same, best, frequent), schema)
    top = aligned.sparkSession.createDataFrame(pa.table({"a": np.flatnonzero(best), "best": best[best > 0]}))
    rare = (
        found.select("row", F.inline("rare"))
        .join(pairs, "pair")
        .withColumn("a", F.shiftright("pair", 32))
        .join(F.broadcast(top), "a")  # one row for each token of A at most
        .select("row", F.when(F.col("count") == F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("count")).alias("count_sum"))
    )
    sums = found.select("row", "n_best", "count_sum").unionByName(rare)
    return aligned.join(sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "row")


def _scored(batches: Iterator[pa.RecordBatch], same: np.ndarray, best: np.ndarray, frequent: FrequentKeys) -> Iterator[pa.RecordBatch]:
    """Sums over the links whose counts every task holds, and the other links."""
    for batch in batches:
        n_best, count_sum = np.zeros((2, len(batch)), np.int64)
        for column in (1, 2):
            lists = batch.column(column)
            keys, times = (x.to_numpy() for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            a, (known, count) = (keys, (None, same[keys])) if column == 1 else (keys >> 32, frequent.find(keys))
            np.add.at(count_sum, row, times * count)
            np.add.at(n_best, row, times * ((count > 0) & (count == best[a])))
        left = pa.StructArray.from_arrays([pa.array(keys[~known]), pa.array(times[~known], pa.int32())], ["pair", "n"])
        rare = pa.ListArray.from_arrays(np.searchsorted(row[~known], np.arange(len(batch) + 1)).astype(np.int32), left)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_best), pa.array(count_sum), rare], ["row", "n_best", "count_sum", "rare"])
