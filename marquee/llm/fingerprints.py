"""Document fingerprints that are sensitive to edits and to their order.

Order MinHash: the character runs (k-mers) of a text are numbered by
occurrence, so that repeats count. Each of several hash functions selects the
texts' smallest ones; hashed together in the order in which they stand in the
text, they give one entry of the fingerprint. Moved passages change entries
even where the set of k-mers stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marquee.llm.text_hash import chunks, mix, run_hashes

KMER = 6
ENTRIES = 64
BLOCK = 4096
FACTORS = (mix(np.arange(1, ENTRIES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """Hashes of (k-mer, how often it occurred before)."""
    ordered = np.sort(kmers)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        at = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, kmers), len(repeated) - 1)] == kmers)
        order = at[np.argsort(kmers[at], kind="stable")]
        new = np.append(True, kmers[order][1:] != kmers[order][:-1])
        first = np.flatnonzero(new)
        kmers = kmers.copy()
        kmers[order] += (np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))).astype(np.uint64)
    return mix(kmers)


def order_minhash(kmers: np.ndarray) -> np.ndarray:
    """The 16-bit entries of a text with these k-mers, in text order."""
    if not len(kmers):
        return np.zeros(ENTRIES, np.uint16)
    values = _numbered(kmers)
    high, low = (values >> np.uint64(32)).astype(np.uint32), values.astype(np.uint32)
    rows, places, smallest = np.arange(ENTRIES), [], []
    for at in range(0, len(values), BLOCK):
        keys = high[at : at + BLOCK] * FACTORS
        keys += low[at : at + BLOCK]
        for _ in range(min(2, keys.shape[1])):
            best = keys.argmin(axis=1)
            places.append(best + at)
            smallest.append(keys[rows, best].astype(np.uint64))
            keys[rows, best] = 0xFFFFFFFF
    places, smallest = np.array(places), np.array(smallest)
    chosen = np.take_along_axis(places, np.argsort(smallest, axis=0, kind="stable")[:2], axis=0)
    chosen.sort(axis=0)
    entry = np.zeros(ENTRIES, np.uint64)
    for row in chosen:
        entry = mix(entry * np.uint64(3) + values[row])
    return entry.astype(np.uint16)


def fingerprint_column(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text; a null text counts as empty."""
    out = []
    for _, data, offsets in chunks(texts, 1 << 20):
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        bounds = np.searchsorted(chars, offsets)
        kmers = run_hashes(data, chars[:-KMER], chars[KMER:]) if len(chars) > KMER else np.zeros(0, np.uint64)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            own = kmers[a : b - KMER + 1] if b - a >= KMER else run_hashes(data, offsets[i : i + 1], offsets[i + 1 : i + 2])
            out.append(order_minhash(own if b > a else own[:0]).tobytes())
    return out


def with_fingerprints(df: DataFrame, texts: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and, for each text column in ``texts``, its
    fingerprint as lower-case hexadecimal under the given name.

    Equal texts have equal fingerprints. Null and empty texts have the one of
    no k-mers, all zeros; a text shorter than a k-mer is one k-mer.
    """
    schema = df.select(*keep).schema
    for name in texts.values():
        schema = schema.add(name, "string")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([f.hex() for f in fingerprint_column(batch.column(len(keep) + k))]) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *(f.cast(pa.string()) for f in found)], schema.names)

    return df.select(*keep, *texts).mapInArrow(work, schema)


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, for each name in ``pairs``, the share of entries in which two
    fingerprint columns agree: 1 for equal texts, near 0 for unrelated ones,
    null if a fingerprint is missing."""
    at, schema = {c: i for i, c in enumerate(df.columns)}, StructType(list(df.schema))
    for name in pairs:
        schema = schema.add(name, "double")

    def alike(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        x, y = (np.frombuffer(bytes.fromhex(v), np.uint16) for v in (a, b))
        return float((x == y).mean())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pa.array([alike(x, y) for x, y in zip(batch.column(at[a]).to_pylist(), batch.column(at[b]).to_pylist())], pa.float64())
                for a, b in pairs.values()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], schema.names)

    return df.mapInArrow(work, schema)
