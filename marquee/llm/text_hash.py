"""Vectorised hashing of words and character runs over Arrow string columns.

Texts are hashed straight from the column's UTF-8 buffer with numpy, half a
megabyte at a time, so neither a batch of many documents nor one very long
document needs a Python object per word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            series = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            series[0] = 1
            _powers[k] = np.multiply.accumulate(series)
    return _powers[0][:n], _powers[1][:n]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of the rows in them), at most ``limit``
    bytes at a time unless a single text is longer."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One hash for each byte run [start, end)."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs between ASCII white space, and the index of each
    text's first word. ``fold`` lower-cases A-Z."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return run_hashes(data, starts, ends, FOLDED_VALUES if fold else BYTE_VALUES), np.searchsorted(starts, offsets)


def sorted_set(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. np.unique gives the same, but
    looks every number up in a hash table first, which takes many times longer."""
    ordered = np.sort(values)
    return ordered[np.append(np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1])]


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct runs of ``size`` words; a text with fewer
    words has its whole sequence as one run, one without words none."""
    joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        joined += hashes[k : k + len(joined)] * np.uint64(2 * k + 3)
        joined = mix(joined)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            sets.append(sorted_set(joined[a : b - size + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * np.uint64(5) + h)
            sets.append(whole)
    return sets


def minwise(values: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """(texts, count) 32-bit minima of ``count`` hash functions over each
    text's values; rows of empty texts hold the largest value."""
    out = np.full((len(bounds) - 1, count), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    starts = np.append(bounds[:-1][full], len(values))
    factors = (mix(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    at = 0
    while at < len(full):  # blocks that stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + 32768, side="right")) - 1)
        block = values[starts[at] : starts[to]]
        high, low = (block >> np.uint64(32)).astype(np.uint32), block.astype(np.uint32)
        cuts, keys = starts[at:to] - starts[at], np.empty_like(low)
        for k in range(count):
            np.multiply(high, factors[k], out=keys)
            keys += low
            out[full[at:to], k] = np.minimum.reduceat(keys, cuts)
        at = to
    return out


def bin_sketch(values: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """(texts, bins / 2) bytes: each text's values, sorted and distinct hashes,
    are dealt into bins, and the smallest of each bin leaves a mark from 1 to
    15. An empty bin is 0. A row holds the lowest bit of all marks, then the
    next one, and so on. ``bins`` is a power of two from 64."""
    marks = np.zeros((len(bounds) - 1, bins), np.uint8)
    text = np.repeat(np.arange(len(marks)), np.diff(bounds))
    places = (values & np.uint64(bins - 1)).astype(np.int64)
    # Of repeated places the last assignment stays: from large to small.
    marks[text[::-1], places[::-1]] = ((values >> np.uint64(16)) % np.uint64(15))[::-1] + np.uint64(1)
    return np.concatenate([np.packbits(marks >> k & 1, axis=1) for k in range(4)], axis=1)


def sketch_likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the sets behind each row of two
    bin_sketch results: equal bins among those that either set reaches.
    Marks that are equal by chance raise it, by a fifteenth of the rest."""
    a, b = (np.ascontiguousarray(x).view(np.uint64).reshape(len(x), 4, x.shape[1] // 32) for x in (a, b))
    counts = []
    for bits in (a | b, a ^ b):
        either = bits[:, 0] | bits[:, 1] | bits[:, 2] | bits[:, 3]
        counts.append(np.bitwise_count(either).sum(axis=1, dtype=np.int64))
    reached, different = counts
    return (reached - different) / np.maximum(reached, 1)


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct values, and their bounds. Values are hashes;
    as many of their lowest bits are cleared as it takes to count the texts."""
    texts = len(bounds) - 1
    spare = np.uint64(max(1, texts.bit_length()))
    above = np.uint64(64) - spare
    text = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(bounds))
    keys = sorted_set(text << above | values >> spare)
    starts = np.searchsorted(keys, np.arange(texts, dtype=np.uint64) << above)
    return keys << spare, np.append(starts, len(keys))


def odd_sketch(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(texts, 72) bytes: each text's distinct hashes are dealt into 512 bins,
    and a bin's bit tells whether their number is odd. The number of all
    hashes follows."""
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), 9), np.uint64)
    places = values >> np.uint64(55)
    cells = 9 * np.repeat(np.arange(len(sizes)), sizes) + (places >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(out.reshape(-1), cells, np.uint64(1) << (places & np.uint64(63)))
    out[:, 8] = sizes
    return out.view(np.uint8)


def greatest_likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that the sets behind each row of two odd_sketch
    results have at most: every bit that differs needs a value that only one
    of them has. For sets that differ in up to a hundred values this is close."""
    a, b = (np.ascontiguousarray(x).view(np.int64) for x in (a, b))
    differ = np.bitwise_count((a[:, :8] ^ b[:, :8]).view(np.uint64)).sum(axis=1, dtype=np.int64)
    differ, both = np.maximum(differ, np.abs(a[:, 8] - b[:, 8])), a[:, 8] + b[:, 8]
    return (both - differ) / np.maximum(both + differ, 1)
