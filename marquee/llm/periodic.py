"""Runs of words that repeat with a period: phrases said over and over.

Texts are compressed with a Re-Pair grammar over their words: pairs of symbols
that occur repeatedly, the more frequent first, give way to a new symbol until
no pair repeats; what is left of a text is then joined pairwise into one. Every
run lies within the expansion of some symbol and crosses the border between
its two halves. So a symbol's border is searched once, what is found is carried
over to all places the symbol stands for, and runs that a symbol cuts short
are merged into those that hold them.

Words are compared by 64-bit hashes; a search costs about as many comparisons
as a text has words, times the depth of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_hash import chunks, mix, powers, word_hashes

CHUNK_BYTES = 1 << 19
#: Periods tried in one step.
TRIALS = 1 << 20

RUN = "struct<start:bigint,length:bigint,period:bigint>"
RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(column[chosen] for column in self))


def joined(parts: list[Runs]) -> Runs:
    return Runs(*(np.concatenate([np.zeros(0, np.int64), *columns]) for columns in zip(*parts))) if parts else Runs(*np.zeros((3, 0), np.int64))


class WordSequence:
    """Words as hashes, with the hash of any stretch of them."""

    def __init__(self, words: np.ndarray):
        self.words = words
        up, self.down = powers(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:-1], out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` words from a and b are equal."""
        return (self.sums[a + length] - self.sums[a]) * self.down[a] == (self.sums[b + length] - self.sums[b]) * self.down[b]

    def agreement(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words from a and b on, or before them, are equal, up to ``limit``."""
        found = np.zeros_like(a)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = np.minimum(found + step, limit)
            equal = self.same(a - longer, b - longer, longer) if backward else self.same(a, b, longer)
            found = np.where(equal, longer, found)
        return found


def runs_across(text: WordSequence, start: np.ndarray, cut: np.ndarray, end: np.ndarray, min_length: int, repeats: int) -> tuple[np.ndarray, Runs]:
    """The runs within each stretch [start, end) that reach its ``cut`` from
    either side, and the stretch that each lies in."""
    stretches, parts = [np.zeros(0, np.int64)], []
    room = np.where(end - start >= min_length, (end - start) // repeats, 0)
    before = np.cumsum(room) - room
    at = 0
    while at < len(room):
        to = max(at + 1, int(np.searchsorted(before, before[at] + TRIALS)))
        of = np.repeat(np.arange(at, to), room[at:to])
        period = np.arange(len(of)) + before[at] - before[of] + 1
        # At least half of a run, two periods or more, lies on one side of the cut.
        half = repeats // 2 * period
        for anchor, fits in ((cut[of], cut[of] + half <= end[of]), (cut[of] - period, cut[of] - half >= start[of])):
            chosen = np.flatnonzero(fits)
            chosen = chosen[text.words[anchor[chosen]] == text.words[anchor[chosen] + period[chosen]]]
            a, q, stretch = anchor[chosen], period[chosen], of[chosen]
            ahead = text.agreement(a, a + q, end[stretch] - a - q)
            back = text.agreement(a, a + q, a - start[stretch], backward=True)
            long = ahead + back + q >= np.maximum(min_length, repeats * q)
            stretches.append(stretch[long])
            parts.append(Runs(a - back, a + q + ahead, q).where(long))
        at = to
    return np.concatenate(stretches), joined(parts)


class Symbols:
    """What is left of the texts while pairs of symbols are being replaced."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.names, self.starts = words, np.arange(len(words) + 1)
        self.last = np.zeros(len(words), bool)
        self.last[bounds[1:][np.diff(bounds) > 0] - 1] = True
        self.open = ~self.last

    def repeated_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of pairs to replace now, none overlapping, and their names.
        Of two overlapping pairs the one in a higher class of frequency wins."""
        places = np.flatnonzero(self.open)
        names = mix(self.names[places] * np.uint64(3) + mix(self.names[places + 1]))
        _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        count = counts[which]
        self.open[places[count < 2]] = False
        places, names, count = (x[count > 1] for x in (places, names, count))
        rank = np.zeros(len(self.names) + 2, np.uint64)
        magnitude = np.frexp(count.astype(float))[1].astype(np.uint64)
        rank[places + 1] = (magnitude << np.uint64(56)) | (names >> np.uint64(8)) | np.uint64(1)
        # In a row of equal pairs, as in "no no no no", every other one counts.
        fresh = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
        row = np.repeat(fresh, np.diff(np.append(fresh, len(rank))))
        rank[(np.arange(len(rank)) - row) % 2 == 1] = 0
        wins = (rank[places + 1] > rank[places]) & (rank[places + 1] > rank[places + 2])
        return places[wins], names[wins]

    def neighbours(self) -> np.ndarray:
        """Places of every second pair of each text."""
        first = np.append(0, np.flatnonzero(self.last) + 1)[:-1]
        index = np.arange(len(self.names)) - np.repeat(first, np.diff(np.append(first, len(self.names))))
        return np.flatnonzero((index % 2 == 0) & ~self.last)

    def replace(self, places: np.ndarray, names: np.ndarray) -> None:
        self.names[places] = names
        self.last[places] = self.last[places + 1]
        self.open[places] = True
        self.open[places[places > 0] - 1] = True
        kept = np.ones(len(self.names), bool)
        kept[places + 1] = False
        self.names, self.last, self.open = self.names[kept], self.last[kept], self.open[kept]
        self.open &= ~self.last
        self.starts = self.starts[np.append(kept, True)]


def find_runs(words: np.ndarray, bounds: np.ndarray, min_length: int = 6, repeats: int = 4) -> Runs:
    """All runs of the texts whose words ``bounds`` delimits, by start, then
    period."""
    text, symbols, parts = WordSequence(words), Symbols(words.copy(), bounds), []

    def search(places: np.ndarray, names: np.ndarray | None = None) -> None:
        start, cut, end = symbols.starts[places], symbols.starts[places + 1], symbols.starts[places + 2]
        if names is None:
            parts.append(runs_across(text, start, cut, end, min_length, repeats)[1])
            return
        long = end - start >= min_length
        start, cut, end = start[long], cut[long], end[long]
        _, one, which = np.unique(names[long], return_index=True, return_inverse=True)
        symbol, found = runs_across(text, start[one], cut[one], end[one], min_length, repeats)
        order = np.argsort(which, kind="stable")
        counts = np.bincount(which, minlength=len(one))
        each = np.repeat(np.arange(len(symbol)), counts[symbol])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(counts[symbol]) - counts[symbol], counts[symbol])
        shift = start[order[(np.cumsum(counts) - counts)[symbol[each]] + nth]] - start[one][symbol[each]]
        parts.append(Runs(found.start[each] + shift, found.end[each] + shift, found.period[each]))

    while symbols.open.any():
        places, names = symbols.repeated_pairs()
        if len(places):
            search(places, names)
            symbols.replace(places, names)
    while len(places := symbols.neighbours()):
        search(places)
        symbols.replace(places, symbols.names[places])
    return maximal(joined(parts))


def maximal(runs: Runs) -> Runs:
    """Without the runs that another one of their period holds, and with the
    smallest period of each stretch only."""
    runs = runs.where(np.lexsort((-runs.end, runs.start, runs.period)))
    reach = runs.end + runs.period * (runs.end.max(initial=0) + 1)
    runs = runs.where(reach > np.append(-1, np.maximum.accumulate(reach))[:-1])
    runs = runs.where(np.lexsort((runs.period, runs.end, runs.start)))
    again = (np.diff(runs.start, prepend=-1) == 0) & (np.diff(runs.end, prepend=-1) == 0)
    runs = runs.where(~again)
    return runs.where(np.lexsort((runs.period, runs.start)))


def strongest(runs: Runs, text: np.ndarray) -> np.ndarray:
    """Of each text the index of the run with the most repetitions; ties go to
    the first start, then to the smaller period."""
    length = runs.end - runs.start
    order = np.lexsort((runs.period, runs.start, -(length % runs.period / runs.period), -(length // runs.period), text))
    return order[np.diff(text[order], prepend=-1) != 0]


def periodic_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_length: int = 6, repeats: int = 4) -> DataFrame:
    """The columns ``keep`` and, of each whole text:

    - runs: stretches of words that repeat with a smallest period, at least
      ``repeats`` times and ``min_length`` words long, and that no neighbouring
      word continues; numbered from word 0, by start, then period;
    - strongest: the run with the most repetitions (ties: first start), null
      without runs;
    - collapsed: the words without those that a run repeats, joined by spaces.

    Words are what stands between ASCII white space. Null and empty texts have
    no runs and an empty collapsed text. Repeated rows and rows without an id
    stay as they are; other columns don't matter.
    """
    if repeats < 4 or min_length < 2:
        raise ValueError("runs repeat four times at least")
    schema = docs.select(*keep).schema
    for field in docs.sparkSession.createDataFrame([], f"runs array<{RUN}>, strongest {RUN}, collapsed string").schema:
        schema = schema.add(field)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            for first, data, offsets in chunks(texts, CHUNK_BYTES):
                rows = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *_found(data, offsets, min_length, repeats)], schema.names)

    return docs.select(*keep, F.col("text")).mapInArrow(work, schema)


def _found(data: np.ndarray, offsets: np.ndarray, min_length: int, repeats: int) -> list[pa.Array]:
    words, bounds = word_hashes(data, offsets, fold=False)
    runs = find_runs(words, bounds, min_length, repeats)
    text = np.searchsorted(bounds, runs.start, side="right") - 1
    spans = pa.StructArray.from_arrays([runs.start - bounds[text], runs.end - runs.start, runs.period], fields=list(RUN_TYPE))
    best = np.full(len(bounds) - 1, -1)
    top = strongest(runs, text)
    best[text[top]] = top
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    kept = np.cumsum(change)[:-1] == 0
    raw, collapsed = data.tobytes(), []
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = raw[a:b].split()
        collapsed.append(b" ".join(own if best[i] < 0 else compress(own, kept[bounds[i] : bounds[i + 1]])))
    return [
        pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32), spans),
        spans.take(pa.array(best, mask=best < 0)),
        pa.array(collapsed, pa.binary()).cast(pa.string()),
    ]
