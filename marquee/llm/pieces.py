"""SentencePiece encoding and decoding with the n best segmentations.

The pieces that fit a text form a lattice. A forward Viterbi pass scores the
best way to reach each position; a backward A* search uses these scores as an
exact heuristic and so yields the best segmentations in order, with little
more work than the paths themselves. No piece runs from one word into the
next, so the lattice falls apart at word starts and line breaks, and each
Python worker remembers the words it has met.
"""

from __future__ import annotations

import heapq
import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: Characters of all words that a process remembers between texts.
REMEMBERED_CHARS = 8_000_000
#: Best segmentations of a text, unless a model is made with another number.
N_BEST = 10
WORDS = re.compile(" *[^ \n]+| +|\n+")
Path = tuple[float, tuple[int, ...]]


class WordMemory(dict):
    """The number of each word met so far. Under that number, arrays hold its
    best segmentation: where its pieces end, its score and its loss (see
    ``PieceModel.best``). Arrays take far less room than an object per word."""

    def __init__(self, best):
        self.best, self.chars = best, 0
        self.pieces, self.ends, self.scores, self.losses = array("i"), array("q", [0]), array("d"), array("d")
        self.rivals: dict[str, list[Path]] = {}

    def __missing__(self, word: str) -> int:
        pieces, score, loss = self.best(word)
        self.pieces.extend(pieces)
        self.ends.append(len(self.pieces))
        self.scores.append(score)
        self.losses.append(loss)
        self.chars += len(word)
        number = self[word] = len(self)
        return number


@dataclass
class PieceModel:
    """The pieces of a model file. Spaces stand for the mark that the file
    uses for them, so a text with that mark in it stays what it was."""

    ids: dict[str, tuple[int, float]]
    raw: list[bytes]
    byte_ids: list[int]
    nbest: int = N_BEST
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self):
        self.penalty = min((s for _, s in self.ids.values()), default=0.0) - 10
        self.finder = ahocorasick.Automaton()
        for text, (piece, score) in self.ids.items():
            self.finder.add_word(text, (len(text), score, piece))
        self.finder.make_automaton()
        self.characters = frozenset(text for text in self.ids if len(text) == 1)
        self.memory = WordMemory(self.best)

    def __reduce__(self):
        return _in_worker, (self.ids, self.raw, self.byte_ids, self.nbest, self.key)

    @classmethod
    def load(cls, path: str, nbest: int = N_BEST) -> PieceModel:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, raw, byte_ids = {}, [], [-1] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                raw.append(b"")
            else:
                if "\n" in piece or " " in piece.lstrip(" "):
                    raise ValueError(f"piece {i} runs from one word into the next")
                ids[piece] = (i, model.get_score(i))
                raw.append(piece.encode())
        if min(byte_ids) < 0:
            raise ValueError("the model has no pieces for single bytes")
        return cls(ids, raw, byte_ids, nbest)

    def _fits(self, word: str) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        """(index of the last character, (length, score, id)) of every piece in
        ``word``, in order. Characters without a piece fit as bytes, id None."""
        fits = self.finder.iter(word) if self.ids else iter(())
        if self.characters.issuperset(word):
            return fits
        spelled = [(i, (1, self.penalty, None)) for i, c in enumerate(word) if c not in self.characters]
        return heapq.merge(fits, spelled, key=itemgetter(0))

    def _forward(self, word: str) -> tuple[list[float], list[float], list[tuple[int, float, int | None]]]:
        """For each position the best score of a way there, the best of one
        with another last piece, and the last piece of the best as it fits."""
        best, second = [0.0] + [-1e300] * len(word), [-1e300] * (len(word) + 1)
        last = [(0, 0.0, None)] * (len(word) + 1)
        for end, fit in self._fits(word):
            end += 1
            reached = best[end - fit[0]] + fit[1]
            if reached > best[end]:
                second[end], best[end], last[end] = best[end], reached, fit
            elif reached > second[end]:
                second[end] = reached
        return best, second, last

    def best(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """The best segmentation of ``word``, its score, and what the second
        best loses: that leaves the best one at a position and never returns."""
        best, second, last = self._forward(word)
        at, loss, out = len(word), 1e300, []
        while at:
            length, _, piece = last[at]
            if best[at] - second[at] < loss:
                loss = best[at] - second[at]
            if piece is not None:
                out.append(piece)
            else:
                out += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= length
        return tuple(reversed(out)), best[-1], loss

    def segment(self, word: str) -> list[Path]:
        """The best segmentations of ``word`` with their scores, best first.
        Characters without a piece are spelled out in bytes."""
        best, arcs = self._forward(word)[0], [[] for _ in range(len(word) + 1)]
        for end, (length, score, piece) in self._fits(word):
            arcs[end + 1].append((end + 1 - length, score, piece))
        found, heap, order = [], [(-best[-1], len(word), 0, 0.0, ())], 1
        while heap and len(found) < self.nbest:
            # Of equal bounds the one nearest to the start: there may be very many.
            bound, at, _, after, path = heapq.heappop(heap)
            if not at:
                out = []
                while path:
                    (start, end, piece), path = path
                    out += [piece] if piece is not None else [self.byte_ids[b] for b in word[start:end].encode()]
                found.append((-bound, tuple(out)))
                continue
            for start, score, piece in arcs[at]:
                heapq.heappush(heap, (-(best[start] + score + after), start, order, score + after, ((start, at, piece), path)))
                order += 1
        return found

    def _rivals(self, word: str) -> list[Path]:
        """The best segmentations of ``word`` but the one remembered, after what
        each of them loses."""
        memory = self.memory
        if word not in memory.rivals:
            i = memory[word]
            own = tuple(memory.pieces[memory.ends[i] : memory.ends[i + 1]])
            memory.rivals[word] = [(memory.scores[i] - score, path) for score, path in self.segment(word) if path != own]
        return memory.rivals[word]

    def encode(self, text: str) -> tuple[list[int], list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """The best segmentation's piece ids, and the n best as (score,
        changes): at index ``at``, ``drop`` pieces give way to others."""
        if not text:
            return [], [(0.0, [])]
        if self.memory.chars > REMEMBERED_CHARS:
            self.memory = WordMemory(self.best)
        words, memory = WORDS.findall(" " + text), self.memory
        number = np.fromiter(map(memory.__getitem__, words), np.int64, len(words))
        pieces, ends, scores, losses = map(np.asarray, (memory.pieces, memory.ends, memory.scores, memory.losses))
        first, sizes = ends[number], ends[number + 1] - ends[number]
        starts = np.cumsum(sizes) - sizes
        out = pieces[np.repeat(first - starts, sizes) + np.arange(sizes.sum())].tolist()
        total, loss = float(scores[number].sum()), losses[number]
        # Only the words with the closest rivals can differ in the n best.
        ranked = [(0.0, [])]
        for i in np.argsort(loss, kind="stable")[: self.nbest - 1].tolist():
            if len(ranked) == self.nbest and ranked[-1][0] <= loss[i]:
                break
            others = [(less, [(int(starts[i]), int(sizes[i]), path)]) for less, path in self._rivals(words[i])]
            ranked = heapq.nsmallest(
                self.nbest,
                ((less + more, changes + change) for less, changes in ranked for more, change in [(0.0, []), *others]),
                key=itemgetter(0),
            )
        return out, [(total - less, sorted(changes)) for less, changes in ranked]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode()[1:]


_loaded: dict[str, PieceModel] = {}


def _in_worker(ids, raw, byte_ids, nbest, key) -> PieceModel:
    """The model that this process used before, with the words it remembers."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceModel(ids, raw, byte_ids, nbest, key)
    return _loaded[key]


ENCODED = "pieces array<int>, n_pieces int, segmentations array<struct<score:double,changes:array<struct<at:int,drop:int,pieces:array<int>>>>>, round_trip boolean"


def encode_texts(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the encoding of each row's text: pieces (ids
    of the best segmentation), n_pieces, segmentations (the n best with their
    scores, as changes to the first), and round_trip (decoding the pieces
    gives the text back).

    Null and empty texts have no pieces. Texts are encoded whole; characters
    that no piece covers are spelled out in bytes. Repeated rows stay.
    """
    schema = docs.select(*keep).schema
    for f in docs.sparkSession.createDataFrame([], ENCODED).schema:
        schema = schema.add(f)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                pieces, nbest, same = [], [], []
                for text in batch.column(len(keep)).to_pylist():
                    ids, ranked = model.encode(text or "")
                    pieces.append(pa.array(ids, pa.int32()))
                    nbest.append(
                        [{"score": s, "changes": [{"at": a, "drop": d, "pieces": p} for a, d, p in c]} for s, c in ranked]
                    )
                    same.append(model.decode(ids) == (text or ""))
                offsets = [0]
                for p in pieces:
                    offsets.append(offsets[-1] + len(p))
                arrays = [
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(pieces) if pieces else pa.array([], pa.int32())),
                    pa.array([len(p) for p in pieces], pa.int32()),
                    pa.array(nbest, SEGMENTATIONS),
                    pa.array(same, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], schema.names)

    return docs.select(*keep, "text").mapInArrow(work, schema)


SEGMENTATIONS = pa.list_(
    pa.struct(
        [
            ("score", pa.float64()),
            ("changes", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("pieces", pa.list_(pa.int32()))]))),
        ]
    )
)
