import os
import random

import pytest

from marquee.llm.pieces import PieceModel, encode_texts


def model(nbest=4):
    pieces = {" a": -1.0, "b": -2.0, "ab": -1.5, " ab": -2.2, " ": -3.0, "a": -2.5, "abb": -4.0, "c": -3.0}
    ids = {p: (i, s) for i, (p, s) in enumerate(pieces.items())}
    return PieceModel(ids, [p.encode() for p in ids] + [bytes([b]) for b in range(256)], [len(ids) + b for b in range(256)], nbest)


def all_paths(m, word):
    if not word:
        return [(0.0, ())]
    out = []
    for n in range(1, len(word) + 1):
        if word[:n] in m.ids:
            i, s = m.ids[word[:n]]
            out += [(s + t, (i, *rest)) for t, rest in all_paths(m, word[n:])]
    if word[0] not in m.ids:
        out += [(m.penalty + t, tuple(m.byte_ids[b] for b in word[0].encode()) + rest) for t, rest in all_paths(m, word[1:])]
    return out


def applied(first, changes):
    out, at = [], 0
    for where, drop, new in changes:
        out += first[at:where] + list(new)
        at = where + drop
    return out + first[at:]


def test_n_best_match_full_enumeration():
    m, rng = model(), random.Random(1)
    for _ in range(60):
        text = "".join(rng.choices("aabbc é", k=rng.randrange(1, 9)))
        first, ranked = m.encode(text)
        best = sorted((s for s, _ in all_paths(m, " " + text)), reverse=True)[:4]
        assert [round(s, 6) for s, _ in ranked] == [round(s, 6) for s in best]
        assert ranked[0][1] in ([],) or applied(first, ranked[0][1]) == first
        assert len({tuple(applied(first, c)) for _, c in ranked}) == len(ranked)
        assert all(m.decode(applied(first, c)) == text for _, c in ranked)


def test_ten_best_by_default():
    small = model()
    m = PieceModel(small.ids, small.raw, small.byte_ids)
    first, ranked = m.encode("abbab abb")
    words = [all_paths(m, word) for word in (" abbab", " abb")]
    best = sorted((a + b for a, _ in words[0] for b, _ in words[1]), reverse=True)[:10]
    assert [round(s, 6) for s, _ in ranked] == [round(s, 6) for s in best]
    assert len({tuple(applied(first, c)) for _, c in ranked}) == 10


def test_encodes_odd_rows(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of model files")
    m = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "  two  spaces ", "line\n\n end", "▁mark", "\U0001f600 \u0000", "word " * 30_000, "x" * 5000, "twice", "twice"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    got = {r.doc_id: r for r in encode_texts(docs, m).collect()}
    assert len(got) == len(texts) and all(r.round_trip for r in got.values())
    assert got[0].pieces == got[1].pieces == [] and got[9].pieces == got[10].pieces
    assert encode_texts(docs.limit(0), m).count() == 0
