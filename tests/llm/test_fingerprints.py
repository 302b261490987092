import random

import numpy as np
import pyarrow as pa

from marquee.llm.fingerprints import fingerprint_column, with_fingerprints, with_likeness


def likeness(*texts):
    a, b = (np.frombuffer(f, np.uint16) for f in fingerprint_column(pa.array(texts, pa.string())))
    return (a == b).mean()


def test_follows_edits_order_and_repeats():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(600)]
    text = " ".join(words)
    slight = text.replace(words[100], "changed").replace(words[400], "edits")
    half = " ".join(words[:300] + rng.choices(words, k=300)[::-1])
    moved = " ".join(words[300:] + words[:300])
    other = "".join(rng.choices("klmnopqrst ", k=4000))
    assert likeness(text, text) == 1
    assert likeness(text, slight) > 0.8
    assert likeness(text, slight) > likeness(text, half) > likeness(text, other)
    assert likeness(text, slight) > likeness(text, moved)
    assert likeness("abcdefgh" * 10, "abcdefgh" * 60) < 0.6


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (4, "long text " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = with_fingerprints(df, {"text": "print"}, ("doc_id",)).collect()
    prints = [r.print for r in got]
    assert prints[0] == prints[1] == "0" * 256 and prints[2] == prints[3] != prints[0]
    pairs = spark.createDataFrame([(prints[2], prints[3]), (prints[0], prints[4]), (None, prints[0])], "a string, b string")
    assert [r.near for r in with_likeness(pairs, {"near": ("a", "b")}).collect()] == [1.0, 0.0, None]
    assert with_fingerprints(df.limit(0), {"text": "print"}, ()).count() == 0
