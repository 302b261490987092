"""Runs of words against a search that tries every period at every word."""

import random

from pyspark.sql import functions as F

from marquee.llm.periodic import periodic_runs


def all_runs(words):
    found = {}
    for period in range(len(words) // 4, 0, -1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period) and at > start:
                found[start, at + period - start] = period
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sample_texts():
    rng = random.Random(11)
    texts = [None, "", " \n ", "ja", "a a a a a", "a a a a a a", "x\ty  y\ny y y y z", "a b " * 9 + "a", "no no " * 7]
    for _ in range(400):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.choice([5, 9, 30, 90, 200]))
        start, period = rng.randrange(len(words)), rng.randint(1, 20)
        if rng.random() < 0.6:
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    long = rng.choices(["sun", "moon", "star"], k=7_000)
    return texts + [texts[-1], " ".join(long * 5), "word " * 30_000]


def test_equals_brute_force(spark):
    texts = sample_texts()
    docs = spark.createDataFrame([(i if i % 50 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long")
    got = {r.n: r for r in periodic_runs(docs.withColumnRenamed("runs", "n"), ("doc_id", "n")).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts[:-2]):
        words = (text or "").encode().split()
        want = all_runs(words)
        assert [tuple(r) for r in got[n].runs] == want, text
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (got[n].strongest and tuple(got[n].strongest)) == best
        said_before = {i for start, length, period in want for i in range(start + period, start + length)}
        assert got[n].collapsed == b" ".join(w for i, w in enumerate(words) if i not in said_before).decode()
    assert (0, 35_000, 7_000) in [tuple(r) for r in got[len(texts) - 2].runs]
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(0, 30_000, 1)] and got[len(texts) - 1].collapsed == "word"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("collapsed", F.lit(1))
    assert periodic_runs(docs).columns == ["doc_id", "runs", "strongest", "collapsed"]
    assert periodic_runs(docs).count() == 0
