"""Scores against counts kept in a dictionary, and what the states add."""

import math
import random
from collections import Counter

import pytest

from marquee.llm import frequent, language_model


def words(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + ["<end>"]


def sample_texts():
    """Made-up texts in two languages that share no word but one."""
    rng = random.Random(8)
    languages = [[f"{c}{i}" for i in range(60)] + ["Both"] for c in "ab"]
    texts = [" ".join(rng.choices(rng.choice(languages), k=rng.randint(3, 60))) for _ in range(400)]
    return texts + [None, "", " \t", "A1 a1\na2", "A1 a1\na2", "new words only", "b7 " * 20_000]


@pytest.mark.parametrize("most", [0, 30, 1 << 17])
def test_scores(spark, monkeypatch, most):
    monkeypatch.setattr(frequent.frequent_keys, "__defaults__", (most,))
    monkeypatch.setattr(language_model, "OWN_CLASSES", min(most, 20))
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n long").repartition(5)
    learned = docs.where("doc_id % 10 > 0 and doc_id < 400")
    model = language_model.train(learned, states=4)
    found = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    counts = Counter(w for i, t in enumerate(texts[:400]) if i % 10 for w in words(t))
    total = sum(counts.values())
    assert (model.vocabulary.total, model.vocabulary.distinct) == (total, len(counts)) and len(found) == len(texts)
    for i, text in enumerate(texts):
        own = words(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert found[i].n_tokens == len(own) and found[i].n_known == sum(w in counts for w in own)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].score < 0
    assert found[403].score == found[404].score
    if most > 30:
        unseen = range(0, 400, 10)
        assert sum(found[i].score - found[i].base_score for i in unseen) > 0.15 * sum(found[i].n_tokens for i in unseen)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train(docs)
    assert language_model.score_texts(docs, model).count() == 0
    one = spark.createDataFrame([(None, "a b")], docs.schema)
    assert language_model.score_texts(one, model).first().n_known == 0


def test_every_text_takes_part_before_the_last_step(spark, monkeypatch):
    seen, count = [], language_model.summed_counts

    def counted(docs, *args):
        seen.append([r.text for r in docs.select("text").collect()])
        return count(docs, *args)

    monkeypatch.setattr(language_model, "summed_counts", counted)
    texts = [f"word{i} and word{i % 7}" for i in range(40)]
    language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), 2)
    assert sorted(sum(seen[:-1], [])) == sorted(seen[-1]) == sorted(texts)
