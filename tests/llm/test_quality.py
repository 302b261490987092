import random

from marquee.llm.quality import score_quality


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    words = [rng.choice("bdfgklmn") + rng.choice("aeiou") + rng.choice("rst") for _ in range(200)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randrange(20, 80))
        rows.append((i, " ".join(text) if i % 3 else " ".join(w + rng.choice(["!!", "$$"]) for w in text), "0.5"))
    odd = [(9001, None, ""), (9002, "", ""), (9003, " ", ""), (9003, " ", ""), (None, "bar", ""), (9004, "x" * 300_000, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = [(i, int(i % 3 > 0)) for i in range(0, 400)] + [(5000, 1), (None, 1), (7, None), (8, 4)]
    scores = score_quality(docs, spark.createDataFrame(labels, "doc_id long, label int")).collect()
    assert len(scores) == len(docs.collect()) and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scores if r.doc_id and 400 <= r.doc_id < 600) >= 195
    same = {r.score for r in scores if r.doc_id in (9001, 9002, 9003)}
    assert len(same) == 1


def test_no_labels_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5]
    assert score_quality(docs.limit(0), labels).collect() == []
