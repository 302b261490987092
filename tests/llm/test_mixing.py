import numpy as np

from marquee.llm.mixing import draw_counts, mix_sources, mixed_texts, shuffled_index, source_targets, words_taken

SCHEMA = "doc_id long, text string, source string, size string"


def test_targets_share_what_small_sources_cannot_take():
    assert source_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert source_targets([10, 1000], [3, 1]) == [30, 980]
    assert source_targets([0, 5], [1, 1]) == [0, 5]
    assert source_targets([], []) == []


def test_draws_fill_every_slot_once():
    rows = draw_counts([5, 0, 1000, 77], 64, 1)
    for source, total in enumerate([5, 0, 1000, 77]):
        own = [(first, count) for _, s, first, count in rows if s == source]
        assert sum(c for _, c in own) == total
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    for size in (1, 2, 3, 17, 1000):
        found = shuffled_index(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(found) == list(range(size))


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(f"{i}-{k}" for k in range(i % 90 + 5)), "a" if i % 3 else "b", "x") for i in range(300)]
    rows += [(900, None, "a", "x"), (901, " ", None, "x"), (902, "one\ttwo  three", None, "x"), (903, "q " * 60_000, "c", "x")]
    rows += [(904, "same words", "b", "x")] * 2 + [(None, "no id here", "b", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    documents, slots = mix_sources(docs, block_words=16, shard_slots=500)
    got = words_taken(documents, slots).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 32
    assert all(r.taken <= 3 * r["size"] for r in got)
    assert sorted(map(str, got)) == sorted(map(str, words_taken(*mix_sources(docs, block_words=16, shard_slots=500)).collect()))
    texts = mixed_texts(docs, documents, slots).collect()
    words = {}
    for r in texts:
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert {k: v for k, v in words.items() if k != 904} == {r.doc_id: r.taken for r in got if r.taken and r.doc_id != 904}
    whole = {r[0]: r[1] for r in rows}
    assert all(r.text in whole[r.doc_id] for r in texts)


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    documents, slots = mix_sources(docs)
    assert words_taken(documents, slots).count() == 0 == mixed_texts(docs, documents, slots).count()
