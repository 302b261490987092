import random
import re
from itertools import combinations

from marquee.llm import linking
from marquee.llm.linking import components
from marquee.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size):
    """Every pair compared, components by repeated relabelling."""
    sets = {r[0]: shingles(r[1], size) for r in rows}
    label = {d: d for d in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def test_matches_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=25)
    rows = []
    for group in range(60):
        base = rng.choices(words, k=60) + (passage if group % 2 else [])
        for _ in range(rng.choice([1, 1, 2, 5, 40 if group == 7 else 3])):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy), "x"))
    rows += [(len(rows), None, "x"), (len(rows) + 1, " \n", "x"), (len(rows) + 2, "", "x"), (len(rows) + 3, "Short TEXT", "x")]
    rows += [(len(rows), "short\ttext", "x"), (len(rows) + 1, "word " * 50_000, "x")]
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), 4).collect()}
    assert got == expected(rows, 4)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(3, "a b c d e", "x"), (3, "a b c d e", "x"), (None, "a b c d e", "x"), (None, "f g", "x")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(3, 1, 3, True), (3, 1, 3, True), (None, 1, 3, False), (None, 1, None, False)])
    )
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    rng = random.Random(2)
    items = rng.sample(range(10**9), 300)
    edges = list(zip(items, items[1:])) + [(-5, -6)]
    labels = {r.item: r.label for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({labels[i] for i in items}) == 1 and labels[-5] == labels[-6] != labels[items[0]]


def test_texts_surely_under_the_threshold_are_not_compared_in_full(spark, monkeypatch):
    counts, save = [], linking.saved

    def saved(rows, name):
        out = save(rows, name)
        if name == "pairs":
            counts.append(out.count())
        return out

    monkeypatch.setattr(linking, "saved", saved)
    words = [f"w{i}" for i in range(60)]
    # Any two of these 14 texts have a similarity of 49 / 65.
    rows = [(k, " ".join(words[: 4 * k + 3] + [f"own{k}"] + words[4 * k + 4 :]), "x") for k in range(14)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert all(r.kept for r in got) and sum(counts) < 20
