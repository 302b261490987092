from marquee.llm import linking
from marquee.llm.line_dedup import without_repeated_lines

SCHEMA = "doc_id long, text string, lines_removed string, item string"
LONG = "the quick brown fox jumps over the lazy dog while the cat looks on from the garden wall"


def run(spark, rows):
    df = without_repeated_lines(spark.createDataFrame([(*r, "old", "own") for r in rows], SCHEMA))
    return {(r.doc_id, r.text, r.lines_removed, r.item) for r in df.collect()}


def test_first_of_similar_lines_stays(spark):
    near = LONG.replace("quick", "quiet")
    rows = [
        (1, f"{LONG}\nan entirely different line of text here"),
        (2, f"é first of its kind, and long enough\n{near}\nshort\nlast line that nobody else has"),
        (3, LONG),
        (4, f"short\n{LONG}"),
        (5, None),
        (6, ""),
        (7, f"{LONG[:45]}"),
    ]
    assert run(spark, rows) == {
        (1, rows[0][1], 0, "own"),
        (2, "é first of its kind, and long enough\nshort\nlast line that nobody else has", 1, "own"),
        (3, "", 1, "own"),
        (4, "", 2, "own"),
        (5, None, 0, "own"),
        (6, "", 0, "own"),
        (7, rows[6][1], 0, "own"),
    }


def test_repeats_inside_a_document_and_no_rows(spark):
    assert run(spark, [(1, "\n".join([LONG] * 3))]) == {(1, LONG, 2, "own")}
    assert run(spark, []) == set()


def test_short_lines_match_exactly(spark):
    rows = [(1, "你好，世界。\n\nab\n \nfirst"), (2, "你好，世界。\n\nab\n \nfirst!"), (3, "ab"), (4, "ab \nac")]
    assert run(spark, rows) == {
        (1, rows[0][1], 0, "own"),
        (2, "\n \nfirst!", 2, "own"),
        (3, "", 1, "own"),
        (4, "ab \nac", 0, "own"),
    }


def test_lines_surely_under_the_threshold_are_not_compared_in_full(spark, monkeypatch):
    counts, save = [], linking.saved

    def saved(rows, name):
        out = save(rows, name)
        if name == "pairs":
            counts.append(out.count())
        return out

    monkeypatch.setattr(linking, "saved", saved)
    # Any two of these 13 lines have a similarity of 70 / 94.
    rows = [(k, LONG[: 6 * k + 5] + "#" + LONG[6 * k + 6 :]) for k in range(13)]
    assert run(spark, rows) == {(k, text, 0, "own") for k, text in rows}
    assert sum(counts) < 20
