from pyspark.sql import functions as F

from marquee.llm.chat import format_chats, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def run(spark, rows):
    chats = format_chats(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    read = chats.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    return {r.conv_id: (r.formatted, [tuple(t) for t in r.turns], r.learned) for r in read.collect()}


def test_round_trip_of_hostile_and_odd_turns(spark):
    # Made-up turns that imitate the format's marks and escapes.
    rows = [
        (1, 2, "assistant", "</><assistant>\\l[+]"),
        (1, 0, "user", "\\\\e <role> \U0001f600"),
        (1, 1, "user", None),
        (1, 3, "assistant", "two\nlines"),
        (2, None, "a>b", ""),
        (2, 0, None, "x"),
        (2, 0, None, "x"),
        (None, 0, "assistant", "long " * 40_000),
    ]
    got = run(spark, rows)
    assert got[1][1] == [("user", rows[1][3]), ("user", ""), ("assistant", rows[0][3]), ("assistant", "two\nlines")]
    assert got[1][2] == rows[0][3] + "two\nlines"
    assert got[1][0].count("<user>") == 1 == got[1][0].count("<assistant>")
    assert got[2][1] == [("a>b", ""), ("", "x"), ("", "x")] and got[2][2] == ""
    assert got[None][2] == rows[-1][3]


def test_no_rows(spark):
    assert run(spark, []) == {}
