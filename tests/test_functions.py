"""Scalar readings and exact means against plain-Python definitions."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import exact_sums, floor_of_mean, read_int, rounded_mean, strip
from marquee.functions.text import WHITESPACE, read_lake_id, read_strict_int
from marquee.plans.catalog import catalog_stats, next_ids
from marquee.plans.ingest import lake_user_names
from marquee.sources.lake import Lake


def test_number_reading(spark):
    # Made-up raw field texts covering the number rules.
    texts = ["7", " 7 ", "7.0", "7.9", "-0.5", "1e3", "+5", ".5", "5.", "4d", "NaN", "inf", "", "  ", "2147483648", "-2147483648", "1e400", " 12\t"]
    got = dict(spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", read_int("t").alias("v")).collect())
    assert got == {
        "7": 7, " 7 ": 7, "7.0": 7, "7.9": 7, "-0.5": 0, "1e3": 1000, "+5": 5, ".5": 0, "5.": 5,
        "4d": None, "NaN": None, "inf": None, "": None, "  ": None, "2147483648": None,
        "-2147483648": -2147483648, "1e400": None, " 12\t": 12,
    }


def test_strip_matches_python(spark):
    text = WHITESPACE + "a b" + WHITESPACE
    assert spark.range(1).select(strip(F.lit(text))).first()[0] == text.strip()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=40))
def test_rounded_mean_is_half_away_from_zero(spark, scores):
    n = len(scores)
    exact = Fraction(sum(scores), n)
    expected = Fraction(int(exact * 100 + Fraction(1, 2)), 100)
    got = spark.range(1).select(rounded_mean(F.lit(sum(scores)), F.lit(n))).first()[0]
    assert Fraction(got) == expected


NUMBERS = st.from_regex(r"\A[+-]?(([0-9]{1,30}([.][0-9]{0,25})?)|([.][0-9]{1,25}))([eE][+-]?[0-9]{1,2})?\Z").filter(lambda t: "E" not in t.upper() or abs(int(t.upper().split("E")[1])) < 20)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(NUMBERS, min_size=1, max_size=6), min_size=20, max_size=40))
def test_floored_means_are_exact(spark, groups):
    fixed = [["4.9999999999999"], ["1e27", "-1e27", "3"], ["-0.00000000000001"], ["9223372036854775807"], ["9223372036854775808"], ["1e-400", "3"]]
    # Numbers that cancel each other leave small sums of large ones.
    groups = fixed + groups + [g + ["-" + t.lstrip("+-") if not t.startswith("-") else t[1:] for t in g] + ["7"] for g in groups]
    df = spark.createDataFrame([(i, t) for i, g in enumerate(groups) for t in g], "i INT, t STRING")
    sums = df.groupBy("i").agg(*exact_sums("t"), F.count("t").alias("n"))
    for i, mean in sums.select("i", floor_of_mean(F.col("n"))).collect():
        exact = sum(map(Fraction, groups[i])) // len(groups[i])
        assert mean == (exact if -(2**63) <= exact < 2**63 else None), groups[i]


def test_strict_integers_and_ids_beyond_bigint(spark):
    df = spark.createDataFrame([("6\n",), ("6",), ("99999999999999999999",), ("1e400",), ("12",)], "t STRING")
    rows = df.select(read_strict_int("t").alias("i"), read_lake_id("t").alias("id")).collect()
    assert [r.i for r in rows] == [None, 6, None, None, 12]
    assert [r.id for r in rows] == [6, 6, None, None, 12]


def test_catalog_means_and_next_ids_keep_all_digits(spark):
    ratings = [("1", "4.9999999999999"), ("2", "1e27"), ("2", "-1e27"), ("2", "3"), ("2", "x"), ("3", "1e60"), ("4", None)]
    stats = catalog_stats(spark.createDataFrame(ratings, "movie_id STRING, score STRING"))
    rows = stats.withColumn("mean", floor_of_mean(F.col("numeric_scores"))).collect()
    assert {(r.movie_id, r.numeric_scores, r["mean"]) for r in rows} == {("1", 1, 4), ("2", 3, 1), ("3", 1, None), ("4", 1, 0)}
    users = spark.createDataFrame([("9007199254740993", "Ana", 1), (" 12.0 ", "Ben", 2), ("x", "Caio", 3)], "id STRING, name STRING, line_no BIGINT")
    assert next_ids(Lake(users, users, users), ("users",)).first()["next_id"] == 9007199254740994
    assert {r.user_name: r.user_id for r in lake_user_names(users).collect()} == {"Ana": 9007199254740993, "Ben": 12, "Caio": None}
