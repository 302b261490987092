"""Cleaning the raw lake into typed warehouse rows.

Each lake table goes through the same steps:

1. null tokens become null (exact text comparison, before trimming);
2. numeric fields are read as trimmed decimal/exponent text, truncated toward
   zero, and must fit INT; a line whose required number does not read (or
   whose optional number is present but does not read) is a cast failure;
3. text is trimmed and defaults are filled (a null genre or country becomes
   'Unknown' *before* trimming, so white space only gives '');
4. ratings keep scores 1..5, and only then
5. the line with the lowest ``line_no`` is kept per id.

``typed_*`` frames keep every lake line with a ``cast_ok`` flag so that the
same reading feeds the cleaning, the cast-failure report and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import int_from_trimmed, null_tokens_to_null, read_int, strip

# Numeric fields per lake table: required ones fail when null or unreadable,
# optional ones only when present and unreadable.
NUMERIC_FIELDS = {
    "movies": {"required": ("id",), "optional": ("year",)},
    "users": {"required": ("id",), "optional": ("age",)},
    "ratings": {"required": ("id", "user_id", "movie_id", "score"), "optional": ()},
}


COLUMNS = {
    "movies": ("id", "title", "genre", "year", "line_no"),
    "users": ("id", "name", "age", "country", "line_no"),
    "ratings": ("id", "user_id", "movie_id", "score", "line_no"),
}


def _read_fields(raw: DataFrame, table: str, text_fields: dict) -> DataFrame:
    """Read every numeric field once, then derive ``cast_ok`` from the read
    values; the two projections stay separate because collapsing them would
    evaluate each reading twice."""
    spec = NUMERIC_FIELDS[table]
    numeric = spec["required"] + spec["optional"]
    trimmed = raw.select(
        *[strip(null_tokens_to_null(f)).alias(f) for f in numeric],
        *[null_tokens_to_null(f).isNotNull().alias(f"_{f}_present") for f in spec["optional"]],
        *[expr.alias(name) for name, expr in text_fields.items()],
        F.col("line_no"),
    )
    read = trimmed.select(
        *[int_from_trimmed(f).alias(f) for f in numeric],
        *[c for c in trimmed.columns if c not in numeric],
    )
    checks = [F.col(f).isNotNull() for f in spec["required"]]
    checks += [F.col(f).isNotNull() | ~F.col(f"_{f}_present") for f in spec["optional"]]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    defaults = {f: F.coalesce(F.col(f), F.lit(0)).alias(f) for f in spec["optional"]}
    cols = [defaults.get(c, F.col(c)) for c in COLUMNS[table]]
    return read.select(*cols, ok.alias("cast_ok"))


def typed_movies(raw: DataFrame) -> DataFrame:
    return _read_fields(
        raw,
        "movies",
        {
            "title": strip(null_tokens_to_null("title")),
            "genre": strip(F.coalesce(null_tokens_to_null("genre"), F.lit("Unknown"))),
        },
    )


def typed_users(raw: DataFrame) -> DataFrame:
    return _read_fields(
        raw,
        "users",
        {
            "name": strip(null_tokens_to_null("name")),
            "country": strip(F.coalesce(null_tokens_to_null("country"), F.lit("Unknown"))),
        },
    )


def typed_ratings(raw: DataFrame) -> DataFrame:
    return _read_fields(raw, "ratings", {})


def field_fails(name: str, required: bool):
    """True when the raw lake field ``name`` fails the numeric reading."""
    value = null_tokens_to_null(name)
    if required:
        return read_int(value).isNull()
    return value.isNotNull() & read_int(value).isNull()


TYPED = {"movies": typed_movies, "users": typed_users, "ratings": typed_ratings}


def filter_score_range(df: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Silently drop scores outside ``lo``..``hi`` (after truncation)."""
    return df.where(F.col("score").between(lo, hi))


def dedup_keep_first(df: DataFrame, keys=("id",), order: str = "line_no") -> DataFrame:
    """Keep the row with the lowest ``order`` per key.

    ``row_number() == 1`` lets Catalyst insert a partial WindowGroupLimit
    before the shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_table(table: str, raw: DataFrame) -> DataFrame:
    """Typed rows that read and (for ratings) lie in range, first line per id.

    The validity test is applied after the per-id shuffle, together with the
    first-line test, so the optimizer cannot push the field readings down
    into the scan and evaluate them a second time there.
    """
    lines = classify_lines(table, raw)
    return lines.where(F.col("outcome") == "kept").select(*COLUMNS[table])


def clean_movies(raw: DataFrame) -> DataFrame:
    """Warehouse movies: (id, title, genre, year, line_no), one row per id."""
    return clean_table("movies", raw)


def clean_users(raw: DataFrame) -> DataFrame:
    """Warehouse users: (id, name, age, country, line_no), one row per id."""
    return clean_table("users", raw)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Warehouse ratings: (id, user_id, movie_id, score, line_no), one per id,
    filtered to scores 1..5 before the first valid line per id is kept."""
    return clean_table("ratings", raw)


def classify_lines(table: str, raw: DataFrame) -> DataFrame:
    """Every lake line with its cleaning outcome, in one pass.

    ``outcome`` is 'cast' (numeric reading failed), 'range' (rating score
    outside 1..5), 'duplicate' (a lower line_no kept the id) or 'kept'.
    Lines that cannot take part in the per-id ranking are spread over their
    own ``line_no`` so that unreadable ids never pile into one partition.
    """
    typed = TYPED[table](raw)
    candidate = F.col("cast_ok")
    if table == "ratings":
        candidate = candidate & F.col("score").between(1, 5)
    typed = typed.withColumn("_candidate", candidate)
    key = F.when(F.col("_candidate"), F.col("id").cast("long")).otherwise(F.col("line_no"))
    w = Window.partitionBy(key, F.col("_candidate")).orderBy(F.col("line_no").asc())
    ranked = typed.withColumn("_rn", F.row_number().over(w))
    outcome = (
        F.when(~F.col("cast_ok"), F.lit("cast"))
        .when(~F.col("_candidate"), F.lit("range"))
        .when(F.col("_rn") > 1, F.lit("duplicate"))
        .otherwise(F.lit("kept"))
    )
    return ranked.select(*COLUMNS[table], outcome.alias("outcome"))
