"""Exact sums of numbers of any notation, read from text.

Nearly all numbers are short and are added up as one decimal. The others,
such as 4.9999999999999 or 1e27, are written out with 54 places on each side of
the point and added up in parts of 18 digits, so that large numbers can cancel
each other and no fraction is rounded up to a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import NUMBER_PATTERN, col

SHORT_NUMBER = r"^[+-]?[0-9]{1,17}([.][0-9]{1,12})?\z"
#: Digits of a part, and parts before and after the point.
DIGITS, PARTS = 18, 3
PLACES = DIGITS * PARTS
#: Exponents beyond this make a number 0 or too large in any case.
FURTHEST = 1000
WIDE = [f"wide_{i}" for i in range(2 * PARTS)]
#: The columns that hold a sum, with their types.
SUM_COLUMNS = {"short": "DECIMAL(38,12)", **dict.fromkeys(WIDE, "DECIMAL(38,0)"), "too_large": "BIGINT"}


def exact_sums(text: Column | str) -> list[Column]:
    """Aggregates, named as SUM_COLUMNS, that add up the trimmed number texts
    of a group; other texts are left out. Digits beyond 54 places after the
    point are cut off."""
    t = col(text)
    short = t.rlike(SHORT_NUMBER)
    wide = t.rlike(NUMBER_PATTERN) & ~short
    exponent = F.coalesce(F.regexp_extract(t, "[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.when(t.rlike("[eE]-"), -FURTHEST).when(t.rlike("[eE]"), FURTHEST), F.lit(0))
    exponent = F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), exponent))
    whole = F.ltrim(F.regexp_extract(t, "^[+-]?([0-9]*)", 1), F.lit("0"))
    fraction = F.regexp_extract(t, "[.]([0-9]*)", 1)
    zeros = F.lit("0" * (FURTHEST + PLACES))
    written = F.concat(zeros, whole, fraction, zeros)
    point = FURTHEST + PLACES + F.length(whole) + exponent
    sign = F.when(t.startswith("-"), -1).otherwise(1)
    sums = [F.sum(F.when(short, t.try_cast("decimal(38,12)"))).alias("short")]
    for i, name in enumerate(WIDE):
        part = F.substring(written, point - PLACES + i * DIGITS + 1, F.lit(DIGITS))
        sums.append(F.sum(F.when(wide, part.try_cast("decimal(18,0)") * sign)).cast("decimal(38,0)").alias(name))
    above = F.substring(written, F.lit(1), point - PLACES).rlike("[1-9]")
    return [*sums, F.count_if(wide & above).alias("too_large")]


def _whole_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) of whole numbers, without rounding on the way."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def floor_of_mean(count: Column) -> Column:
    """Floor of the exact mean of ``count`` numbers, from the columns of their
    sum, as BIGINT. Null if ``count`` is 0, if the mean is beyond BIGINT, and
    with numbers from 1e54 on."""
    base = F.lit(str(10**DIGITS)).cast("decimal(19,0)")
    short = F.coalesce("short", F.lit(0).cast("decimal(38,12)"))
    below = F.pmod(short, F.lit(1).cast("decimal(1,0)"))
    parts = [F.coalesce(name, F.lit(0).cast("decimal(38,0)")) for name in WIDE]
    parts[PARTS - 1] += (short - below).cast("decimal(38,0)")
    parts[PARTS] += (below * base).cast("decimal(38,0)")
    whole = "decimal(38,0)"

    def carried(done: Column, part: Column) -> Column:
        total = (part + done["carry"]).cast(whole)
        digits = F.concat(done["digits"], F.array(F.pmod(total, base).cast(whole)))
        return F.struct(_whole_quotient(total, base).alias("carry"), digits.alias("digits"))

    nothing = F.struct(F.lit(0).cast(whole).alias("carry"), F.array().cast(f"array<{whole}>").alias("digits"))
    lower = F.aggregate(F.array(*(p.cast(whole) for p in reversed(parts[1:]))), nothing, carried)
    top, low, middle = parts[0] + lower["carry"], lower["digits"][PARTS], lower["digits"][PARTS + 1]
    # Anything larger has a mean beyond BIGINT: with a null in it, so is the sum.
    top = F.when(F.abs(top) < 10, top.cast("decimal(2,0)"))
    total = (top * F.lit(str(10 ** (2 * DIGITS))).cast("decimal(37,0)") + middle * base + low).cast("decimal(38,0)")
    largest = count.cast("decimal(19,0)") * F.lit(str(10**19)).cast("decimal(20,0)")
    mean = _whole_quotient(F.when(F.abs(total) < largest, total), count.cast("decimal(19,0)"))
    return F.when((count > 0) & (F.col("too_large") == 0), mean.try_cast("long"))
