"""Column expressions for reading the raw, all-text lake fields.

Every helper returns a :class:`pyspark.sql.Column` built from built-in
functions only, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the batch cleaning reads as a missing value (the default
# missing-value markers of the pandas CSV reader). Compared exactly, before
# any trimming.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every character Unicode treats as white space, as Python's str.strip does:
# tab, line breaks, the ASCII separators, no-break space, the typographic
# spaces and the ideographic space.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# A number in plain decimal or exponent notation, with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A strict integer: optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A positive integer written with digits only (requested user ids).
DIGITS_PATTERN = r"^[0-9]+$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def null_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """A value equal to one of ``tokens`` becomes null (exact comparison)."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def blank_as_empty(c: Column | str) -> Column:
    """Trimmed text, with null read as the empty string (the service's view)."""
    return F.coalesce(strip(c), F.lit(""))


def is_number_text(c: Column | str) -> Column:
    """True when the text, once trimmed, is a decimal or exponent number."""
    return strip(c).rlike(NUMBER_PATTERN)


def number_from_trimmed(t: Column | str) -> Column:
    """Already trimmed decimal/exponent text as a double, else null."""
    t = col(t)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def int_from_trimmed(t: Column | str) -> Column:
    """Already trimmed number text truncated toward zero to INT, else null."""
    return number_from_trimmed(t).try_cast("int")


def read_number(c: Column | str) -> Column:
    """Trimmed decimal/exponent text as a double, else null."""
    return number_from_trimmed(strip(c))


def read_int(c: Column | str) -> Column:
    """Number reading used by the cleaning: truncate toward zero, must fit INT."""
    return read_number(c).try_cast("int")


def read_strict_int(c: Column | str) -> Column:
    """Bulk-load reading: sign and digits only, no padding, fits INT."""
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_int_fails(c: Column | str) -> Column:
    """True when a non-null text cannot be bulk-loaded as an INT."""
    c = col(c)
    return c.isNotNull() & (c != "") & read_strict_int(c).isNull()


def whole_from_trimmed(t: Column | str) -> Column:
    """Already trimmed number text truncated toward zero to BIGINT, with all its
    digits; null for other texts and beyond BIGINT."""
    t = col(t)
    exponent = t.rlike("[eE]")
    digits = F.regexp_extract(t, "^([+-]?[0-9]*)", 1)
    decimal = F.when(digits.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(digits.try_cast("long"))
    return F.when(t.rlike(NUMBER_PATTERN), F.when(exponent, t.try_cast("double").try_cast("long")).otherwise(decimal))


def read_lake_id(c: Column | str) -> Column:
    """Id reading for next-id purposes: '' and null count as 0; other
    non-numbers and numbers beyond BIGINT are ignored (null)."""
    t = strip(c)
    return F.when(col(c).isNull() | (t == ""), F.lit(0).cast("long")).otherwise(whole_from_trimmed(t))
