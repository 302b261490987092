"""Scalar and aggregate-finishing column expressions."""

from marquee.functions.exact import exact_sums, floor_of_mean
from marquee.functions.stats import AVG_TYPE, rounded_mean
from marquee.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    blank_as_empty,
    is_number_text,
    null_tokens_to_null,
    read_int,
    read_lake_id,
    read_number,
    read_strict_int,
    strict_int_fails,
    strip,
)

__all__ = [
    "AVG_TYPE",
    "NULL_TOKENS",
    "WHITESPACE",
    "blank_as_empty",
    "exact_sums",
    "floor_of_mean",
    "is_number_text",
    "null_tokens_to_null",
    "read_int",
    "read_lake_id",
    "read_number",
    "read_strict_int",
    "rounded_mean",
    "strict_int_fails",
    "strip",
]
