"""Helpers for splitting text lines into fields and strictly parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. The zero-width space is not one of them.
WHITESPACE_PATTERN = (
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)

# Spark's casts alone would also accept padding, "NaN", hexadecimal and suffixes such as "1d".
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def single_tabs(line: Column) -> Column:
    """Trim the line and collapse each internal run of whitespace to a single tab."""
    return F.btrim(F.regexp_replace(line, WHITESPACE_PATTERN, "\t"), F.lit("\t"))


def field(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or empty."""
    return F.nullif(F.get(fields, index), F.lit(""))


def as_long(text: Column) -> Column:
    """Parse the text as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def as_finite(text: Column) -> Column:
    """Parse decimal text as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
