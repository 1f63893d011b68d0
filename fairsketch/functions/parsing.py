"""Parsing of raw text fields into typed values, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around lines and fields: space, tab, CR, LF.
ASCII_WHITESPACE = " \t\r\n"

# A whole line holding one integer: optional sign, ASCII digits, white space around.
INTEGER_LINE = r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$"

# A plain decimal number: optional sign, digits with an optional fraction (no exponent).
DECIMAL_FIELD = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ascii(c: Column) -> Column:
    """Remove leading and trailing ASCII white space; nulls stay null."""
    return F.trim(c, F.lit(ASCII_WHITESPACE))


def parse_integer(line: Column) -> Column:
    """The signed 64-bit integer a line holds, or null.

    Leading zeros and a leading ``+`` are accepted. Decimals, exponents, underscores,
    commas, non-ASCII digits, empty lines and values outside 64 bits give null.
    """
    return F.when(line.rlike(INTEGER_LINE), strip_ascii(line).try_cast("bigint"))


def integer_line_problem(line: Column) -> Column:
    """Why a line is not an integer: ``empty``, ``not_integer``, ``out_of_range`` or null."""
    stripped = strip_ascii(line)
    return (
        F.when(line.isNull() | (stripped == ""), F.lit("empty"))
        .when(~line.rlike(INTEGER_LINE), F.lit("not_integer"))
        .when(stripped.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double (NaN sorts above infinity)."""
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))
