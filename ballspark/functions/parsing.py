"""Strict parsing of text fields. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A cast to double also accepts words such as NaN, hexadecimal and type suffixes. Restricted to these
# characters, it accepts only plain decimals with an optional exponent and surrounding spaces.
DECIMAL_CHARS_PATTERN = r"\A[0-9eE+\-., ]*\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``int`` or ``bigint``; null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_decimals(line: Column) -> Column:
    """Parse comma-separated decimals into an array. A malformed line yields null or an array containing null."""
    return F.when(
        line.rlike(DECIMAL_CHARS_PATTERN), F.split(line, ",").try_cast("array<double>")
    )
