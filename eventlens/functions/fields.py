"""Strict parsers for the fields of a feed line. Each returns null for invalid input.

Spark's casts are more lenient than the feed format, so values are validated with a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Valid field formats. Timestamps are yyyy-MM-dd HH:mm:ss, starting from year 1.
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def identifier(text: str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _parse_if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS BIGINT)")


def small_count(text: str) -> Column:
    """Parse digits with an optional sign as a 16-bit integer."""
    return _parse_if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS SMALLINT)")


def time(text: str) -> Column:
    """Parse a valid date and time as ``TIMESTAMP_NTZ``."""
    return _parse_if_matches(
        text, TIMESTAMP_PATTERN, f"try_cast({text} AS TIMESTAMP_NTZ)"
    )


def amount(text: str) -> Column:
    """Parse a monetary amount, rounded to cents (half away from zero). An empty string parses as 0."""
    # Check the magnitude first, since an exact cast of 1e-999999999 would never finish.
    magnitude_sql = f"abs(try_cast({text} AS DOUBLE))"
    amount_sql = f"CASE WHEN {magnitude_sql} < 1E-3 THEN 0 WHEN {magnitude_sql} < 1E11 THEN try_cast({text} AS DECIMAL(12,2)) END"
    return _parse_if_matches(text, NUMBER_PATTERN, amount_sql, if_empty="0")


def coordinate(text: str) -> Column:
    """Parse a finite coordinate in degrees, without a range check. An empty string parses as 0."""
    degrees_sql = f"try_cast({text} AS DOUBLE)"
    finite_sql = f"if(abs({degrees_sql}) < DOUBLE('Infinity'), {degrees_sql}, NULL)"
    return _parse_if_matches(text, NUMBER_PATTERN, finite_sql, if_empty="0")


def start_tag(text: str) -> Column:
    """Parse ``START`` as true and ``END`` as false."""
    return expr(f"CASE {text} WHEN 'START' THEN true WHEN 'END' THEN false END")


def free_text(text: str) -> Column:
    """Return the text unchanged."""
    return expr(text)


def _parse_if_matches(
    text: str, pattern: str, value_sql: str, if_empty: str = "NULL"
) -> Column:
    return expr(
        rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value_sql} WHEN {text} = '' THEN {if_empty} END"
    )
