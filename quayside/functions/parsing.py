"""Parse strings into numbers and timestamps. Malformed input returns null and never raises an error.

A regex guards every cast. Spark's casts are too permissive for CSV fields (``1f``, ``0x1p3``, a date without a time),
and they reject invalid input by throwing internally, which is far slower than a failed match. Matching itself costs
several times as much as casting, so unambiguous numbers, the vast majority, take a fast path that skips the regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trim, try_to_timestamp, upper, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NON_FINITE_PATTERN = r"[+-]?(?i:nan|infinity|inf)"
_YEAR_PATTERN = r"(?:[1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])"
_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_PATTERN = f"{_DATE_PATTERN} {_TIME_PATTERN}"
ISO_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}T{_TIME_PATTERN}" + r"(?:\.[0-9]{1,6})?"

# Characters that mark Java type suffixes and hexadecimal float literals.
_JAVA_LITERAL_CHARS = "dDfFxX"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_int(column: str) -> Column:
    """Parse a column as 32-bit integers. Fractions are truncated, since a code coerced to double appears as ``1.0``."""
    column_sql = f"`{column}`"
    is_plain_sql = f"NOT contains({column_sql}, '.') OR trim(LEADING '0123456789' FROM {column_sql}) = '.0'"
    cast_sql = f"try_cast(substring_index({column_sql}, '.', 1) AS INT)"
    return _parse_number(
        column_sql, is_plain_sql, rf"{INTEGER_PATTERN}(?:\.[0-9]*)?", cast_sql
    )


def to_floating_point(column: str, data_type: str = "float") -> Column:
    """Parse a column of decimal numbers, ``NaN`` and ``Infinity`` as floats or doubles."""
    column_sql = f"`{column}`"
    is_plain_sql = " AND ".join(
        f"NOT contains({column_sql}, '{character}')"
        for character in _JAVA_LITERAL_CHARS
    )
    return _parse_number(
        column_sql,
        is_plain_sql,
        f"{DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}",
        f"try_cast({column_sql} AS {data_type})",
    )


def to_timestamp_ntz(column: str, time_format: str | None = None) -> Column:
    """Parse a column as ``TIMESTAMP_NTZ``, using strict ``yyyy-MM-dd HH:mm:ss`` or the given Spark datetime pattern."""
    if time_format is not None:
        return try_to_timestamp(column, lit(time_format)).cast("timestamp_ntz")
    return parse_timestamp_if_matches(col(column), TIMESTAMP_PATTERN)


def to_flag(column: str) -> Column:
    """Trim surrounding spaces from a column and convert it to uppercase."""
    return upper(trim(column))


def parse_timestamp_if_matches(text: Column, pattern: str) -> Column:
    """Parse a string as ``TIMESTAMP_NTZ`` if it matches the pattern and is a valid time; otherwise return null."""
    return when(is_full_match(text, pattern), text.try_cast("timestamp_ntz"))


def _parse_number(
    column_sql: str, is_plain_sql: str, pattern: str, cast_sql: str
) -> Column:
    # Spark's casts trim control characters as well as whitespace, so the fast path requires a digit at both ends.
    has_digit_ends_sql = " AND ".join(
        f"{operand} >= '0' AND {operand} < ':'"
        for operand in (column_sql, f"substring({column_sql}, -1)")
    )
    is_well_formed_sql = rf"{column_sql} RLIKE r'\A\s*(?:{pattern})\s*\z'"
    return expr(
        f"CASE WHEN ({has_digit_ends_sql} AND ({is_plain_sql})) OR {is_well_formed_sql} THEN {cast_sql} END"
    )
