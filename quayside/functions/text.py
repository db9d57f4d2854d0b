"""Line and size helpers for plain text. None of them handle CSV quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
)

MIB = 1024 * 1024
WHITESPACE = " \t\n\r\x0b\x0c"


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace, including carriage returns."""
    return btrim(text, lit(WHITESPACE))


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def line_size_bytes(line: Column) -> Column:
    """Return a line's UTF-8 size in bytes, plus one for its line feed."""
    return octet_length(line).cast("bigint") + 1


def size_mib(text: Column) -> Column:
    """Return the UTF-8 size in MiB."""
    return octet_length(text) / MIB


def parse_header_names(text: Column) -> Column:
    """Parse column names by stripping the first line and splitting it on every comma."""
    return split(strip(substring_index(text, "\n", 1)), ",")


def count_data_rows(text: Column) -> Column:
    """Count the lines after the header. The last line counts even without a trailing line feed."""
    return (count_occurrences(text, "\n") - text.endswith("\n").cast("int")).cast(
        "bigint"
    )
