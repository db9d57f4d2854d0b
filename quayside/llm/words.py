"""Column expressions for word tokenization. :mod:`quayside.llm.batches` tokenizes the same way in Python tasks."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

# Matches runs of any characters except ASCII whitespace.
NON_WHITESPACE_PATTERN = r"\S+"
# Matches runs of ASCII letters, digits and any non-ASCII characters. Excluded characters are listed individually
# because Java checks those with a single table lookup, whereas it checks ranges sequentially.
ALNUM_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def tokenize(text: Column, pattern: str) -> Column:
    """Extract the words matching ``pattern``. A null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
