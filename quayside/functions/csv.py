"""CSV parsing for uploads, where the schema can differ from one DataFrame row to the next.

Spark's CSV reader needs one schema per scan, but every chunk has its own header. These expressions split text into
arrays instead, so a single plan can read any number of schemas. Fields are comma-delimited; double quotes enclose
fields that contain commas, line feeds or escaped (doubled) quotes. The regexes use possessive quantifiers, which
keeps matching linear and avoids JVM stack overflows on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_and,
    bit_get,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from quayside.functions.parsing import (
    DECIMAL_PATTERN,
    TIMESTAMP_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    parse_timestamp_if_matches,
)
from quayside.functions.text import count_occurrences

_QUOTED_PATTERN = r'"[^"]*+"?'
_BARE_CR_PATTERN = r"\r(?!\n|\z)"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_BARE_CR_PATTERN}|{_QUOTED_PATTERN})++'
_LINE_PATTERN = rf"(?:[^\r\n]++|{_BARE_CR_PATTERN})++|\A"
_FIELD_AFTER_COMMA_PATTERN = rf',((?:[^",]++|{_QUOTED_PATTERN})*+)'

# Candidate types for inference, in priority order, with their patterns. A column gets the first type whose pattern
# and range fit all its values. It falls back to string if no type fits or the column has no values.
TYPE_INFERENCE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "timestamp": TIMESTAMP_PATTERN,
}
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8


def split_records(text: Column, multiline: bool = True) -> Column:
    """Split CSV text into non-empty records, without their line endings.

    With ``multiline`` off, every line feed ends a record and the first line is kept even if it is empty.
    """
    return regexp_extract_all(
        text, lit(_RECORD_PATTERN if multiline else _LINE_PATTERN), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, when(field != '""', unquoted)).when(field != "", field)


def parse_record(record: Column) -> Column:
    """Parse a record into field values. Most records have no quotes or empty fields and need only a plain split."""
    is_plain = ~record.contains('"') & ~concat(lit(","), record, lit(",")).contains(
        ",,"
    )
    return when(is_plain, split(record, ",")).otherwise(
        transform(split_fields(record), field_value)
    )


def count_delimiters(text: Column) -> Column:
    """Count the commas outside quotes."""
    return count_occurrences(
        when(text.contains('"'), regexp_replace(text, _QUOTED_PATTERN, "")).otherwise(
            text
        ),
        ",",
    )


def inferred_type(value: Column) -> Column:
    """Aggregate: infer a column's type name by ANDing each value's bitmask of compatible types."""
    bigint_value = value.try_cast("bigint")
    integer_mask = (
        when(bigint_value.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(bigint_value.isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    type_mask = bit_and(
        when(
            value.contains(":"),
            when(
                parse_timestamp_if_matches(value, TIMESTAMP_PATTERN).isNotNull(),
                _TIMESTAMP,
            ).otherwise(0),
        )
        .when(
            ~value.contains(".") & is_full_match(value, INTEGER_PATTERN), integer_mask
        )
        .when(is_full_match(value, DECIMAL_PATTERN), _DOUBLE)
        .when(value.isNotNull(), 0)
    )
    candidates = [
        when(bit_get(type_mask, lit(bit)) == 1, type_name)
        for bit, type_name in enumerate(TYPE_INFERENCE_PATTERNS)
    ]
    return coalesce(*candidates, lit("string"))
