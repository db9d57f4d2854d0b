"""Reassemble CSV records from uploads stored as lines, where a quoted field may span any number of lines.

Only lines with an odd number of quotes open or close a multiline record, and they alternate between the two. A running
count of those lines therefore finds record boundaries without reading a whole upload sequentially in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
)

from quayside.functions.numbers import floor_div
from quayside.functions.text import count_occurrences
from quayside.operators import ordered
from quayside.operators.chunking import DEFAULT_CHUNK_ROWS, add_running_line_aggregates


def mark_record_boundaries(
    lines: DataFrame, **extra_aggs: ordered.OrderedAggregate
) -> DataFrame:
    """Add ``odd_quotes`` (0 or 1), ``starts_record``, and ``ends_record``, which is false while a quote is open."""
    odd_quotes = coalesce(count_occurrences(col("line_text"), '"') % 2, lit(0))
    lines_with_counts = add_running_line_aggregates(
        lines.withColumn("odd_quotes", odd_quotes),
        odd_before=ordered.total(col("odd_quotes")),
        **extra_aggs,
    )
    return lines_with_counts.withColumns(
        {
            "starts_record": expr("odd_before % 2 = 0"),
            "ends_record": expr("(odd_before + odd_quotes) % 2 = 0"),
        }
    )


def is_single_line_record() -> Column:
    """Return whether a line marked by :func:`mark_record_boundaries` is a complete record."""
    return col("starts_record") & col("ends_record")


def assemble_records(
    marked_lines: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record with ``first_line_no``, ``passthrough_cols``, ``line_count`` and ``record_text``.

    Passthrough values come from the record's first line. Only multiline records are shuffled again.
    """
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    multiline_records = (
        marked_lines.filter(~is_single_line_record())
        .groupBy("upload_id", shiftright("odd_before", 1).alias("quote_pair"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            *[min_by(name, "line_no").alias(name) for name in passthrough_cols],
            count("*").alias("line_count"),
            array_join(sorted_lines["line_text"], "\n").alias("record_text"),
        )
        .drop("quote_pair")
    )
    return multiline_records.union(
        marked_lines.filter(is_single_line_record()).select(
            "upload_id", "line_no", *passthrough_cols, lit(1), "line_text"
        )
    )


def chunk_by_records(
    lines: DataFrame, records_per_chunk: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Assign a ``chunk_id`` to each record after the header, so that no chunk ends inside a quoted field."""
    numbered_lines = add_running_line_aggregates(
        mark_record_boundaries(lines),
        record_no=ordered.total(col("starts_record").cast("int")),
    )
    records = assemble_records(numbered_lines, ["record_no"]).filter("record_no > 0")
    chunk_id = floor_div(col("record_no") - 1, max(records_per_chunk, 1)) + 1
    return records.select(
        "upload_id",
        "record_no",
        chunk_id.alias("chunk_id"),
        "first_line_no",
        "line_count",
        "record_text",
    )
