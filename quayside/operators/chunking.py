"""Split uploads into chunks at line boundaries.

``lines`` has ``upload_id``, ``line_no`` (ascending in the file, gaps allowed) and ``line_text``. An upload's first
line is its header and the rest are data rows. Regardless of upload size, no task processes more than a segment of it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    min_by,
    split,
    when,
)

from quayside.functions.naming import chunk_filename
from quayside.functions.numbers import floor_div
from quayside.functions.text import MIB, line_size_bytes, strip
from quayside.operators import ordered
from quayside.operators.keys import join_on
from quayside.scratch import keep

DEFAULT_CHUNK_ROWS = 10_000
DEFAULT_CHUNK_MIB = 50

LINE_ORDER = ordered.integer_order_columns("line_no")
_LINE_SEGMENT_KEYS = ["upload_id", *LINE_ORDER[:-1]]


class ChunkPlan(NamedTuple):
    """Planned chunks that have not been written yet.

    manifest: one row per chunk, with its filename, header, size (including the header) and row count (excluding it).
    rows: the data rows, each with the ``block`` that joins it to the manifest.
    """

    manifest: DataFrame
    rows: DataFrame


def add_running_line_aggregates(
    lines: DataFrame, **before: ordered.OrderedAggregate
) -> DataFrame:
    """Add running aggregates over the preceding lines of each upload. Successive calls share one shuffle."""
    segmented = (
        lines
        if LINE_ORDER[0] in lines.columns
        else ordered.add_integer_segments(lines, "line_no")
    )
    return ordered.add_ordered_aggregates(
        segmented, ["upload_id"], LINE_ORDER, before=before, keep_context=True
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each upload's first line as ``header``, with leading and trailing whitespace removed."""
    return lines.groupBy("upload_id").agg(
        strip(min_by("line_text", "line_no")).alias("header")
    )


def number_data_rows(lines: DataFrame) -> DataFrame:
    """Drop the header and add a 1-based ``row_no`` within each upload."""
    return add_running_line_aggregates(lines, row_no=ordered.count()).filter(
        "row_no > 0"
    )


def chunk_by_rows(
    lines: DataFrame, rows_per_chunk: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Assign each data row a ``chunk_id`` and a ``row_no`` within that chunk, both 1-based."""
    rows = number_data_rows(lines)
    index = col("row_no") - 1
    limit = max(rows_per_chunk, 1)
    chunk_id = floor_div(index, limit) + 1
    row_no = index % limit + 1
    return rows.select(
        "upload_id",
        "line_no",
        chunk_id.alias("chunk_id"),
        row_no.alias("row_no"),
        "line_text",
    )


def chunk_by_size(
    lines: DataFrame, target_bytes: int = DEFAULT_CHUNK_MIB * MIB
) -> DataFrame:
    """Return one row per chunk of about ``target_bytes``, with its line range, ``row_count`` and ``row_bytes``.

    Rows are bucketed into blocks of the target size by the byte offset of their trailing line feed, so no row is
    split and a chunk exceeds the target by less than one row.
    """
    rows = _add_row_offsets(lines).withColumn(
        "block", floor_div(col("last_byte"), max(target_bytes, 1))
    )
    return _assign_chunk_ids(rows).select(
        "upload_id",
        "chunk_id",
        "first_line_no",
        "last_line_no",
        "row_count",
        "row_bytes",
    )


def plan_chunks(lines: DataFrame, uploads: DataFrame) -> ChunkPlan:
    """Plan the chunks for each upload using the chunk settings in its request."""
    rows = _assign_blocks(lines, uploads)
    metadata = uploads.select("upload_id", "dataset_name", "received_at").join(
        extract_headers(lines), "upload_id"
    )
    manifest = join_on(_assign_chunk_ids(rows), metadata, ["upload_id"]).select(
        "upload_id",
        "chunk_id",
        "dataset_name",
        chunk_filename(col("dataset_name"), col("chunk_id"), col("received_at")).alias(
            "filename"
        ),
        split("header", ",").alias("headers"),
        ((line_size_bytes(col("header")) + col("row_bytes")) / MIB).alias(
            "chunk_size_mb"
        ),
        "row_count",
        "received_at",
        "block",
    )
    return ChunkPlan(keep(manifest), rows)


def count_chunks(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the ``total_chunks`` that :func:`plan_chunks` would produce for each non-empty upload.

    The count comes from dividing the upload's rows or bytes by the limit, so no sort is needed. Only uploads with
    a row larger than the chunk size, which may skip blocks, require full block assignment.
    """
    size = line_size_bytes(col("line_text"))
    totals = lines.groupBy("upload_id").agg(
        (count("*") - 1).alias("rows"),
        (F.sum(size) - min_by(size, "line_no")).alias("bytes"),
        F.max(size).alias("longest"),
    )
    upload_stats = keep(uploads.join(totals, "upload_id"))
    may_skip_blocks = ~is_chunked_by_rows() & (col("longest") > _block_length())
    num_chunks = (
        floor_div(
            when(is_chunked_by_rows(), col("rows")).otherwise(col("bytes")) - 1,
            _block_length(),
        )
        + 1
    )
    counts = upload_stats.filter(~may_skip_blocks).select(
        "upload_id", num_chunks.alias("total_chunks")
    )
    if upload_stats.filter(may_skip_blocks).isEmpty():
        return counts
    block_assignments = _assign_blocks(lines, upload_stats.filter(may_skip_blocks))
    return counts.union(
        block_assignments.groupBy("upload_id").agg(count_distinct("block"))
    )


def is_chunked_by_rows() -> Column:
    """Return whether a request uses row-based chunking. The default is size-based."""
    return col("chunk_type").eqNullSafe("rows")


def requested_chunk_limit() -> Column:
    """Return the requested chunk limit in rows or MiB."""
    rows = coalesce("chunk_rows", lit(DEFAULT_CHUNK_ROWS))
    size = coalesce("chunk_size", lit(DEFAULT_CHUNK_MIB))
    return when(is_chunked_by_rows(), rows).otherwise(size).cast("bigint")


def _block_length() -> Column:
    """Return the chunk limit in rows or bytes. Requested limits below 1 are treated as 1."""
    return greatest(requested_chunk_limit(), lit(1)) * when(
        is_chunked_by_rows(), 1
    ).otherwise(MIB)


def _assign_blocks(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Assign each data row of the ``uploads`` to a ``block`` based on its upload's chunk settings.

    The settings are joined per segment rather than per upload. This distributes a large upload across many tasks
    and reuses the shuffle that orders the lines.
    """
    segments = (
        ordered.add_integer_segments(lines, "line_no")
        .select(_LINE_SEGMENT_KEYS)
        .distinct()
    )
    settings = uploads.select(
        "upload_id",
        is_chunked_by_rows().alias("by_rows"),
        _block_length().alias("block_length"),
    )
    offset = when(col("by_rows"), col("row_index")).otherwise(col("last_byte"))
    rows = _add_row_offsets(lines).join(
        segments.join(settings, "upload_id"), _LINE_SEGMENT_KEYS
    )
    block = floor_div(offset, col("block_length"))
    return rows.select(
        "upload_id", block.alias("block"), "line_no", "line_text", "line_bytes"
    )


def _add_row_offsets(lines: DataFrame) -> DataFrame:
    """Return the data rows with ``row_index`` and ``last_byte``, both 0-based and excluding the header."""
    size = col("line_bytes")
    running_totals = add_running_line_aggregates(
        lines.withColumn("line_bytes", line_size_bytes(col("line_text"))),
        lines_before=ordered.count(),
        bytes_before=ordered.total(size),
        header_bytes=ordered.first(size),
    )
    return running_totals.filter("lines_before > 0").withColumns(
        {
            "row_index": col("lines_before") - 1,
            "last_byte": col("bytes_before") - col("header_bytes") + size - 1,
        }
    )


def _assign_chunk_ids(rows: DataFrame) -> DataFrame:
    """Return one chunk per non-empty block. Chunk IDs are consecutive even if an oversized row skips blocks."""
    blocks = rows.groupBy("upload_id", "block").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        count("*").alias("row_count"),
        F.sum("line_bytes").alias("row_bytes"),
    )
    numbered = ordered.add_ordered_aggregates(
        ordered.add_integer_segments(keep(blocks), "block"),
        ["upload_id"],
        ordered.integer_order_columns("block"),
        before={"chunk_id": ordered.count()},
    )
    return numbered.withColumn("chunk_id", col("chunk_id") + 1)
