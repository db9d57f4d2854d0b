"""Read Parquet files that have a valid footer but may contain corrupt pages."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quayside.sources.arrow_text import as_text
from quayside.sources.raw_zone import RawFiles, RawZone

_COLUMNS = (
    "column_names array<string>",
    "texts array<string>",
    "lost_columns array<string>",
)
_ROWS_PER_BATCH = 10_000


def read_recoverable_rows(
    zone: RawZone, raw_files: RawFiles, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Read every row from files of any schema, recovering the values that can be decoded.

    Returns ``data_source``, the ``passthrough_columns``, ``row_no``, ``column_names`` and their values in ``texts``.
    A corrupt page affects only the rest of its column within its row group. Those values are null, and the affected
    columns are listed in the row's ``lost_columns``.
    """

    def decode_row_group(
        parquet_file: pq.ParquetFile, row_group: int
    ) -> Iterator[list[pa.Array]]:
        num_rows = parquet_file.metadata.row_group(row_group).num_rows
        names = pa.array(parquet_file.schema_arrow.names, pa.string())
        columns = [
            _read_decodable_values(parquet_file, row_group, column_index)
            for column_index in range(len(names))
        ]
        lengths = np.array([len(column) for column in columns], np.int64)
        values = pa.chunked_array(columns, pa.string())
        for start in range(0, num_rows, _ROWS_PER_BATCH):
            row_indices, column_indices = np.mgrid[
                start : min(start + _ROWS_PER_BATCH, num_rows), : len(names)
            ]
            is_unreadable = row_indices >= lengths
            row_widths = np.full(len(row_indices), len(names))
            value_indices = pa.array(
                (np.cumsum(lengths) - lengths + row_indices).ravel(),
                mask=is_unreadable.ravel(),
            )
            yield [
                _build_list_array(names.take(column_indices.ravel()), row_widths),
                _build_list_array(
                    values.take(value_indices).combine_chunks(), row_widths
                ),
                _build_list_array(
                    names.take(column_indices[is_unreadable]), is_unreadable.sum(axis=1)
                ),
            ]

    return zone.read_row_groups(
        raw_files, decode_row_group, _COLUMNS, passthrough_columns
    )


def _build_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _read_decodable_values(
    parquet_file: pq.ParquetFile, row_group: int, column_index: int
) -> pa.Array:
    """Read one column of a row group as strings, stopping at the first value that cannot be decoded.

    Reads are all-or-nothing, so the longest readable prefix is found by binary search.
    """
    names = parquet_file.schema_arrow.names
    num_rows = parquet_file.metadata.row_group(row_group).num_rows

    def try_read_prefix(count: int) -> pa.Array | None:
        try:
            for batch in (
                parquet_file.iter_batches(
                    count, [row_group], [names[column_index]], use_threads=False
                )
                if count
                else ()
            ):
                batch.validate(full=True)
                return as_text(batch[names[:column_index].count(names[column_index])])
        except (pa.ArrowException, OSError) as error:
            # An errno indicates an OS-level failure rather than corruption. Re-raise, as a task retry may succeed.
            if getattr(error, "errno", None):
                raise
            return None
        return pa.array([], pa.string())

    values = try_read_prefix(num_rows)
    return (
        try_read_prefix(
            bisect_left(
                range(1, num_rows),
                True,
                key=lambda count: try_read_prefix(count) is None,
            )
        )
        if values is None
        else values
    )
