"""Helpers for file I/O inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_files(
    files: DataFrame,
    process_file: Callable[[dict], Iterable[dict]],
    schema: StructType,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Call ``process_file`` on each row, which describes a file or directory, and emit the rows it returns.

    Output is streamed, so a task buffers at most one batch from one file.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for rows in batched(process_file(file), rows_per_batch):
                    yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return files.mapInArrow(process_partition, schema)


def split_batches_by_file(
    batches: Iterable[pa.RecordBatch], marker_column: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Split a task's rows by file. A row with a non-null ``marker_column`` starts a file; the following rows are its body.

    Yields each file's marker row and an iterator over its body batches, which are streamed rather than buffered.
    """

    def iter_indexed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        file_index = 0
        for batch in batches:
            start = 0
            for marker_index in pc.indices_nonzero(
                batch[marker_column].is_valid()
            ).to_pylist():
                yield file_index, batch[start:marker_index]
                file_index = file_index + 1
                start = marker_index + 1
                yield file_index, batch[marker_index:start]
            yield file_index, batch[start:]

    non_empty_slices = (item for item in iter_indexed_slices() if item[1].num_rows)
    for _, items in groupby(non_empty_slices, key=lambda item: item[0]):
        slices = (rows for _, rows in items)
        yield next(slices), slices
