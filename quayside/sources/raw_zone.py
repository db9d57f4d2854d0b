"""Read the raw zone, where each Parquet file has its own column types and order.

Spark's Parquet reader uses one schema per scan and cannot merge incompatible types such as float and string. One scan
per file or per schema would make the query plan grow with the zone. Instead, each file is a DataFrame row: tasks read
the footers, then the row groups, and return every value to Spark as a string. The plan size is therefore independent
of the file count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    sort_array,
    transform,
    when,
)

from quayside.errors import InputError
from quayside.frames import extend_schema, get_parallelism
from quayside.sources.arrow_text import as_text
from quayside.sources.listing import Glob, find_files, list_files
from quayside.sources.storage import Folder
from quayside.sources.table import by_hash
from quayside.sources.tasks import map_files
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Decoder = Callable[[pq.ParquetFile, int], Iterator[list[pa.Array]]]

ORIGIN_PROPERTY = b"quayside.origin"
SKIPPED_FILES_TABLE = "skipped_files"
ROWS_PER_TASK = 2_000_000
_FOOTER_COLUMNS = """
    fields array<struct<name: string, type: string>>, row_count bigint, null_count bigint,
    row_group_starts array<bigint>, origin string, error_text string
"""
_TYPE_NAMES = {
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "string_view": "string",
}


def is_discovered(glob: Glob) -> Column:
    """Return a predicate that is true if ``object_key`` is a ``.parquet`` file selected by the glob."""
    return glob.selects(col("object_key")) & col("object_key").endswith(".parquet")


def is_readable() -> Column:
    """Return a predicate that is true if an inspected file opened as Parquet and has no flagged error."""
    return col("error_text").isNull()


def column_names() -> Column:
    """Return an inspected file's distinct column names, lowercased and sorted."""
    return sort_array(
        array_distinct(transform("fields", lambda field: lower(field["name"])))
    )


def flag_missing_columns(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``error_text`` on inspected files that are missing any of ``columns``, so that reads skip them."""
    missing = array_except(lit([name.lower() for name in columns]), column_names())
    reason = when(
        F.size(missing) > 0,
        concat(lit("the file lacks the columns "), array_join(missing, ", ")),
    )
    return files_df.withColumn("error_text", coalesce("error_text", reason))


def write_skipped_files(skipped_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the skipped files table with this job's skipped files and their errors."""
    warehouse.table(SKIPPED_FILES_TABLE, by_hash("object_key", 1)).replace_all(
        skipped_df
    )


@dataclass(frozen=True)
class RawFiles:
    """The inspected input files for a read, with summary statistics."""

    files: DataFrame
    readable: int
    skipped: int
    rows: int
    layouts_agree: bool
    columns: frozenset[str]

    @classmethod
    def of(cls, files_df: DataFrame) -> RawFiles:
        """Summarize a materialized result of :meth:`RawZone.inspect`."""
        num_readable, num_skipped, num_rows, min_cols, max_cols = files_df.agg(
            count_if(is_readable()),
            count("error_text"),
            F.sum("row_count"),
            F.min(column_names()),
            F.max(column_names()),
        ).first()
        if num_skipped:
            log.warning("skipping %d raw files", num_skipped)
        return cls(
            files_df,
            num_readable,
            num_skipped,
            num_rows or 0,
            min_cols == max_cols,
            frozenset(min_cols or ()),
        )

    def skipped_files(self) -> DataFrame:
        """Return the unreadable or rejected files with their errors."""
        return self.files.filter(~is_readable()).select(
            "object_key", "size_bytes", "modified_at", "error_text"
        )

    def report_skipped(self, warehouse: Warehouse) -> RawFiles:
        """Overwrite ``SKIPPED_FILES_TABLE`` with the skipped files."""
        write_skipped_files(self.skipped_files(), warehouse)
        return self

    def require_any(self) -> RawFiles:
        """Raise unless at least one file is readable."""
        if not self.readable:
            raise InputError(
                f"no readable Parquet file was found ({self.skipped} unreadable)"
            )
        return self

    def require_layout(self, columns: Sequence[str]) -> RawFiles:
        """Raise unless all readable files have the same set of column names, including ``columns``."""
        if not self.layouts_agree:
            raise InputError(
                "the raw files do not all have the same columns; the schema drift report shows how"
            )
        if self.readable and (
            missing := sorted({name.lower() for name in columns} - self.columns)
        ):
            raise InputError(f"the raw files lack the columns {missing}")
        return self


class RawZone:
    """A directory of raw objects with keys such as ``<dataset>/upload_id=<id>/chunk_<n>.parquet``.

    Copying a zone resets file modification times, which determine the latest version of a trip. For a copy, pass the
    original times as ``recorded_times`` (``object_key``, ``modified_at``).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        recorded_times: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self._recorded_times = recorded_times

    def objects(self) -> DataFrame:
        """List all objects with their ``object_key``, ``size_bytes`` and ``modified_at``."""
        return self._with_recorded_times(
            list_files(self.spark, self.folder, fan_out_depth=2)
        )

    def discover(self, glob: Glob) -> DataFrame:
        """List the ``.parquet`` objects that match the glob or are directly inside a matching directory."""
        return self._with_recorded_times(
            find_files(self.spark, self.folder, glob).filter(is_discovered(glob))
        )

    def _with_recorded_times(self, files_df: DataFrame) -> DataFrame:
        if self._recorded_times is None:
            return files_df
        recorded_times_df = self._recorded_times.select(
            "object_key", col("modified_at").alias("recorded_at")
        )
        return files_df.join(recorded_times_df, "object_key", "left").select(
            "object_key",
            "size_bytes",
            coalesce("recorded_at", "modified_at").alias("modified_at"),
        )

    def inspect(self, files_df: DataFrame) -> DataFrame:
        """Add each file's footer metadata, or ``error_text`` if the file cannot be opened as Parquet."""
        folder = self.folder
        return map_files(
            files_df.repartition(get_parallelism(self.spark), "object_key"),
            lambda file: [file | read_footer(folder, file["object_key"])],
            extend_schema(files_df.schema, _FOOTER_COLUMNS),
        )

    def read_text(
        self,
        raw_files: RawFiles,
        columns: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Read ``columns`` as strings, preceded by ``data_source``, the file's ``passthrough_cols`` and ``row_no``.

        Columns are matched by name, ignoring case and order, and are null if missing from a file. For duplicate column
        names, the first is used. Files flagged as unreadable are skipped, but a corrupt page fails the read.
        """
        requested_cols = [name.lower() for name in columns]

        def decode(
            parquet_file: pq.ParquetFile, group_index: int
        ) -> Iterator[list[pa.Array]]:
            file_cols = [name.lower() for name in parquet_file.schema_arrow.names]
            for batch in parquet_file.iter_batches(
                row_groups=[group_index], use_threads=False
            ):
                nulls = pa.nulls(batch.num_rows, pa.string())
                yield [
                    (
                        as_text(batch[file_cols.index(name)])
                        if name in file_cols
                        else nulls
                    )
                    for name in requested_cols
                ]

        return self.read_row_groups(
            raw_files,
            decode,
            [f"`{name}` string" for name in columns],
            passthrough_cols,
        )

    def read_row_groups(
        self,
        raw_files: RawFiles,
        decode: Decoder,
        columns: Sequence[str],
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        """Apply ``decode``, which yields ``columns`` (given as DDL), to each row group. Large files span many tasks."""
        folder = self.folder
        metadata_cols = ["data_source", *passthrough_cols]
        row_groups_df = raw_files.files.filter(is_readable()).select(
            col("object_key").alias("data_source"),
            *passthrough_cols,
            posexplode("row_group_starts").alias("group", "start"),
        )
        schema = extend_schema(
            row_groups_df.select(metadata_cols).schema,
            ", ".join(["row_no bigint", *columns]),
        )

        def read_row_group(row_group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            key, group_index, offset = (
                row_group[name][0].as_py() for name in ("data_source", "group", "start")
            )
            try:
                with folder.open(key) as source:
                    for arrays in decode(_open_parquet(source), group_index):
                        num_rows = len(arrays[0])
                        constants = [
                            pa.repeat(row_group[name][0], num_rows)
                            for name in metadata_cols
                        ]
                        yield pa.record_batch(
                            [*constants, np.arange(num_rows) + offset + 1, *arrays],
                            schema.names,
                        )
                        offset += num_rows
            except (pa.ArrowException, OSError) as error:
                raise OSError(
                    f"cannot read row group {group_index} of {key}: {error}"
                ) from error

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(batch.num_rows):
                    yield from read_row_group(batch.slice(index, 1))

        num_partitions = max(
            get_parallelism(self.spark), raw_files.rows // ROWS_PER_TASK
        )
        return row_groups_df.repartition(
            num_partitions, "data_source", "group"
        ).mapInArrow(read_partition, schema)


def _open_parquet(source: pa.NativeFile) -> pq.ParquetFile:
    """Open a Parquet file, verifying page checksums where present."""
    return pq.ParquetFile(
        source, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )


def read_footer(folder: Folder, key: str) -> dict:
    """Read a file's metadata from its Parquet footer.

    The bytes are fetched before they are parsed, so a storage outage fails the task and triggers a Spark retry
    instead of being mistaken for a corrupt file that can be skipped.
    """
    try:
        footer_bytes = _read_footer_bytes(folder, key)
    except FileNotFoundError:
        return {"error_text": "the file has gone since it was listed"}
    try:
        parquet_file = _open_parquet(pa.BufferReader(footer_bytes))
        row_groups = [
            parquet_file.metadata.row_group(index)
            for index in range(parquet_file.num_row_groups)
        ]
        return {
            "fields": [
                {"name": field.name, "type": type_name(field.type)}
                for field in parquet_file.schema_arrow
            ],
            "row_count": parquet_file.metadata.num_rows,
            "null_count": _null_count(row_groups),
            "row_group_starts": list(
                accumulate((group.num_rows for group in row_groups), initial=0)
            )[:-1],
            "origin": (parquet_file.metadata.metadata or {}).get(ORIGIN_PROPERTY),
        }
    except (pa.ArrowException, OSError, UnicodeDecodeError) as error:
        return {"error_text": str(error)}


def _read_footer_bytes(folder: Folder, key: str) -> bytes:
    """Read the raw footer, using the length stored in the file's last eight bytes."""
    with folder.open(key) as source:
        size = source.size()
        tail = source.read_at(min(size, 8), max(size - 8, 0))
        if not tail.endswith(b"PAR1"):
            return tail
        footer_length = min(size, int.from_bytes(tail[:4], "little") + 8)
        return source.read_at(footer_length, size - footer_length)


def type_name(data_type: pa.DataType) -> str:
    """Return the name used in reports for an Arrow data type."""
    if pa.types.is_dictionary(data_type):
        return type_name(data_type.value_type)
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else _TYPE_NAMES.get(str(data_type), "other")
    )


def _null_count(row_groups: list[pq.RowGroupMetaData]) -> int | None:
    statistics = [
        group.column(index).statistics
        for group in row_groups
        for index in range(group.num_columns)
    ]
    if all(entry is not None and entry.has_null_count for entry in statistics):
        return sum(entry.null_count for entry in statistics)
    return None
