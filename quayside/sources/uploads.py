"""Read CSV files into DataFrames of upload requests and numbered lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)

from quayside.errors import InputError
from quayside.functions.naming import deterministic_uuid
from quayside.functions.text import line_size_bytes
from quayside.scratch import Scratch
from quayside.sources.listing import Glob, find_files
from quayside.sources.storage import Folder

REQUEST_SCHEMA = """
    upload_id string, file_name string, dataset_name string, chunk_type string, chunk_size int, chunk_rows int,
    declared_bytes bigint, received_at timestamp_ntz
"""
LINE_SCHEMA = "upload_id string, line_no bigint, line_text string"

_ROWS_PER_TASK_BITS = 33
_LINE_NUMBERS_PER_BYTE = 1024


@dataclass(frozen=True)
class ChunkSettings:
    """Settings for chunking an upload by ``size`` (MiB) or by ``rows``. ``None`` selects the default."""

    chunk_type: str | None = None
    chunk_size: int | None = None
    chunk_rows: int | None = None


def read_uploads(
    scratch: Scratch,
    paths: Sequence[str],
    dataset_name: str,
    settings: ChunkSettings = ChunkSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return upload requests (one per file, with its ``path``) and lines for the given files, directories or globs.

    Upload IDs are derived from the dataset, settings, path, size and modification time, so they are stable on rerun.
    The listing and lines are materialised in ``scratch`` because line numbers depend on how Spark splits the files.
    """
    spark = scratch.spark
    files = scratch.keep(
        reduce(
            DataFrame.union, [_find_upload_files(spark, path) for path in paths]
        ).distinct()
    )
    if files.isEmpty():
        raise InputError(f"no file was found at {', '.join(paths)}")
    requests = files.select(
        deterministic_uuid(
            *map(lit, [dataset_name, *astuple(settings)]), *map(col, files.columns)
        ).alias("upload_id"),
        substring_index("path", "/", -1).alias("file_name"),
        lit(dataset_name).alias("dataset_name"),
        lit(settings.chunk_type).cast("string").alias("chunk_type"),
        lit(settings.chunk_size).cast("int").alias("chunk_size"),
        lit(settings.chunk_rows).cast("int").alias("chunk_rows"),
        col("size_bytes").alias("declared_bytes"),
        col("modified_at").alias("received_at"),
        "path",
    )
    lines = scratch.keep(
        _read_lines(spark, paths)
        .join(requests, "path")
        .select("upload_id", "line_no", "line_text")
    )
    _validate_read_sizes(requests, lines)
    return requests, lines


def _find_upload_files(spark: SparkSession, path: str) -> DataFrame:
    location, glob = Glob.split_path(path)
    folder = Folder.at(spark, location)
    full_path = concat(lit(f"{folder.uri}/"), "object_key")
    return find_files(spark, folder, glob).select(
        full_path.alias("path"), "size_bytes", "modified_at"
    )


def _validate_read_sizes(requests: DataFrame, lines: DataFrame) -> None:
    """Check bytes read against each CSV file's size, allowing for a byte-order mark and a missing trailing newline."""
    read_sizes = lines.groupBy("upload_id").agg(
        F.sum(line_size_bytes(col("line_text"))).alias("bytes_read")
    )
    size_matches = expr(
        "coalesce(bytes_read - declared_bytes BETWEEN -3 AND 1, declared_bytes = 0)"
    )
    csv_files = requests.filter(col("file_name").endswith(".csv"))
    if (
        mismatch := csv_files.join(read_sizes, "upload_id", "left")
        .filter(~size_matches)
        .first()
    ):
        raise InputError(
            f"read {mismatch.bytes_read or 0} bytes of {mismatch.path}, which has {mismatch.declared_bytes}: "
            "it is still being written, was named twice, or has a name that Spark hides, starting with _ or ."
        )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with a ``line_no`` that increases within each file, even when its splits are read in parallel.

    To avoid a shuffle, ``line_no`` is the split's byte offset, scaled to prevent overlap, plus the index in the task.
    """
    index_in_task = monotonically_increasing_id() % 2**_ROWS_PER_TASK_BITS
    line_no = col("_metadata.file_block_start") * _LINE_NUMBERS_PER_BYTE + index_in_task
    lines = spark.read.text(list(paths), lineSep="\n")
    return lines.select(_decode_uri(col("_metadata.file_path")), line_no, "value").toDF(
        "path", "line_no", "line_text"
    )


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))
