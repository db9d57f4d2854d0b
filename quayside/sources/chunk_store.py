"""The chunk store: CSV files named ``<upload_id>/<filename>``, each with a header row."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    split,
    when,
)

from quayside.frames import extend_schema, get_parallelism
from quayside.functions.naming import decode_path_segment, encode_path_segment
from quayside.operators.csv_files import FILE_KEY
from quayside.sources.listing import list_files
from quayside.sources.storage import Folder
from quayside.sources.tasks import map_files, split_batches_by_file

BLOCK_BYTES = 256 * 1024
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class ChunkStore:
    """A directory of chunk files that Spark tasks read and write directly.

    For a copied store, pass the original file timestamps as ``recorded_times`` (``upload_id``, ``filename``,
    ``saved_at``).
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

    def write(self, manifest: DataFrame, lines: DataFrame) -> None:
        """Write each chunk in the manifest: its header, followed by the ``lines`` of its block in file order.

        One shuffle co-locates a chunk's header and lines, which are then streamed to the file, so chunk size is not
        limited by memory. Writes are idempotent: rewriting the same chunks replaces them with identical files.
        """
        folder = self.folder

        def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for header, body in split_batches_by_file(batches, "object_key"):
                with folder.create(header["object_key"][0].as_py()) as sink:
                    for batch in chain([header], body):
                        batch_lines = pa.ListArray.from_arrays(
                            [0, batch.num_rows], batch["line_text"].cast(pa.string())
                        )
                        sink.write(pc.binary_join(batch_lines, "\n")[0].as_buffer())
                        sink.write(b"\n")
                yield header.select(["object_key"])

        headers = manifest.select(
            "upload_id",
            "block",
            file_key().alias("object_key"),
            array_join("headers", ",").alias("line_text"),
        )
        (
            headers.unionByName(
                lines.select("upload_id", "block", "line_no", "line_text"),
                allowMissingColumns=True,
            )
            .repartition(get_parallelism(self.spark), "upload_id", "block")
            .sortWithinPartitions("upload_id", "block", asc_nulls_first("line_no"))
            .select("object_key", "line_text")
            .mapInArrow(write_chunks, "object_key string")
            .write.format("noop")
            .mode("append")
            .save()
        )

    def files(self) -> DataFrame:
        """List each chunk's ``upload_id``, ``filename``, ``saved_at`` and ``size_bytes`` without opening any files."""
        segments = split("object_key", "/")
        listing = list_files(self.spark, self.folder).filter(array_size(segments) == 2)
        key_columns = [
            decode_path_segment(segments[index]).alias(name)
            for index, name in enumerate(FILE_KEY)
        ]
        metadata = self._with_recorded_time(
            listing.select(*key_columns, "size_bytes", "modified_at")
        )
        return metadata.select(
            *FILE_KEY,
            coalesce("_recorded_at", "modified_at").alias("saved_at"),
            "size_bytes",
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add ``saved_at`` and ``csv_text`` for each requested file; both are null if the file is missing.

        Files are opened by key, so the cost does not depend on the size of the store. Invalid UTF-8 sequences are
        decoded as replacement characters and counted in ``undecodable``.
        """
        return self._fetch(requests, "_file_key", lambda source: [source.read()]).drop(
            "block_no"
        )

    def fetch_in_blocks(
        self, requests: DataFrame, together_by: str, multiline: bool
    ) -> DataFrame:
        """Like :meth:`fetch`, but return one row per block of complete records, numbered by ``block_no``.

        Spark copies each row several times, so a 50 MiB chunk in a single row would use too much memory. Rows with
        the same value in the ``together_by`` column are processed by the same task.
        """
        return self._fetch(
            requests, together_by, partial(_iter_blocks, multiline=multiline)
        )

    def _fetch(
        self,
        requests: DataFrame,
        together_by: str,
        read_blocks: Callable[[BinaryIO], Iterable[bytes]],
    ) -> DataFrame:
        folder = self.folder
        requests = requests.drop("saved_at")

        def read_file(row: dict) -> Iterator[dict]:
            key = row["_file_key"]
            if not (entry := folder.info(key)).is_file:
                yield row | {"block_no": 0}
                return
            with io.BufferedReader(folder.open(key)) as source:
                for block_no, block in enumerate(
                    read_blocks(source) if entry.size else [b""]
                ):
                    text = block.decode(errors="replace")
                    invalid_count = text.count(_REPLACEMENT_CHAR) - block.count(
                        _REPLACEMENT_CHAR.encode()
                    )
                    block_fields = {
                        "saved_at": entry.mtime_ns // 1000,
                        "csv_text": text,
                        "undecodable": invalid_count,
                    }
                    yield row | block_fields | {"block_no": block_no}

        keyed = self._with_recorded_time(requests).withColumn("_file_key", file_key())
        repartitioned = keyed.repartition(get_parallelism(self.spark), together_by)
        schema = extend_schema(
            repartitioned.schema,
            "saved_at timestamp_ntz, block_no int, csv_text string, undecodable bigint",
        )
        saved_at = when(
            isnotnull("saved_at"), coalesce("_recorded_at", "saved_at")
        ).alias("saved_at")
        return map_files(repartitioned, read_file, schema, rows_per_batch=1).select(
            *requests.columns, saved_at, "block_no", "csv_text", "undecodable"
        )

    def _with_recorded_time(self, files: DataFrame) -> DataFrame:
        if self._recorded_times is None:
            return files.withColumn("_recorded_at", lit(None).cast("timestamp_ntz"))
        recorded_times = self._recorded_times.select(
            *FILE_KEY, col("saved_at").alias("_recorded_at")
        )
        return files.join(recorded_times, list(FILE_KEY), "left")


def file_key() -> Column:
    """Build a chunk file's object key from the row's ``FILE_KEY`` columns."""
    return concat_ws("/", *[encode_path_segment(col(name)) for name in FILE_KEY])


def _iter_blocks(source: BinaryIO, multiline: bool) -> Iterator[bytes]:
    """Yield blocks of about ``BLOCK_BYTES``, split at newlines. With ``multiline``, split only outside quotes."""
    while block := bytearray(source.read(BLOCK_BYTES) + source.readline()):
        quote_count = block.count(b'"')
        while multiline and quote_count % 2 and (line := source.readline()):
            block += line
            quote_count += line.count(b'"')
        yield block
