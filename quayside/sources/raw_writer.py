"""Write each CSV chunk to the raw zone as one Parquet file with its own inferred schema."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, posexplode_outer, struct, when

from quayside.frames import extend_schema
from quayside.functions import csv
from quayside.sources.arrow_text import as_text
from quayside.sources.raw_zone import ORIGIN_PROPERTY, RawZone, read_footer
from quayside.sources.storage import Folder, is_name_too_long
from quayside.sources.tasks import split_batches_by_file

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}


def write_chunks(
    chunks_df: DataFrame, zone: RawZone, *, multiline: bool, exact_text: bool
) -> DataFrame:
    """Write each chunk's blocks to its ``object_key`` and return the chunks with ``outcome`` and ``row_count``.

    ``origin`` is a JSON object stored in the Parquet footer. Its ``version`` list resolves conflicts between chunks
    with the same key, which must be in the same task. The outcome is ``landed``, ``superseded`` (the existing object
    has a higher version), ``empty`` (no records), ``absent`` (null text) or ``name_too_long`` (rejected by storage).
    ``undecodable`` counts the chunk's invalid UTF-8 byte sequences.

    Spark splits the records and Arrow infers and casts column types, without shuffling the content.
    Writes are lazy: files are written when the returned DataFrame is materialized.
    """
    folder = zone.folder
    metadata_cols = chunks_df.drop("block_no", "csv_text", "undecodable").columns
    chunk_metadata = struct(*metadata_cols, isnull("csv_text").alias("_is_absent"))
    exploded = posexplode_outer(csv.split_records(col("csv_text"), multiline)).alias(
        "index", "record"
    )
    records_df = chunks_df.withColumn("chunk", chunk_metadata).select(
        "chunk", "block_no", "undecodable", exploded
    )
    is_header = expr("block_no = 0 AND coalesce(index, 0) = 0")
    parsed_df = records_df.filter(is_header | (col("record") != "")).select(
        when(is_header, col("chunk")).alias("chunk"),
        csv.parse_record(col("record")).alias("fields"),
        when(col("index") == 0, col("undecodable")).alias("undecodable"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for header, body in split_batches_by_file(batches, "chunk"):
            chunk, rows = header["chunk"][0].as_py(), pa.Table.from_batches(
                body, header.schema
            )
            if not rows.num_rows:
                outcome = "absent" if chunk["_is_absent"] else "empty"
            elif (
                _read_stored_version(folder, chunk["object_key"])
                > json.loads(chunk["origin"])["version"]
            ):
                outcome = "superseded"
            else:
                table = _build_typed_table(
                    header["fields"][0].as_py(), rows, exact_text
                )
                table_with_origin = table.replace_schema_metadata(
                    {ORIGIN_PROPERTY: chunk["origin"]}
                )
                outcome = _write_object(folder, chunk["object_key"], table_with_origin)
            undecodable_count = sum(
                pc.sum(part["undecodable"], min_count=0).as_py()
                for part in (header, rows)
            )
            yield pa.record_batch(
                [header["chunk"], [outcome], [rows.num_rows], [undecodable_count]],
                schema.names,
            )

    schema = extend_schema(
        parsed_df.select("chunk").schema,
        "outcome string, row_count bigint, undecodable bigint",
    )
    return (
        parsed_df.mapInArrow(write_partition, schema)
        .select("chunk.*", *schema.names[1:])
        .drop("_is_absent")
    )


def _write_object(folder: Folder, key: str, table: pa.Table) -> str:
    try:
        with folder.create(key) as sink:
            pq.write_table(table, sink, compression="snappy")
    except OSError as error:
        if not is_name_too_long(error):
            raise
        return "name_too_long"
    return "landed"


def _read_stored_version(folder: Folder, key: str) -> list:
    origin = (
        read_footer(folder, key).get("origin") if folder.info(key).is_file else None
    )
    return json.loads(origin)["version"] if origin else []


def _build_typed_table(
    header: list[str | None], rows: pa.Table, exact_text: bool
) -> pa.Table:
    """Transpose records into one column per header field. Missing fields become null and extra fields are dropped."""
    lengths = pc.list_value_length(rows["fields"]).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    fields = pc.list_flatten(rows["fields"]).combine_chunks().cast(pa.string())
    columns = []
    for position in range(len(header)):
        raw_values = fields.take(pa.array(offsets + position, mask=position >= lengths))
        typed_values = _cast_to_inferred_type(raw_values)
        columns.append(
            raw_values
            if exact_text and not as_text(typed_values).equals(raw_values)
            else typed_values
        )
    return pa.table(columns, names=[name or "" for name in header])


def _cast_to_inferred_type(raw_values: pa.Array) -> pa.Array:
    distinct = raw_values.unique().drop_null()
    for type_name, pattern in csv.TYPE_INFERENCE_PATTERNS.items():
        # Check a single value first to rule out most types without matching the rest.
        matches = (
            pc.match_substring_regex(values, rf"\A(?:{pattern})\z")
            for values in (distinct[:1], distinct)
        )
        if all(pc.all(mask).as_py() for mask in matches):
            with suppress(pa.ArrowInvalid):
                return pc.ascii_ltrim(raw_values, "+").cast(_ARROW_TYPES[type_name])
    return raw_values
