"""Landing: fetch the chunks referenced by events and write them to the raw zone as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
    transform,
)

from quayside.functions.clock import epoch_micros
from quayside.functions.naming import encode_path_segment, raw_object_key
from quayside.operators.dedup import latest_per_key
from quayside.operators.events import MESSAGE_ID, SEND_ORDER
from quayside.sources.chunk_store import ChunkStore
from quayside.sources.listing import Glob
from quayside.sources.raw_writer import write_chunks
from quayside.sources.raw_zone import RawZone

ALL_DATASETS = Glob("*/*/*.parquet")

_CHUNK_COLUMNS = ("dataset_name", "upload_id", "chunk_id", "filename")
_ORIGIN_SCHEMA = (
    "dataset_name string, upload_id string, chunk_id bigint, filename string"
)


@dataclass(frozen=True)
class LandingOptions:
    """Options for writing chunks to the raw zone.

    multiline: allow line feeds in quoted fields. Disable it for uploads that were split without regard to quotes.
    exact_text: infer a column's type only if its values round-trip to identical text. Otherwise inference can
        change what a load reads: in a double column, the invalid code ``1e2`` would become a valid ``100.0``.
    keep_versions: write each file of a chunk as a separate object under ``chunk_<n>.parquet``, instead of letting
        the most recently published one overwrite the others.
    """

    multiline: bool = True
    exact_text: bool = False
    keep_versions: bool = False


# For chunks that come from the upload job, which splits at any line feed, and must be loaded verbatim.
LINE_BY_LINE = LandingOptions(multiline=False, exact_text=True)


def land_chunks(
    events: DataFrame, store: ChunkStore, zone: RawZone, options: LandingOptions
) -> DataFrame:
    """Return one row per referenced file with its ``object_key`` and ``outcome``. Writing the result lands the chunks.

    Each object records the event that wrote it, so a replay overwrites the object and an older event leaves it
    unchanged, regardless of event order or batching.
    """
    chunk_events = events.select(
        *_CHUNK_COLUMNS,
        "published_at",
        col("row_count").alias("announced_rows"),
        *SEND_ORDER,
    )
    latest_events = latest_per_key(chunk_events, _CHUNK_COLUMNS, SEND_ORDER)
    key = raw_object_key(
        encode_path_segment(col("dataset_name")),
        encode_path_segment(col("upload_id")),
        col("chunk_id"),
    )
    if options.keep_versions:
        key = concat(
            key, lit("/"), encode_path_segment(col("filename")), lit(".parquet")
        )
    version = array(epoch_micros(col("sent_at")), *MESSAGE_ID)
    origin = to_json(struct(*_CHUNK_COLUMNS, version.alias("version")))
    requests = latest_events.select(
        key.alias("object_key"),
        *_CHUNK_COLUMNS,
        "published_at",
        "announced_rows",
        origin.alias("origin"),
    )
    fetched_blocks = store.fetch_in_blocks(
        requests, together_by="object_key", multiline=options.multiline
    )
    return write_chunks(
        fetched_blocks, zone, multiline=options.multiline, exact_text=options.exact_text
    ).drop("origin")


def list_landed_objects(zone: RawZone) -> DataFrame:
    """List landed objects with their source chunk, ``landed_at``, ``row_count``, ``null_count`` and ``column_types``."""
    files = zone.inspect(zone.discover(ALL_DATASETS)).filter(isnotnull("origin"))
    column_types = transform(
        "fields", lambda field: concat(field["name"], lit(":"), field["type"])
    )
    return files.withColumn("origin", from_json("origin", _ORIGIN_SCHEMA)).select(
        "object_key",
        "origin.*",
        col("modified_at").alias("landed_at"),
        "row_count",
        "null_count",
        array_join(column_types, ",").alias("column_types"),
    )
