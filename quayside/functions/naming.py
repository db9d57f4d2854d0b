"""File names, object keys and URLs for uploads and chunks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split_part,
    substr,
    substring_index,
    to_json,
    when,
)

from quayside.functions.clock import epoch_micros
from quayside.functions.numbers import floor_div

# Clients and downstream consumers rely on these formats.
CHUNK_FILENAME = "%s_%s_%s.csv"
CHUNK_PATH = "%s/%s/%s"
DOWNLOAD_URL = "%s/api/v1/chunks/%s/%s/download"
TRACKING_URL = "/uploads/%s/status"
RAW_OBJECT_KEY = "%s/upload_id=%s/chunk_%s.parquet"

_CHUNK_FILENAME_PATTERN = r"(?s)\A(.+)_([0-9]{1,18})_[0-9]{1,18}\.csv\z"


def chunk_filename(
    dataset_name: Column, chunk_id: Column, received_at: Column
) -> Column:
    """Build a chunk's file name. Uses the upload's arrival time, not the wall clock, so reruns are deterministic."""
    return format_string(
        CHUNK_FILENAME,
        dataset_name,
        chunk_id,
        floor_div(epoch_micros(received_at), 1000),
    )


def parse_chunk_filename(filename: Column) -> tuple[Column, Column]:
    """Extract the dataset name and chunk ID from a chunk's file name. Both are null if the name does not match."""
    dataset_name, chunk_id = (
        nullif(regexp_extract(filename, _CHUNK_FILENAME_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return dataset_name, chunk_id.cast("bigint")


def chunk_path(base_dir: str, upload_id: Column, filename: Column) -> Column:
    """Build the storage path published in a chunk's event."""
    return format_string(CHUNK_PATH, lit(base_dir.rstrip("/")), upload_id, filename)


def download_url(base_url: str, upload_id: Column, filename: Column) -> Column:
    """Build the download URL published in a chunk's event."""
    return format_string(DOWNLOAD_URL, lit(base_url.rstrip("/")), upload_id, filename)


def tracking_url(upload_id: Column) -> Column:
    """Build the status URL included in an upload's receipt."""
    return format_string(TRACKING_URL, upload_id)


def raw_object_key(dataset_name: Column, upload_id: Column, chunk_id: Column) -> Column:
    """Build a landed chunk's object key in the raw zone."""
    return format_string(RAW_OBJECT_KEY, dataset_name, upload_id, chunk_id)


def extract_dataset_name(object_key: Column) -> Column:
    """Extract the dataset name from a raw object key."""
    return substring_index(object_key, "/", 1)


def extract_upload_id(object_key: Column) -> Column:
    """Extract the upload ID from a raw object key's partition directory, or return null if it has none."""
    partition_dir = split_part(object_key, lit("/"), lit(2))
    prefix = "upload_id="
    return when(
        partition_dir.startswith(prefix), substr(partition_dir, lit(len(prefix) + 1))
    )


def extract_chunk_id(object_key: Column) -> Column:
    """Extract the chunk ID from a raw object key, or return null if it has none."""
    return regexp_extract(
        object_key, r"\A[^/]*/[^/]*/chunk_(-?[0-9]+)\.parquet", 1
    ).try_cast("bigint")


def encode_path_segment(name: Column) -> Column:
    """Encode a client-supplied name as a single, safe path segment.

    Ordinary names are unchanged. Slashes, NULs and names such as ``..`` are percent-encoded to prevent path
    traversal by a request or event; the empty name becomes a single ``%``. A percent sign is only encoded where it
    could be mistaken for one of these escapes.
    """
    escaped = regexp_replace(name, r"%(?=00|25|2E|2F)|\A%\z", "%25")
    for character in "/\0":
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
    return (
        when(name == "", "%")
        .when(name == ".", "%2E")
        .when(name == "..", "%2E%2E")
        .otherwise(escaped)
    )


def decode_path_segment(segment: Column) -> Column:
    """Decode a path segment produced by :func:`encode_path_segment`."""
    name = segment
    for character in "./\0%":
        name = replace(name, lit(f"%{ord(character):02X}"), lit(character))
    return when(segment == "%", "").otherwise(name)


def deterministic_uuid(*parts: Column) -> Column:
    """Hash the parts into a UUID-formatted string. Unlike a random ID, it is stable across task retries and reruns."""
    digest = sha2(to_json(array(*[part.cast("string") for part in parts])), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
