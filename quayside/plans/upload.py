"""Upload job: validate CSV uploads, store them as chunks and publish an event for each chunk."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from quayside.functions.naming import parse_chunk_filename, tracking_url
from quayside.functions.text import MIB, parse_header_names, size_mib, count_data_rows
from quayside.operators import chunking
from quayside.operators.csv_files import FILE_KEY
from quayside.operators.events import chunk_events
from quayside.scratch import keep
from quayside.sources.chunk_store import ChunkStore
from quayside.sources.topic import Topic

log = logging.getLogger(__name__)

CHUNK_TYPES = ("size", "rows")


@dataclass(frozen=True)
class UploadLimits:
    """Per-upload limits. ``None`` disables a limit."""

    max_file_mib: int | None = None
    max_chunks: int | None = None


NO_LIMITS = UploadLimits()
STANDARD_LIMITS = UploadLimits(max_file_mib=5000, max_chunks=100)


@dataclass(frozen=True)
class UploadResult:
    """Upload job output: rejected requests (with ``reason``), the chunk manifest, and a receipt per accepted upload."""

    refused: DataFrame
    manifest: DataFrame
    receipts: DataFrame


def validate_requests(
    requests_df: DataFrame, lines_df: DataFrame, limits: UploadLimits = NO_LIMITS
) -> DataFrame:
    """Add ``accepted`` and the first rejection ``reason`` to each request. Only ``max_chunks`` requires a line scan."""
    reason = when(~col("file_name").endswith(".csv"), "not_csv")
    reason = reason.when(~col("chunk_type").isin(*CHUNK_TYPES), "bad_chunk_type")
    if limits.max_file_mib is not None:
        reason = reason.when(
            col("declared_bytes") > limits.max_file_mib * MIB, "too_large"
        )
    checked_df = requests_df
    if limits.max_chunks is not None:
        checked_df = requests_df.join(
            chunking.count_chunks(lines_df, requests_df.filter(reason.isNull())),
            "upload_id",
            "left",
        )
        reason = reason.when(col("total_chunks") > limits.max_chunks, "too_many_chunks")
    return checked_df.select(
        *requests_df.columns, reason.isNull().alias("accepted"), reason.alias("reason")
    )


def receipts(uploads_df: DataFrame, chunk_counts_df: DataFrame) -> DataFrame:
    """Build the client receipt for each accepted upload. An upload without rows has 0 chunks."""
    return uploads_df.join(chunk_counts_df, "upload_id", "left").select(
        "upload_id",
        "dataset_name",
        coalesce("total_chunks", lit(0)).alias("total_chunks"),
        chunking.requested_chunk_limit().alias("chunk_size"),
        when(chunking.is_chunked_by_rows(), "rows").otherwise("MB").alias("chunk_unit"),
        lit("processing").alias("status"),
        tracking_url(col("upload_id")).alias("tracking_url"),
        col("received_at").alias("created_at"),
    )


def publish_chunk_events(
    chunks_df: DataFrame, published_at: Column, topic: Topic, folder: str, base_url: str
) -> None:
    """Publish one event per chunk, keyed by upload and in chunk order."""
    topic.publish(
        chunk_events(chunks_df, published_at, folder, base_url), order_by="chunk_id"
    )


def upload_chunks(
    requests_df: DataFrame,
    lines_df: DataFrame,
    store: ChunkStore,
    topic: Topic,
    base_url: str,
    limits: UploadLimits = NO_LIMITS,
) -> UploadResult:
    """Split each accepted upload into chunks as requested, and publish their events only after they are stored.

    Any failure raises. A rerun rewrites the same files and publishes duplicate events, which consumers tolerate.
    """
    validated_df = keep(validate_requests(requests_df, lines_df, limits))
    accepted_df = validated_df.filter("accepted")
    rejected_df = validated_df.filter("NOT accepted").select(
        "upload_id", "file_name", "dataset_name", "reason"
    )
    for reason, count in rejected_df.groupBy("reason").count().collect():
        log.warning("refused %d uploads: %s", count, reason)

    manifest_df, chunk_rows_df = chunking.plan_chunks(lines_df, accepted_df)
    store.write(manifest_df, chunk_rows_df)
    publish_chunk_events(
        manifest_df, col("received_at"), topic, store.folder.uri, base_url
    )
    chunk_counts_df = manifest_df.groupBy("upload_id").agg(
        F.count("*").alias("total_chunks")
    )
    return UploadResult(
        rejected_df,
        manifest_df.drop("block", "received_at"),
        receipts(accepted_df, chunk_counts_df),
    )


def describe_stored_chunks(files_df: DataFrame) -> DataFrame:
    """Derive event metadata for each stored file. Dataset and chunk ID are null if the filename cannot be parsed."""
    dataset_name, chunk_id = parse_chunk_filename(col("filename"))
    csv_text = col("csv_text")
    return files_df.select(
        *FILE_KEY,
        dataset_name.alias("dataset_name"),
        chunk_id.alias("chunk_id"),
        count_data_rows(csv_text).alias("row_count"),
        size_mib(csv_text).alias("chunk_size_mb"),
        parse_header_names(csv_text).alias("headers"),
        "saved_at",
    )


def publish_stored_chunk_events(
    metadata_df: DataFrame, topic: Topic, folder: str, base_url: str
) -> DataFrame:
    """Republish lost events for files with a parseable filename, and return the metadata of all input files."""
    metadata_df = keep(metadata_df)
    publish_chunk_events(
        metadata_df.filter(isnotnull("chunk_id")),
        col("saved_at"),
        topic,
        folder,
        base_url,
    )
    return metadata_df.drop("headers", "saved_at")
