"""Queries for upload validation, chunking, event publishing and content checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit, split, split_part

from quayside import trips
from quayside.functions.naming import decode_path_segment
from quayside.operators import chunking, records
from quayside.operators.events import decode_events
from quayside.operators.keys import join_on
from quayside.plans import upload
from quayside.plans.ingest import ingest_uploads
from quayside.reports import uploads as reports
from quayside.scratch import Scratch
from quayside.sources.snapshot import SNAPSHOT_TIME, Snapshot, WorkingCopy
from quayside.sources.uploads import read_uploads
from quayside.streaming.landing import ChunkRoute

# Default chunk storage directory and download base URL written to events.
ANNOUNCED_FOLDER = "/tmp/csv-chunks"
BASE_URL = "http://uploads.example:8000"


def csv_scan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the chunk store's CSV files with the upload job's reader and return each row with its file's header."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    requests, lines = read_uploads(
        Scratch(spark),
        [f"{working_copy.restore_chunk_store().folder.uri}/*"],
        trips.DATASET,
    )
    rows = chunking.number_data_rows(lines)
    folder = decode_path_segment(split_part("path", lit("/"), lit(-2)))
    file_names = requests.select("upload_id", folder.alias("folder"), "file_name")
    files = file_names.join(chunking.extract_headers(lines), "upload_id")
    headers = split("header", ",").alias("headers")
    return join_on(rows, files, ["upload_id"]).select(
        "folder", "file_name", headers, "row_no", "line_text"
    )


def upload_admission(
    spark: SparkSession,
    snapshot_dir: str,
    limits: upload.UploadLimits = upload.STANDARD_LIMITS,
) -> DataFrame:
    """Validate pending uploads, including size and chunk count limits, and return each result and rejection reason."""
    snapshot = Snapshot(spark, snapshot_dir)
    validated = upload.validate_requests(
        snapshot.read("upload_requests"), snapshot.read("upload_lines"), limits
    )
    return validated.select("upload_id", "accepted", "reason")


def upload_receipts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the receipt for each accepted upload without writing any chunks."""
    accepted, lines = _read_accepted_uploads(Snapshot(spark, snapshot_dir))
    return upload.receipts(accepted, chunking.count_chunks(lines, accepted))


def upload_identity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each upload's content ID and flag duplicates of earlier uploads."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reports.compute_content_ids(
        snapshot.read("upload_requests"), snapshot.read("upload_lines")
    )


def chunk_by_rows(
    spark: SparkSession, snapshot_dir: str, rows_per_chunk: int = 100
) -> DataFrame:
    """Split all uploads by a fixed row count and return each row with its chunk ID and position."""
    return chunking.chunk_by_rows(
        Snapshot(spark, snapshot_dir).read("upload_lines"), rows_per_chunk
    )


def chunk_by_size(
    spark: SparkSession, snapshot_dir: str, target_bytes: int = 16384
) -> DataFrame:
    """Split all uploads by a target size in bytes and return one row per chunk."""
    return chunking.chunk_by_size(
        Snapshot(spark, snapshot_dir).read("upload_lines"), target_bytes
    )


def chunk_by_records(
    spark: SparkSession, snapshot_dir: str, records_per_chunk: int = 100
) -> DataFrame:
    """Assign each uploaded CSV record to a chunk, keeping quoted multiline fields intact."""
    return records.chunk_by_records(
        Snapshot(spark, snapshot_dir).read("upload_lines"), records_per_chunk
    )


def csv_column_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the null count, distinct count and maximum value length per upload and column."""
    return reports.profile_columns(Snapshot(spark, snapshot_dir).read("upload_lines"))


def csv_shape_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write malformed records from all uploads to the quarantine table and read back one row per record."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    quarantine = working_copy.warehouse.keyed_table("malformed_lines")
    quarantine.replace_all(
        reports.find_malformed_lines(working_copy.read("upload_lines"))
    )
    first_lines = quarantine.rows().filter("line_no = first_line_no")
    return first_lines.select(
        "upload_id", "line_no", "fault", "field_count", "expected_count"
    )


def csv_upload_to_chunks(
    spark: SparkSession, snapshot_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Run the upload job on pending uploads and return the manifest of written chunks."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    requests = working_copy.read("upload_requests")
    lines = working_copy.read("upload_lines")
    return upload.upload_chunks(
        requests,
        lines,
        working_copy.empty_chunk_store(),
        working_copy.empty_topic(),
        base_url,
    ).manifest


def upload_reassembly_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write each accepted upload's chunks, read them back and check that they reassemble into the original."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    accepted, lines = _read_accepted_uploads(working_copy)
    store = working_copy.empty_chunk_store()
    store.write(*chunking.plan_chunks(lines, accepted))
    return reports.check_reassembly(accepted, lines, store.fetch(store.files()))


def chunk_events_publish(
    spark: SparkSession,
    snapshot_dir: str,
    folder: str = ANNOUNCED_FOLDER,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Publish an event for each chunk of the accepted uploads and read the messages back from the topic."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    accepted, lines = _read_accepted_uploads(working_copy)
    topic = working_copy.empty_topic()
    upload.publish_chunk_events(
        chunking.plan_chunks(lines, accepted).manifest,
        col("received_at"),
        topic,
        folder,
        base_url,
    )
    raw_published_at = get_json_object("msg_value", "$.published_at").alias(
        "published_at"
    )
    return decode_events(topic.read()).select(
        "msg_key",
        "chunk_id",
        "msg_value",
        "file_path",
        "api_endpoint",
        raw_published_at,
        "row_count",
    )


def csv_to_bronze(
    spark: SparkSession, snapshot_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest pending uploads end to end into a new bronze table and return its rows."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    pipeline = ChunkRoute(
        working_copy.empty_topic(),
        working_copy.empty_chunk_store(),
        working_copy.empty_raw_zone(),
    )
    table = working_copy.warehouse.trip_table()
    checkpoint = working_copy.location("checkpoint")
    requests = working_copy.read("upload_requests")
    lines = working_copy.read("upload_lines")
    ingest_uploads(
        requests,
        lines,
        pipeline,
        working_copy.warehouse,
        table,
        checkpoint,
        base_url=BASE_URL,
        loaded_at=loaded_at,
    )
    return table.rows().select(*trips.BRONZE_COLUMNS)


def _read_accepted_uploads(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    lines = snapshot.read("upload_lines")
    return (
        upload.validate_requests(snapshot.read("upload_requests"), lines).filter(
            "accepted"
        ),
        lines,
    )
