"""Queries on the chunk store and its events: read chunks and detect missing, corrupt, late or orphaned ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from quayside.operators import csv_files
from quayside.plans.ledger import refresh_ledger
from quayside.plans.upload import publish_stored_chunk_events, describe_stored_chunks
from quayside.queries.uploads import ANNOUNCED_FOLDER, BASE_URL
from quayside.reports import chunks as reports
from quayside.sources.snapshot import SNAPSHOT_TIME, Snapshot, WorkingCopy


def chunk_fetch(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every field of each published chunk with its column name. Files are fetched by name, never shuffled."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    files_df = working_copy.restore_chunk_store().fetch(
        working_copy.events().select(*csv_files.FILE_KEY).distinct()
    )
    return csv_files.explode_fields(files_df).filter("record_no > 0")


def csv_infer_schema(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Infer the column types that the landing job would assign to each stored chunk."""
    return csv_files.infer_types(Snapshot(spark, snapshot_dir).read("chunk_files"))


def chunk_missing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find chunks that have an event but are missing from the chunk store."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reports.find_missing_chunks(snapshot.events(), snapshot.read("chunk_files"))


def chunk_orphans(
    spark: SparkSession,
    snapshot_dir: str,
    folder: str = ANNOUNCED_FOLDER,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Republish the lost events of orphaned chunk files, and list those files."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    orphans_df = reports.find_orphan_files(
        describe_stored_chunks(working_copy.read("chunk_files")), working_copy.events()
    )
    return publish_stored_chunk_events(
        orphans_df, working_copy.empty_topic(), folder, base_url
    )


def chunk_retention(
    spark: SparkSession,
    snapshot_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    retention_hours: float = reports.RETENTION_HOURS,
) -> DataFrame:
    """Return the stored chunks that are past the retention period, with their sizes."""
    files_df = Snapshot(spark, snapshot_dir).read("chunk_files")
    files_with_size_df = files_df.withColumn(
        "size_bytes", octet_length("csv_text").cast("bigint")
    )
    return reports.find_expired_chunks(files_with_size_df, as_of, retention_hours)


def chunk_integrity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Check each stored chunk's size, row count and header against its event."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reports.check_chunk_integrity(
        snapshot.events(), snapshot.read("chunk_files")
    )


def chunk_sequence_gaps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the ranges of chunk IDs that have no event, per upload."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reports.find_sequence_gaps(snapshot.events(), snapshot.read("upload_ledger"))


def topic_partition_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return health metrics for each partition of the chunk topic."""
    return reports.audit_topic(Snapshot(spark, snapshot_dir).read("chunk_events"))


def chunk_landing_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile event row counts with landed row counts for every trip chunk."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reports.audit_landings(snapshot.events(), snapshot.read("raw_trips"))


def landing_latency(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute daily latency statistics from chunk event publication to landing."""
    snapshot = Snapshot(spark, snapshot_dir)
    return reports.compute_landing_latency(
        snapshot.events(), snapshot.read("raw_trips")
    )


def upload_ledger_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Refresh the ledger from the events and the landed records, and return it."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    ledger = working_copy.restore_ledger()
    refresh_ledger(ledger, working_copy.events(), working_copy.read("raw_trips"))
    return ledger.rows()
