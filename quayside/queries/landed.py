"""Cleaning, deduplication and data quality queries over raw trip records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import trips
from quayside.operators import dedup
from quayside.operators.merge import preview_merge
from quayside.plans.load import register_stage_views
from quayside.reports import duplicates, loads, quality
from quayside.sources.snapshot import SNAPSHOT_TIME, Snapshot, WorkingCopy
from quayside.sources.table import by_day


def clean_trips(
    spark: SparkSession, snapshot_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Cast raw records to the bronze schema, dropping those with a missing pickup or dropoff time."""
    return trips.with_ingestion_timestamp(
        trips.cleaned(_read_raw_trips(spark, snapshot_dir), trips.POSITION_COLUMNS),
        loaded_at,
    )


def dedup_trips(
    spark: SparkSession, snapshot_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest cleaned record for each trip, with its source position."""
    latest_df = trips.with_ingestion_timestamp(
        trips.get_latest_trips(_read_raw_trips(spark, snapshot_dir)), loaded_at
    )
    return latest_df.select(*trips.BRONZE_COLUMNS, *trips.POSITION_COLUMNS)


def trip_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine the raw values that cleaning drops or replaces, partitioned by landing day, and return them."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    quarantine_table = working_copy.warehouse.table(
        "trip_quarantine", by_day("landing_day", "landed_at")
    )
    quarantine_table.replace_all(
        quality.find_invalid_values(working_copy.read("raw_trips"))
    )
    return quarantine_table.rows().drop("landed_at")


def raw_column_quality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute data quality metrics per upload and column."""
    return quality.profile_column_quality(_read_raw_trips(spark, snapshot_dir))


def rank_duplicates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank each trip's records newest first and identify the upload whose record survives deduplication."""
    cleaned_df = trips.cleaned(
        _read_raw_trips(spark, snapshot_dir), columns=trips.KEY_COLUMNS
    )
    ranked_df = dedup.rank_newest_first(
        cleaned_df,
        trips.KEY_COLUMNS,
        trips.ARRIVAL_ORDER,
        trips.arrival_bucket_columns(),
        ["upload_id"],
    )
    return ranked_df.select(
        *trips.POSITION_COLUMNS, "row_num", "copies", "kept_upload_id"
    )


def duplicate_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find trips with duplicate records and summarize their conflicting values."""
    return duplicates.find_conflicts(_read_raw_trips(spark, snapshot_dir))


def trip_version_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each trip, with a validity interval per version."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    cleaned_df = trips.cleaned(working_copy.read("raw_trips"))
    versions_df = dedup.build_scd2_history(
        cleaned_df,
        trips.KEY_COLUMNS,
        trips.ARRIVAL_ORDER,
        trips.arrival_bucket_columns(),
        trips.VALUE_COLUMNS,
    )
    history_table = working_copy.warehouse.trip_table("trip_history")
    history_table.replace_all(
        versions_df.select(
            *trips.COLUMNS, "version_no", "upload_id", "valid_from", "valid_to"
        )
    )
    return history_table.rows()


def load_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count raw rows by their expected load outcome. Also registers the load stages as views for ad hoc SQL."""
    snapshot = Snapshot(spark, snapshot_dir)
    register_stage_views(snapshot.read("raw_trips"), "trips")
    return loads.reconcile_load(spark.table("trips_raw"), snapshot.read("bronze_trips"))


def bronze_merge_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Preview the bronze merge, classifying each trip as an insert, an update (with changed columns) or unchanged."""
    snapshot = Snapshot(spark, snapshot_dir)
    latest_df = trips.get_latest_trips(snapshot.read("raw_trips")).select(
        *trips.COLUMNS
    )
    return preview_merge(
        snapshot.read("bronze_trips"), latest_df, trips.KEY_COLUMNS, trips.VALUE_COLUMNS
    )


def late_arrivals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize late-arriving trips by the number of days between pickup and landing."""
    snapshot = Snapshot(spark, snapshot_dir)
    return loads.summarize_late_arrivals(
        snapshot.read("raw_trips"), snapshot.read("bronze_trips")
    )


def upload_fare_shift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure each upload's fare distribution drift against bronze. Uploads with fares in cents score near 1."""
    snapshot = Snapshot(spark, snapshot_dir)
    return quality.compute_fare_drift(
        snapshot.read("raw_trips"), snapshot.read("bronze_trips")
    )


def upload_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find pairs of uploads that have trips in common."""
    return duplicates.compute_upload_overlap(_read_raw_trips(spark, snapshot_dir))


def upload_overlap_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find connected components of overlapping uploads, each of which must be reloaded as a unit."""
    return duplicates.find_overlap_groups(_read_raw_trips(spark, snapshot_dir))


def _read_raw_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return Snapshot(spark, snapshot_dir).read("raw_trips")
