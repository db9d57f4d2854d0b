"""Test every query that can be expressed in SQL against its reference SQL."""

import pytest

from quayside.queries import (
    bronze,
    bronze_sql,
    chunks,
    chunks_sql,
    landed,
    landed_sql,
    marts,
    marts_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
)
from tests.compare import assert_tables_equal, run_sql

QUERY_SQL_PAIRS = [
    (bronze.bronze_first_load, bronze_sql.BRONZE_FIRST_LOAD),
    (bronze.bronze_hourly_rerun, bronze_sql.BRONZE_HOURLY_RERUN),
    (bronze.bronze_null_key_repair, bronze_sql.BRONZE_NULL_KEY_REPAIR),
    (bronze.bronze_backfill_days, bronze_sql.BRONZE_BACKFILL_DAYS),
    (bronze.bronze_rollback, bronze_sql.BRONZE_ROLLBACK),
    (bronze.bronze_table_audit, bronze_sql.BRONZE_TABLE_AUDIT),
    (bronze.near_duplicate_trips, bronze_sql.NEAR_DUPLICATE_TRIPS),
    (uploads.csv_scan, uploads_sql.CSV_SCAN),
    (uploads.upload_admission, uploads_sql.UPLOAD_ADMISSION),
    (uploads.upload_receipts, uploads_sql.UPLOAD_RECEIPTS),
    (uploads.chunk_by_rows, uploads_sql.CHUNK_BY_ROWS),
    (uploads.chunk_by_size, uploads_sql.CHUNK_BY_SIZE),
    (uploads.chunk_by_records, uploads_sql.CHUNK_BY_RECORDS),
    (uploads.csv_column_profile, uploads_sql.CSV_COLUMN_PROFILE),
    (uploads.csv_shape_check, uploads_sql.CSV_SHAPE_CHECK),
    (uploads.csv_upload_to_chunks, uploads_sql.CSV_UPLOAD_TO_CHUNKS),
    (uploads.upload_reassembly_check, uploads_sql.UPLOAD_REASSEMBLY_CHECK),
    (uploads.csv_to_bronze, uploads_sql.CSV_TO_BRONZE),
    (chunks.chunk_fetch, chunks_sql.CHUNK_FETCH),
    (chunks.csv_infer_schema, chunks_sql.CSV_INFER_SCHEMA),
    (chunks.chunk_missing, chunks_sql.CHUNK_MISSING),
    (chunks.chunk_orphans, chunks_sql.CHUNK_ORPHANS),
    (chunks.chunk_retention, chunks_sql.CHUNK_RETENTION),
    (chunks.chunk_integrity, chunks_sql.CHUNK_INTEGRITY),
    (chunks.chunk_sequence_gaps, chunks_sql.CHUNK_SEQUENCE_GAPS),
    (chunks.topic_partition_audit, chunks_sql.TOPIC_PARTITION_AUDIT),
    (chunks.chunk_landing_audit, chunks_sql.CHUNK_LANDING_AUDIT),
    (chunks.landing_latency, chunks_sql.LANDING_LATENCY),
    (landed.clean_trips, landed_sql.CLEAN_TRIPS),
    (landed.dedup_trips, landed_sql.DEDUP_TRIPS),
    (landed.trip_quarantine, landed_sql.TRIP_QUARANTINE),
    (landed.raw_column_quality, landed_sql.RAW_COLUMN_QUALITY),
    (landed.rank_duplicates, landed_sql.RANK_DUPLICATES),
    (landed.duplicate_conflicts, landed_sql.DUPLICATE_CONFLICTS),
    (landed.trip_version_history, landed_sql.TRIP_VERSION_HISTORY),
    (landed.load_reconciliation, landed_sql.LOAD_RECONCILIATION),
    (landed.bronze_merge_changes, landed_sql.BRONZE_MERGE_CHANGES),
    (landed.late_arrivals, landed_sql.LATE_ARRIVALS),
    (landed.upload_fare_shift, landed_sql.UPLOAD_FARE_SHIFT),
    (landed.upload_overlap, landed_sql.UPLOAD_OVERLAP),
    (landed.upload_overlap_groups, landed_sql.UPLOAD_OVERLAP_GROUPS),
    (marts.silver_trips, marts_sql.SILVER_TRIPS),
    (marts.daily_trip_summary, marts_sql.DAILY_TRIP_SUMMARY),
    (marts.gold_daily_refresh, marts_sql.GOLD_DAILY_REFRESH),
    (marts.gold_zone_hourly, marts_sql.GOLD_ZONE_HOURLY),
    (marts.gold_top_routes, marts_sql.GOLD_TOP_ROUTES),
    (marts.gold_revenue_rollup, marts_sql.GOLD_REVENUE_ROLLUP),
    (streams.stream_consume_events, streams_sql.STREAM_CONSUME_EVENTS),
    (streams.stream_validate_events, streams_sql.STREAM_VALIDATE_EVENTS),
    (streams.stream_dedup_events, streams_sql.STREAM_DEDUP_EVENTS),
    (streams.stream_upload_progress, streams_sql.STREAM_UPLOAD_PROGRESS),
    (streams.stream_hourly_throughput, streams_sql.STREAM_HOURLY_THROUGHPUT),
    (streams.stream_header_changes, streams_sql.STREAM_HEADER_CHANGES),
    (streams.stream_overdue_chunks, streams_sql.STREAM_OVERDUE_CHUNKS),
    (streams.stream_land_chunks, streams_sql.STREAM_LAND_CHUNKS),
    (streams.stream_events_to_bronze, streams_sql.STREAM_EVENTS_TO_BRONZE),
    (streams.stream_upsert_bronze, streams_sql.STREAM_UPSERT_BRONZE),
    (streams.stream_zone_totals, streams_sql.STREAM_ZONE_TOTALS),
]
parametrize_query_sql_pairs = pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)


@parametrize_query_sql_pairs
def test_query_matches_sql_on_sample_snapshot(spark, snapshot_dir, query, sql):
    expected = run_sql(sql, snapshot_dir)
    assert expected.num_rows
    assert_tables_equal(query(spark, snapshot_dir), expected)


@parametrize_query_sql_pairs
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, query, sql):
    expected = run_sql(sql, awkward_dir)
    assert expected.num_rows
    assert_tables_equal(query(spark, awkward_dir), expected)
