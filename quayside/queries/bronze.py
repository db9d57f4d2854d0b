"""Queries that load, repair, compact and audit the bronze table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, struct

from quayside import trips
from quayside.frames import create_local_dataframe
from quayside.functions.naming import raw_object_key
from quayside.functions.numbers import finite_sum
from quayside.operators.keys import join_on
from quayside.plans import load, repair
from quayside.plans.compaction import TARGET_FILE_BYTES, compact_table
from quayside.reports import duplicates, loads
from quayside.sources.raw_zone import write_skipped_files
from quayside.sources.snapshot import SNAPSHOT_TIME, Snapshot, WorkingCopy


def raw_to_bronze(
    spark: SparkSession, snapshot_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the raw zone's trip files into the bronze table, and return the whole table."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.restore_bronze()
    load.load_raw_zone(working_copy.restore_raw_zone(), table, loaded_at)
    return table.rows()


def bronze_first_load(
    spark: SparkSession, snapshot_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Create a bronze table from the landed records, and return it with each trip's partition and source file."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.warehouse.trip_table()
    object_key = raw_object_key(lit(trips.DATASET), col("upload_id"), col("chunk_id"))
    landed_df = working_copy.read("raw_trips").withColumn("data_source", object_key)
    load.load_trips(
        landed_df, table, loaded_at, load.LoadPolicy(stored=["data_source"])
    )
    return table.read().select(*trips.BRONZE_COLUMNS, "pickup_day", "data_source")


def bronze_schema_evolution(
    spark: SparkSession, snapshot_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Add ``airport_fee`` to the bronze table, load the files with the newer schema, and return the whole table."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.restore_bronze()
    write_skipped_files(
        load.load_newer_layout(
            working_copy.restore_raw_zone(), table, loaded_at
        ).skipped,
        working_copy.warehouse,
    )
    return table.rows()


def bronze_hourly_rerun(
    spark: SparkSession,
    snapshot_dir: str,
    load_times: Sequence[datetime] = (SNAPSHOT_TIME - timedelta(days=7), SNAPSHOT_TIME),
) -> DataFrame:
    """Return the table after successive full loads whose merges are not null-safe and so duplicate null-key trips."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.restore_bronze()
    load.run_scheduled_loads(
        working_copy.read("raw_trips"),
        table,
        load_times,
        load.LoadPolicy(null_safe=False),
    )
    return table.rows()


def bronze_null_key_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate trips that have a null key column, and return the table."""
    table = WorkingCopy(spark, snapshot_dir).restore_bronze()
    repair.remove_null_key_duplicates(table)
    return table.rows()


def bronze_backfill_days(
    spark: SparkSession,
    snapshot_dir: str,
    first_day: date = date(2025, 10, 4),
    last_day: date = date(2025, 10, 12),
    loaded_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Backfill a range of pickup days from the landed records, and return the table."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.restore_bronze()
    repair.backfill_days(
        working_copy.read("raw_trips"), table, first_day, last_day, loaded_at
    )
    return table.rows()


def bronze_rollback(
    spark: SparkSession,
    snapshot_dir: str,
    upload_id: str | None = None,
    loaded_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the landed records, roll back one upload (by default the largest), and return the action taken per trip."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    landed_df = working_copy.read("raw_trips")
    table = working_copy.restore_bronze()
    load.upsert_trips(landed_df, table, loaded_at)
    if upload_id is None:
        row_counts_df = landed_df.groupBy("upload_id").count()
        upload_id = row_counts_df.agg(
            min_by("upload_id", struct(-col("count"), "upload_id"))
        ).first()[0]
    return repair.roll_back_upload(
        upload_id, landed_df, working_copy.read("bronze_trips"), table, loaded_at
    )


def bronze_compaction(
    spark: SparkSession, snapshot_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Restore the table with files split by load to simulate appends, compact it, and return per-partition stats."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.warehouse.trip_table()
    num_partitions = max(spark.sparkContext.defaultParallelism, 2)
    table.write_partitions(
        working_copy.read("bronze_trips"),
        lambda df: df.repartition(num_partitions, "ingestion_timestamp"),
    )
    file_count_rows = [
        (day, *counts) for day, counts in compact_table(table, target_bytes).items()
    ]
    file_counts_df = create_local_dataframe(
        spark,
        file_count_rows,
        "pickup_day date, files_before bigint, files_after bigint",
    )
    grouped_by_day = table.read().groupBy("pickup_day")
    totals_df = grouped_by_day.agg(
        count("*").alias("row_count"), finite_sum("total_amount").alias("total_sum")
    )
    return join_on(totals_df, file_counts_df, ["pickup_day"])


def bronze_table_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return data quality metrics for each daily partition of the catalog table."""
    return loads.table_audit(WorkingCopy(spark, snapshot_dir).restore_bronze().rows())


def near_duplicate_trips(
    spark: SparkSession, snapshot_dir: str, tolerance_seconds: float = 5
) -> DataFrame:
    """Find bronze trips that are likely duplicates, allowing for slight clock skew in their timestamps."""
    return duplicates.find_near_duplicates(
        Snapshot(spark, snapshot_dir).read("bronze_trips"), tolerance_seconds
    )
