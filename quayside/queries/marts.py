"""Queries that build the analyst-facing silver and gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside import trips
from quayside.functions.clock import timestamp_literal
from quayside.plans import gold
from quayside.plans.load import upsert_trips
from quayside.plans.silver import promote_to_silver
from quayside.sources.snapshot import SNAPSHOT_TIME, Snapshot, WorkingCopy
from quayside.sources.table import by_day


def silver_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the silver table and its quarantine from bronze, and return the silver table."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    silver_table = working_copy.warehouse.trip_table("silver_trips")
    promote_to_silver(
        working_copy.read("bronze_trips"),
        silver_table,
        working_copy.warehouse.trip_table("rejected_trips"),
    )
    return silver_table.read().select(
        *trips.BRONZE_COLUMNS, "pickup_day", "duration_seconds", "speed_mph"
    )


def daily_trip_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute daily totals from the deduplicated raw trips without loading them."""
    raw_df = Snapshot(spark, snapshot_dir).read("raw_trips")
    return gold.compute_daily_totals(
        trips.get_latest_trips(
            raw_df, [*trips.KEY_COLUMNS, "fare_amount", "tip_amount", "total_amount"]
        )
    )


def gold_daily_refresh(
    spark: SparkSession, snapshot_dir: str, loaded_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the daily summary, upsert raw trips into bronze, refresh the affected days, and return the summary."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    bronze_table = working_copy.restore_bronze()
    summary_table = working_copy.warehouse.table("daily_summary", by_day("pickup_day"))
    gold.build_daily_summary(bronze_table, summary_table)
    report = upsert_trips(working_copy.read("raw_trips"), bronze_table, loaded_at)
    gold.refresh_daily_summary(bronze_table, summary_table, report.days, loaded_at)
    is_refreshed = (
        col("refreshed_at").eqNullSafe(timestamp_literal(loaded_at)).alias("refreshed")
    )
    return summary_table.rows().select(
        "pickup_day", "trip_count", "total_sum", "previous_count", is_refreshed
    )


def gold_zone_hourly(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build and return the table of hourly demand per zone."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.warehouse.table("zone_hourly", by_day("day", "hour_start"))
    table.replace_all(gold.zone_hourly(working_copy.read("bronze_trips")))
    return table.rows()


def gold_top_routes(
    spark: SparkSession, snapshot_dir: str, per_zone: int = 5
) -> DataFrame:
    """Return the top destinations by trip count for each pickup zone."""
    return gold.compute_top_routes(
        Snapshot(spark, snapshot_dir).read("bronze_trips"), per_zone
    )


def gold_revenue_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll up revenue by week, vendor and payment type, with subtotals at each level."""
    return gold.compute_revenue_rollup(
        Snapshot(spark, snapshot_dir).read("bronze_trips")
    )
