"""Gold tables: business aggregates over trips. NaN and infinite amounts are excluded from every sum."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    grouping_id,
    lit,
    row_number,
    weekday,
    when,
)

from quayside import trips
from quayside.functions.clock import (
    MICROS_PER_HOUR,
    epoch_micros,
    hour_start,
    timestamp_literal,
)
from quayside.functions.numbers import finite_or_null, finite_sum, sum_or_zero
from quayside.operators import quantiles
from quayside.operators.keys import join_on
from quayside.scratch import keep
from quayside.sources.table import Table


def compute_daily_totals(trips_df: DataFrame) -> DataFrame:
    """Compute the trip count and the sums of fare, tip and total amounts per pickup day."""
    return trips_df.groupBy(trips.pickup_day()).agg(
        count("*").alias("trip_count"),
        finite_sum("fare_amount").alias("fare_sum"),
        finite_sum("tip_amount").alias("tip_sum"),
        finite_sum("total_amount").alias("total_sum"),
    )


def build_daily_summary(bronze: Table, summary: Table) -> None:
    """Rebuild the full daily summary, which :func:`refresh_daily_summary` can then update incrementally."""
    null_ts = lit(None).cast("timestamp_ntz")
    totals = compute_daily_totals(bronze.rows())
    summary.replace_all(
        totals.withColumns(
            {"previous_count": col("trip_count"), "refreshed_at": null_ts}
        )
    )


def refresh_daily_summary(
    bronze: Table, summary: Table, days: Collection[date | None], loaded_at: datetime
) -> None:
    """Recompute the days affected by a load. No other partitions are read from either table.

    ``previous_count`` holds each day's trip count from before that load, even if the refresh is rerun.
    """
    load_ts = timestamp_literal(loaded_at)
    previous_count = when(
        col("refreshed_at") == load_ts, col("previous_count")
    ).otherwise(col("trip_count"))
    with summary.writing():
        previous_df = summary.rows(days).select(
            "pickup_day", previous_count.alias("previous_count")
        )
        totals = join_on(
            compute_daily_totals(bronze.rows(days)), previous_df, ["pickup_day"], "left"
        )
        summary.replace_partitions(
            totals.fillna(0, ["previous_count"]).withColumn("refreshed_at", load_ts),
            days,
        )


def zone_hourly(trips_df: DataFrame) -> DataFrame:
    """Compute demand and revenue per pickup zone and hour. The rolling 24-hour window uses hourly totals, not trips."""
    hourly_df = (
        trips.filter_known_pickups(trips_df)
        .groupBy(
            "pu_location_id", hour_start(col("pickup_datetime")).alias("hour_start")
        )
        .agg(
            count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passenger_sum"),
            finite_sum("total_amount").alias("total_sum"),
        )
    )
    window = Window.partitionBy("pu_location_id").orderBy(
        epoch_micros(col("hour_start"))
    )
    return hourly_df.withColumn(
        "trips_24h",
        F.sum("trip_count").over(window.rangeBetween(-23 * MICROS_PER_HOUR, 0)),
    )


def compute_top_routes(trips_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each pickup zone's busiest destinations, with their share of its trips and exact median duration."""
    route_trips = trips.filter_known_routes(trips_df)
    duration_seconds = trips.duration_seconds()
    route_counts = route_trips.groupBy(*trips.ROUTE_COLUMNS).agg(
        count("*").alias("trip_count")
    )
    zone_counts = route_counts.groupBy("pu_location_id").agg(
        F.sum("trip_count").alias("zone_trips")
    )
    rank = row_number().over(
        Window.partitionBy("pu_location_id").orderBy(
            desc("trip_count"), "do_location_id"
        )
    )
    ranked_routes = route_counts.withColumn("route_rank", rank).filter(
        col("route_rank") <= top_n
    )
    top_routes = keep(ranked_routes.join(zone_counts, "pu_location_id"))
    top_route_trips = route_trips.filter(duration_seconds > 0).join(
        top_routes, list(trips.ROUTE_COLUMNS), "left_semi"
    )
    medians = (
        quantiles.cumulative_distribution(
            top_route_trips, trips.ROUTE_COLUMNS, duration_seconds
        )
        .groupBy(*trips.ROUTE_COLUMNS)
        .agg(quantiles.median().alias("median"))
    )
    return top_routes.join(medians, list(trips.ROUTE_COLUMNS), "left").select(
        "pu_location_id",
        "route_rank",
        "do_location_id",
        "trip_count",
        (col("trip_count") / col("zone_trips")).alias("trip_share"),
        col("median").alias("median_seconds"),
    )


def compute_revenue_rollup(trips_df: DataFrame) -> DataFrame:
    """Roll up revenue and refunds by week, vendor and payment type.

    ``detail_level`` distinguishes subtotals from groups with null keys.
    """
    dimensions = ("week_start", "vendor_id", "payment_type")
    total_amount = finite_or_null("total_amount")
    measures = {
        "charged_sum": when(total_amount > 0, total_amount),
        "refunded_sum": when(total_amount < 0, -total_amount),
        "tip_sum": finite_or_null("tip_amount"),
    }
    # Pre-aggregate at the finest grain so the rollup expands groups rather than individual trips.
    detail_df = (
        trips_df.withColumn(
            "week_start", date_sub(trips.pickup_day(), weekday(trips.pickup_day()))
        )
        .groupBy(*dimensions)
        .agg(
            count("*").alias("trip_count"),
            *[sum_or_zero(value).alias(name) for name, value in measures.items()],
        )
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("trip_count", *measures)
    ]
    detail_level = (len(dimensions) - bit_count(grouping_id())).alias("detail_level")
    subtotals = detail_df.groupingSets(
        [dimensions[:depth] for depth in (3, 2, 1)], *dimensions
    ).agg(detail_level, *sums)
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no trips.
    grand_total = detail_df.agg(lit(0).alias("detail_level"), *sums)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "detail_level", *dimensions, "trip_count", *measures
    )
