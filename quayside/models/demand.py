"""Forecast hourly pickups per zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
)

from quayside import trips
from quayside.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    add_hours,
    timestamp_literal,
)
from quayside.functions.numbers import floor_div
from quayside.scratch import keep

HOURS_PER_WEEK = 168
# Smoothing pseudo-count: the number of trips at which a zone's own profile has the same weight as the prior.
_PRIOR_TRIPS = 30


def forecast_week(
    stored_trips: DataFrame, week_start: datetime, history_weeks: int = 4
) -> DataFrame:
    """Return a week of hourly ``forecast_trips`` and ``actual_trips`` for each zone with a pickup before that week.

    Each zone's mean weekly volume is distributed using the citywide hour-of-week profile, then adjusted by the zone's
    own hour-of-day and hour-of-week seasonality in turn. Adjustments shrink towards the prior when trips are few.
    """
    start = timestamp_literal(week_start)
    hour_offset = floor_div(
        micros_between(start, col("pickup_datetime")), MICROS_PER_HOUR
    )
    counts = (
        trips.filter_known_pickups(stored_trips)
        .groupBy(
            "pu_location_id",
            pmod(hour_offset, lit(HOURS_PER_WEEK)).cast("int").alias("slot"),
        )
        .agg(
            count_if(hour_offset < 0).alias("earlier"),
            count_if(hour_offset.between(-history_weeks * HOURS_PER_WEEK, -1)).alias(
                "recent"
            ),
            count_if(hour_offset.between(0, HOURS_PER_WEEK - 1)).alias("actual_trips"),
        )
    )
    counts = keep(counts)
    city_counts = counts.groupBy("slot").agg(F.sum("recent").alias("city_recent"))
    grid = (
        counts.filter("earlier > 0")
        .select("pu_location_id")
        .distinct()
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .join(broadcast(city_counts), "slot", "left")
        .join(counts, ["pu_location_id", "slot"], "left")
        .fillna(0)
    )
    by_zone = Window.partitionBy("pu_location_id")
    by_zone_hour = Window.partitionBy("pu_location_id", col("slot") % 24)
    expected = col("expected")

    def scale_to_zone_total(weight: Column) -> Column:
        return coalesce(
            try_divide(
                weight * F.sum("recent").over(by_zone), F.sum(weight).over(by_zone)
            ),
            lit(0.0),
        )

    def adjust_expected(observed: Column, predicted: Column) -> Column:
        return expected * (observed + _PRIOR_TRIPS) / (predicted + _PRIOR_TRIPS)

    return (
        grid.withColumn("expected", scale_to_zone_total(col("city_recent") + 1))
        .withColumn(
            "expected",
            adjust_expected(
                F.sum("recent").over(by_zone_hour), F.sum(expected).over(by_zone_hour)
            ),
        )
        .withColumn("expected", adjust_expected(col("recent"), expected))
        .select(
            "pu_location_id",
            add_hours(start, col("slot")).alias("hour_start"),
            "actual_trips",
            (scale_to_zone_total(expected) / history_weeks).alias("forecast_trips"),
        )
    )
