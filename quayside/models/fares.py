"""Fit tariffs to stored trips and detect fare outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from quayside import trips
from quayside.functions.numbers import finite_or_null
from quayside.operators.keys import join_on

MIN_TRIPS = 30
_COLLINEARITY_TOLERANCE = 1e-10


def is_plausible_distance() -> Column:
    """Return whether the trip distance is greater than 0 and at most 100 miles."""
    return (col("trip_distance") > 0) & (col("trip_distance") <= 100)


def plausible_seconds() -> Column:
    """Return the trip duration in seconds if it is between one minute and three hours, otherwise null."""
    seconds = trips.duration_seconds()
    return when(seconds.between(60, 3 * 3600), seconds)


def fit_tariffs(trips_df: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Return the least-squares base fare, per-mile rate and per-minute rate for each rate code, with the RMSE.

    A single aggregation computes the covariances for all tariffs, and the normal equations are solved per row.
    A predictor that is constant or collinear with the other gets a coefficient of 0.
    """

    def slope_on_miles(covariance: Column) -> Column:
        return coalesce(try_divide(covariance, var_pop("miles")), lit(0.0))

    cov_miles_minutes, cov_fare_miles, cov_fare_minutes = (
        covar_pop(*pair)
        for pair in (("miles", "minutes"), ("miles", "fare"), ("minutes", "fare"))
    )
    partial_var = (
        var_pop("minutes") - slope_on_miles(cov_miles_minutes) * cov_miles_minutes
    )
    per_minute = when(
        partial_var > _COLLINEARITY_TOLERANCE * var_pop("minutes"),
        (cov_fare_minutes - slope_on_miles(cov_miles_minutes) * cov_fare_miles)
        / partial_var,
    ).otherwise(0.0)
    per_mile = slope_on_miles(cov_fare_miles - per_minute * cov_miles_minutes)
    residual_var = (
        var_pop("fare") - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        _filter_metered_trips(trips_df)
        .groupBy("rate_code_id")
        .agg(
            count("*").alias("trip_count"),
            (avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(greatest(residual_var, lit(0.0))).alias("rmse"),
        )
        .filter(col("trip_count") >= min_trips)
    )


def find_fare_outliers(
    new_trips: DataFrame, tariffs: DataFrame, tolerance: float = 6.0
) -> DataFrame:
    """Return trips whose fare deviates from the expected fare by more than ``max(tolerance * rmse, 1)``."""
    expected_fare = expr("base_fare + per_mile * miles + per_minute * minutes")
    return (
        join_on(_filter_metered_trips(new_trips), tariffs, ["rate_code_id"])
        .filter(
            F.abs(col("fare") - expected_fare)
            > greatest(tolerance * col("rmse"), lit(1.0))
        )
        .select(*new_trips.columns, expected_fare.alias("expected_fare"))
    )


def _filter_metered_trips(trips_df: DataFrame) -> DataFrame:
    """Add ``fare``, ``miles`` and ``minutes``, keeping trips with a known tariff and plausible values for all three."""
    measures = {
        "miles": when(is_plausible_distance(), col("trip_distance").cast("double")),
        "minutes": plausible_seconds() / 60,
        "fare": finite_or_null("fare_amount").cast("double"),
    }
    return trips_df.withColumns(measures).filter(
        "rate_code_id > 0 AND fare > 0 AND miles > 0 AND minutes > 0"
    )
