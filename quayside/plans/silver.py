"""Build the silver table from the bronze trips that pass data quality checks."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from quayside import trips
from quayside.functions.numbers import is_finite
from quayside.operators.keys import has_null
from quayside.sources.table import Table


def failed_check() -> Column:
    """Return the name of the first data quality check that a bronze row fails, or null if all pass."""
    return (
        when(has_null(trips.KEY_COLUMNS), "null_key")
        .when(
            col("dropoff_datetime") <= col("pickup_datetime"),
            "dropoff_not_after_pickup",
        )
        .when(
            ~is_finite("trip_distance", *trips.AMOUNT_COLUMNS).eqNullSafe(True),
            "not_finite",
        )
    )


def promote_to_silver(
    bronze_df: DataFrame,
    silver_table: Table,
    quarantine_table: Table,
    days: Collection[date | None] | None = None,
) -> None:
    """Write valid bronze rows to the silver table, adding duration and speed, and quarantine the rest.

    Both tables are overwritten, so reruns add no duplicates. If ``bronze_df`` covers only some days, such as those in
    a load report, pass them as ``days`` to overwrite only those partitions.
    """
    checked_df = bronze_df.withColumn("failed_check", failed_check())
    valid_df = checked_df.filter(isnull("failed_check")).select(
        *bronze_df.columns,
        trips.duration_seconds().alias("duration_seconds"),
        (col("trip_distance").cast("double") * 3600 / trips.duration_seconds()).alias(
            "speed_mph"
        ),
    )
    for table, output_df in (
        (silver_table, valid_df),
        (quarantine_table, checked_df.filter(isnotnull("failed_check"))),
    ):
        if days is None:
            table.replace_all(output_df)
        else:
            table.replace_partitions(output_df, days)
