"""Load reconciliation, late-arrival reporting and bronze table audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from quayside import trips
from quayside.functions.numbers import is_finite
from quayside.operators.cleaning import is_missing_required
from quayside.operators.keys import has_null

BALANCE_TOLERANCE = 0.005


def reconcile_load(raw_trips: DataFrame, bronze_trips: DataFrame) -> DataFrame:
    """Count the rows a load would filter, deduplicate, update and insert for each upload.

    The result includes a grand total row with a null ``upload_id``.
    """
    input_counts = raw_trips.groupBy("upload_id").agg(
        count("*").alias("read"),
        count_if(is_missing_required(trips.COLUMN_RULES)).alias("filtered"),
    )
    bronze_keys = bronze_trips.select(*trips.KEY_COLUMNS, lit(True).alias("is_stored"))
    upsert_counts = (
        trips.cleaned(raw_trips, columns=trips.KEY_COLUMNS)
        .unionByName(bronze_keys, allowMissingColumns=True)
        .groupBy(*trips.KEY_COLUMNS)
        .agg(
            max_by("upload_id", struct(*trips.ARRIVAL_ORDER)).alias("upload_id"),
            F.max("is_stored").alias("is_stored"),
        )
        .filter(isnotnull("upload_id"))
        .groupBy("upload_id")
        .agg(
            count("is_stored").alias("updating"),
            count_if(isnull("is_stored")).alias("inserted"),
        )
    )
    count_dfs = [
        input_counts,
        upsert_counts,
        bronze_trips.agg(count("*").alias("stored")),
    ]
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), count_dfs
    ).fillna(0)
    rollup_key = explode(array_distinct(array("upload_id", lit(None))))
    return (
        counts.withColumn("upload_id", rollup_key)
        .groupBy("upload_id")
        .agg(*[F.sum(name).alias(name) for name in counts.drop("upload_id").columns])
        .selectExpr(
            "upload_id",
            "read AS rows_read",
            "filtered AS rows_filtered",
            "read - filtered - updating - inserted AS rows_duplicate",
            "updating AS rows_updating",
            "inserted AS rows_inserted",
            "IF(upload_id IS NULL, stored + inserted, NULL) AS table_rows",
        )
    )


def summarize_late_arrivals(raw_trips: DataFrame, bronze_trips: DataFrame) -> DataFrame:
    """Summarize row counts and lateness by landing and pickup date, with each pickup date's bronze row count."""
    arrivals = (
        trips.cleaned(raw_trips, columns=["pickup_datetime"])
        .groupBy(trips.landing_day(), trips.pickup_day())
        .agg(
            count("pickup_datetime").alias("row_count"),
            count_distinct("upload_id").alias("upload_count"),
        )
        .filter("row_count > 0")
    )
    bronze_counts = bronze_trips.groupBy(trips.pickup_day()).agg(
        count("*").alias("stored_rows")
    )
    day_window = Window.partitionBy("pickup_day")
    cumulative_share = F.sum("row_count").over(
        day_window.orderBy("landing_day")
    ) / F.sum("row_count").over(day_window)
    return arrivals.join(bronze_counts, "pickup_day", "left").select(
        "landing_day",
        "pickup_day",
        datediff("landing_day", "pickup_day").alias("days_late"),
        "row_count",
        "upload_count",
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        cumulative_share.alias("arrived_share"),
    )


def table_audit(bronze_trips: DataFrame) -> DataFrame:
    """Compute data quality metrics per pickup date.

    Reports the latest load time and counts of rows, distinct keys, null keys, defaulted codes and totals that
    differ from the sum of their charges.
    """
    code_columns = [rule.target for rule in trips.COLUMN_RULES if rule.if_absent == -1]
    expected_total = sum(
        col(name).cast("double")
        for name in trips.AMOUNT_COLUMNS
        if name != "total_amount"
    )
    is_unbalanced = is_finite(*trips.AMOUNT_COLUMNS) & (
        F.abs(col("total_amount") - expected_total) > BALANCE_TOLERANCE
    )
    return bronze_trips.groupBy(trips.pickup_day()).agg(
        count("*").alias("row_count"),
        count_distinct(struct(*trips.KEY_COLUMNS)).alias("distinct_keys"),
        count_if(has_null(trips.KEY_COLUMNS)).alias("null_key_rows"),
        count_if(array_contains(array(*code_columns), -1)).alias("default_code_rows"),
        count_if(is_unbalanced).alias("unbalanced_rows"),
        F.max("ingestion_timestamp").alias("last_loaded_at"),
    )
