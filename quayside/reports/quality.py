"""Data quality reports on raw values that cleaning would drop or replace, and on fare distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from quayside import trips
from quayside.functions.numbers import finite_or_null, is_finite_sql
from quayside.operators import ordered, quantiles
from quayside.operators.cleaning import (
    ColumnRule,
    is_missing_required,
    with_parsed_values,
)
from quayside.operators.keys import join_on
from quayside.scratch import keep


def _is_unparseable(rule: ColumnRule) -> Column:
    """Check whether the raw value is non-null but cannot be parsed as the target type."""
    return isnotnull(rule.source) & isnull(rule.reading)


def find_invalid_values(raw_trips: DataFrame) -> DataFrame:
    """Return one row per missing timestamp, unparseable value or disallowed negative.

    Each row gives the value's location and whether it causes the record to be dropped or invalidates its key.
    """

    def build_violation(rule: ColumnRule) -> Column:
        violation_type = when(_is_unparseable(rule), "junk")
        if rule.required:
            violation_type = violation_type.when(isnull(rule.source), "missing_time")
        if rule.non_negative:
            violation_type = violation_type.when(col(rule.reading) < 0, "negative")
        invalidates_key = (
            _is_unparseable(rule) if rule.target in trips.KEY_COLUMNS else lit(False)
        )
        details = struct(
            lit(rule.source).alias("column_name"),
            col(rule.source).alias("raw_value"),
            violation_type.alias("fault"),
            invalidates_key.alias("breaks_key"),
        )
        return when(violation_type.isNotNull(), details)

    violations = array(
        *[
            build_violation(rule)
            for rule in trips.COLUMN_RULES
            if rule.data_type != "string"
        ]
    )
    return (
        with_parsed_values(raw_trips, trips.COLUMN_RULES)
        .select(
            *trips.ARRIVAL_ORDER,
            is_missing_required(trips.COLUMN_RULES).alias("row_dropped"),
            inline(violations),
        )
        .filter(isnotnull("fault"))
        .select(
            *trips.ARRIVAL_ORDER,
            "column_name",
            "raw_value",
            "fault",
            "row_dropped",
            "breaks_key",
        )
    )


def profile_column_quality(raw_trips: DataFrame) -> DataFrame:
    """Compute null, invalid and negative counts and min/max values per upload and raw column."""

    def build_stats_sql(rule: ColumnRule) -> str:
        raw_col, parsed_col = rule.source, rule.reading
        valid_count = (
            f"count_if({parsed_col} IN {rule.expected})"
            if rule.expected
            else f"count({parsed_col})"
        )
        negative_count = "0L"
        min_value = "NULL"
        max_value = "NULL"
        if rule.is_numeric:
            negative_count = f"count_if({parsed_col} < 0)"
            finite_value = f"IF({is_finite_sql(parsed_col)}, {parsed_col}, NULL)"
            min_value = f"min({finite_value})"
            max_value = f"max({finite_value})"
        return f"""struct(
            '{raw_col}' AS column_name, count(*) AS row_count, count(*) - count({raw_col}) AS null_count,
            count({raw_col}) - {valid_count} AS junk_count, {negative_count} AS negative_count,
            double({min_value}) AS min_value, double({max_value}) AS max_value
        )"""

    column_stats = expr(
        f"array({', '.join(map(build_stats_sql, trips.COLUMN_RULES))})"
    ).alias("columns")
    return (
        with_parsed_values(raw_trips, trips.COLUMN_RULES)
        .groupBy("upload_id")
        .agg(column_stats)
        .select("upload_id", inline("columns"))
    )


def compute_fare_drift(raw_trips: DataFrame, bronze_trips: DataFrame) -> DataFrame:
    """Compute each upload's median fare and Kolmogorov-Smirnov distance from the bronze fare distribution.

    The largest CDF difference occurs at or just below one of the upload's fares, so the baseline CDF is evaluated
    once per distinct fare and joined by value. This avoids a cross join with every upload.
    """
    fare = finite_or_null("fare_amount")
    upload_fare_counts = keep(
        quantiles.value_counts(trips.cleaned(raw_trips), ["upload_id"], fare)
    )
    baseline_counts = (
        quantiles.value_counts(bronze_trips, [], fare)
        .unionByName(upload_fare_counts.select("value", lit(0).alias("rows_at")))
        .groupBy("value")
        .agg(F.sum("rows_at").alias("stored_at"))
    )
    count_sum = ordered.total(col("stored_at"))
    baseline = quantiles.add_aggregates_by_value(
        baseline_counts, [], {"stored_below": count_sum}, {"stored_total": count_sum}
    )

    def cdf_distance(upload_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            upload_count / col("rows_total")
            - try_divide(baseline_count, col("stored_total"))
        )

    distance_below = cdf_distance(col("rows_below"), col("stored_below"))
    distance_at = cdf_distance(
        col("rows_below") + col("rows_at"), col("stored_below") + col("stored_at")
    )
    return (
        join_on(
            quantiles.add_cumulative_counts(upload_fare_counts, ["upload_id"]),
            baseline,
            ["value"],
        )
        .groupBy("upload_id")
        .agg(
            F.sum("rows_at").alias("fare_count"),
            quantiles.percentile(50).alias("median_fare"),
            F.max(greatest(distance_below, distance_at)).alias("fare_shift"),
        )
    )
