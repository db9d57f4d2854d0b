"""Approximate statistics from fixed-size, mergeable sketches. Each needs one scan and shuffles only the sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from quayside import trips
from quayside.functions.numbers import is_finite

# 2**14 HyperLogLog registers take 8 KiB and give a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 2000
_COUNTERS_PER_FREQUENT_VALUE = 30


def build_daily_trip_sketches(raw_df: DataFrame) -> DataFrame:
    """Return each landing day's cleaned row count and an HLL sketch of its trip keys, to store and merge later."""
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    key_hash = xxhash64(*trips.KEY_COLUMNS, *map(isnull, trips.KEY_COLUMNS))
    return (
        trips.cleaned(raw_df, columns=trips.KEY_COLUMNS)
        .groupBy(trips.landing_day())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(key_hash, HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct trip counts from one sketch per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("landing_day"))
    return sketches.select(
        "landing_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_trips"),
        hll_sketch_estimate(cumulative_sketch).alias("trips_so_far"),
    )


def estimate_column_cardinality(raw_df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count for each landing day and raw column."""

    def summarize_column(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), HLL_PRECISION)
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("filled_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    daily_stats = raw_df.groupBy(trips.landing_day()).agg(
        array(*map(summarize_column, trips.RAW_COLUMNS)).alias("columns")
    )
    return daily_stats.select("landing_day", inline("columns"))


def estimate_amount_quantiles(trips_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the finite total amounts per pickup zone, with a rank error of at most 0.05%."""
    quantiles = percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(["p50", "p90", "p99"])
    ]
    trips_by_zone = trips_df.filter(is_finite("total_amount")).groupBy("pu_location_id")
    return trips_by_zone.agg(count("*").alias("trip_count"), *quantile_columns)


def find_frequent_values(raw_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find each raw column's values that occur in at least a ``min_support`` fraction of the rows.

    With this many counters the frequency error is well below a quarter of ``min_support``, so the threshold is set to
    three quarters of it. Values with a frequency below half of ``min_support`` are never returned.
    """
    num_counters = int(_COUNTERS_PER_FREQUENT_VALUE / min_support)
    top_k_aggs = [
        expr(f"approx_top_k({name}, {num_counters}, {num_counters})").alias(name)
        for name in trips.RAW_COLUMNS
    ]
    return (
        raw_df.agg(count("*").alias("all_rows"), *top_k_aggs)
        .unpivot("all_rows", list(trips.RAW_COLUMNS), "column_name", "top")
        .select(
            "all_rows",
            "column_name",
            inline("top").alias("raw_value", "count_estimate"),
        )
        .filter(
            isnotnull("raw_value")
            & (col("count_estimate") >= 0.75 * min_support * col("all_rows"))
        )
        .drop("all_rows")
    )
