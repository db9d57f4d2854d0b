"""Exact order statistics for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single buffer. This module keeps them as rows and uses
a cumulative count to find the value at a given rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from quayside.functions.numbers import floor_div
from quayside.operators import ordered

_BUCKETS_PER_LOG_UNIT = 1024


def add_aggregates_by_value(
    df: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, ordered.OrderedAggregate],
    overall: Mapping[str, ordered.OrderedAggregate],
) -> DataFrame:
    """Add aggregates ordered by ``value`` (finite and distinct), using log-scale buckets of 0.1% relative width."""
    bucket = signum("value") * floor(log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.withColumn("_band", bucket.cast("int"))
    return ordered.add_ordered_aggregates(
        bucketed_df, keys, ["_band", "value"], before=before, overall=overall
    ).drop("_band")


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct non-null values, with their row counts in ``rows_at``."""
    counts = df.groupBy(*keys, value.alias("value")).agg(count(value).alias("rows_at"))
    return counts.filter("rows_at > 0")


def add_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's ``rows_below`` and its group's ``rows_total`` to the output of :func:`value_counts`."""
    count_sum = ordered.total(col("rows_at"))
    return add_aggregates_by_value(
        counts,
        keys,
        before={"rows_below": count_sum},
        overall={"rows_total": count_sum},
    )


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute each group's cumulative distribution of ``value``, for use with the aggregates below."""
    return add_cumulative_counts(value_counts(df, keys, value), keys)


def value_at(rank: Column) -> Column:
    """Aggregate a :func:`cumulative_distribution` to the value at a 1-based rank in ascending order."""
    return F.min(when(col("rows_below") + col("rows_at") >= rank, col("value")))


def percentile(percent: int) -> Column:
    """Aggregate a :func:`cumulative_distribution` to the nearest-rank percentile."""
    return value_at(floor_div(col("rows_total") * percent + 99, 100))


def median() -> Column:
    """Aggregate a :func:`cumulative_distribution` to its median, averaging the two middle values for even counts."""
    return (percentile(50) + value_at(floor_div(col("rows_total"), 2) + 1)) / 2
