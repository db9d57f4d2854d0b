"""Running aggregates over ordered groups of any size.

A window over a whole group runs in a single task. To avoid that, each group is split into consecutive segments, a
window runs within each segment, and its result is combined with the aggregate of the preceding segments. That prefix
aggregate is computed recursively over the much smaller segment summaries. The input rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    min_by,
    shiftright,
)

from quayside.scratch import keep

SEGMENT_BITS = 13
RANGE_BITS = 30


@dataclass(frozen=True)
class OrderedAggregate:
    """An aggregate that can be computed per segment and combined in order."""

    value: Column
    over_window: Callable[[Column], Column]
    of_segment: Callable[[Column, Column, bool], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> OrderedAggregate:
    """Return an aggregate that sums ``value``, defaulting to 0 when there are no rows."""
    return OrderedAggregate(
        value,
        over_window=F.sum,
        of_segment=lambda values, order_col, descending: F.sum(values),
        combine=lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def count() -> OrderedAggregate:
    """Return an aggregate that counts rows."""
    return total(lit(1))


def greatest(value: Column) -> OrderedAggregate:
    """Return an aggregate for the maximum non-null value."""
    return OrderedAggregate(
        value, F.max, lambda values, order_col, descending: F.max(values), F.greatest
    )


def first(value: Column) -> OrderedAggregate:
    """Return an aggregate for the first row's value, which must not be null."""
    return OrderedAggregate(
        value,
        over_window=F.first,
        of_segment=lambda values, order_col, descending: (
            max_by if descending else min_by
        )(values, order_col),
        combine=coalesce,
    )


def last(value: Column) -> OrderedAggregate:
    """Return an aggregate for the last row's value, which must not be null."""
    return OrderedAggregate(
        value,
        over_window=F.last,
        of_segment=lambda values, order_col, descending: (
            min_by if descending else max_by
        )(values, order_col),
        combine=lambda left, right: coalesce(right, left),
    )


def add_ordered_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    before: Mapping[str, OrderedAggregate],
    overall: Mapping[str, OrderedAggregate] | None = None,
    descending: bool = False,
    keep_context: bool = False,
) -> DataFrame:
    """Add a column per aggregate, over the group's preceding rows (``before``) or all of its rows (``overall``).

    ``order_cols`` lists columns from coarse to fine. All but the last define segments, and should be chosen so that
    each level has bounded cardinality within its parent. Key and order columns must not be null (wrap nullable ones
    in a struct), and together they must uniquely identify a row.

    With ``keep_context``, the segment aggregates are materialized eagerly. This is worthwhile when the input is a
    plain scan and the result is used more than once.
    """
    overall = overall or {}
    *segment_cols, order_col = order_cols
    partition_cols = [*keys, *segment_cols]
    window = Window.partitionBy(*partition_cols).orderBy(
        desc(order_col) if descending else asc(order_col)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {
        name: agg.over_window(agg.value).over(preceding_window)
        for name, agg in before.items()
    }

    if not segment_cols:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: agg.combine(lit(None), running_cols[name])
                for name, agg in before.items()
            }
            | {
                name: agg.over_window(agg.value).over(full_window)
                for name, agg in overall.items()
            }
        )

    # The joins imply this filter. Applying it explicitly makes it identical at all levels, so they can share one scan.
    non_null_df = df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in partition_cols)
    )
    summaries = non_null_df.groupBy(*partition_cols).agg(
        *[
            agg.of_segment(agg.value, col(order_col), descending).alias(
                f"{name}_summary"
            )
            for name, agg in {**before, **overall}.items()
        ]
    )
    prefix_aggs = {
        f"{name}_carried": replace(agg, value=col(f"{name}_summary"))
        for name, agg in before.items()
    }
    overall_aggs = {
        name: replace(agg, value=col(f"{name}_summary"))
        for name, agg in overall.items()
    }
    context = add_ordered_aggregates(
        summaries,
        keys,
        segment_cols,
        before=prefix_aggs,
        overall=overall_aggs,
        descending=descending,
    )
    context = context.select(*partition_cols, *prefix_aggs, *overall_aggs)
    return (
        df.withColumns(running_cols)
        .join(keep(context) if keep_context else context, partition_cols, "left")
        .withColumns(
            {
                name: agg.combine(col(f"{name}_carried"), col(name))
                for name, agg in before.items()
            }
        )
        .drop(*prefix_aggs)
    )


def add_integer_segments(df: DataFrame, column: str) -> DataFrame:
    """Add the segment columns named by :func:`integer_order_columns`."""
    range_col, segment_col, _ = integer_order_columns(column)
    value = col(column).cast("bigint")
    return df.withColumns(
        {
            range_col: shiftright(value, RANGE_BITS),
            segment_col: shiftright(value, SEGMENT_BITS),
        }
    )


def integer_order_columns(column: str) -> list[str]:
    """Return the coarse-to-fine order columns for an integer column, with at most 8,192 values per segment."""
    return [f"{column}_range", f"{column}_segment", column]
