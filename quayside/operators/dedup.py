"""Deduplicate, rank and build SCD Type 2 history by key. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from quayside.frames import get_parallelism
from quayside.operators import ordered
from quayside.scratch import keep

HOT_KEY_ROWS = 50_000
_NUM_KEY_BUCKETS = 65_536


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with any extra aggregate columns appended.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest"), *aggregates
    )
    output_cols = [name if name in keys else f"_latest.`{name}`" for name in df.columns]
    return grouped.select(*output_cols, *grouped.columns[len(keys) + 1 :])


def latest_per_high_cardinality_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, for mostly unique keys. An extra scan of the keys detects hot ones.

    On such data, partial aggregation removes few rows but sorts each task's entire input, which spills and separates
    adjacent rows that would compress well. Only hot keys are therefore pre-aggregated; other rows are shuffled as is.
    """
    is_hot = _build_hot_key_filter(df, keys, hot_key_rows)
    if is_hot is None:
        return latest_per_key(df.repartition(*keys), keys, order_by, *aggregates)
    non_hot_result = latest_per_key(
        df.filter(~is_hot).repartition(*keys), keys, order_by, *aggregates
    )
    return non_hot_result.unionByName(
        latest_per_key(df.filter(is_hot), keys, order_by, *aggregates)
    )


def rank_newest_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segments: Sequence[Column],
    latest_cols: Sequence[str] = (),
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``row_num`` (1 for a key's latest row), ``copies`` (rows per key) and ``kept_<name>`` from the latest row.

    ``segments`` are range buckets of ``order_by``, coarsest first, used to split a hot key across tasks.
    """
    overall = {"copies": ordered.count()} | {
        f"kept_{name}": ordered.first(col(name)) for name in latest_cols
    }

    def rank(subset: DataFrame, levels: list[str]) -> DataFrame:
        ranked = ordered.add_ordered_aggregates(
            subset,
            ["_key"],
            levels,
            before={"row_num": ordered.count()},
            overall=overall,
            descending=True,
        )
        return ranked.withColumn("row_num", col("row_num") + 1)

    return _apply_skew_aware_window(df, keys, order_by, segments, rank, hot_key_rows)


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segments: Sequence[Column],
    tracked_cols: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """The rows whose ``tracked`` columns differ from the key's previous row, as a type 2 history.

    Adds ``version_no``, ``valid_from`` (the first order column) and ``valid_to``, which is null while current.
    """
    values = struct(*tracked_cols)
    valid_from = col(order_by[0])

    def build_versions(subset: DataFrame, levels: list[str]) -> DataFrame:
        lagged = ordered.add_ordered_aggregates(
            subset, ["_key"], levels, before={"_previous": ordered.last(values)}
        )
        changed = lagged.filter(~col("_previous").eqNullSafe(values)).drop("_previous")
        end_dated = ordered.add_ordered_aggregates(
            changed,
            ["_key"],
            levels,
            before={"valid_to": ordered.last(valid_from), "_later": ordered.count()},
            overall={"_versions": ordered.count()},
            descending=True,
        )
        history = end_dated.withColumns(
            {"version_no": col("_versions") - col("_later"), "valid_from": valid_from}
        )
        return history.drop("_versions", "_later")

    return _apply_skew_aware_window(
        df, keys, order_by, segments, build_versions, hot_key_rows
    )


def _build_hot_key_filter(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int
) -> Column | None:
    """Return a predicate matching all hot-key rows, with possible false positives, or None if no key is hot.

    Rows are counted in a fixed number of hash buckets, which bounds the data collected to the driver.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_KEY_BUCKETS))
    large_buckets = (
        df.groupBy(bucket).count().filter(col("count") > hot_key_rows).collect()
    )
    uniform_size = sum(size for _, size in large_buckets) / _NUM_KEY_BUCKETS
    hot_buckets = [
        bucket_id for bucket_id, size in large_buckets if size > 2 * uniform_size
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _apply_skew_aware_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segments: Sequence[Column],
    operation: Callable[[DataFrame, list[str]], DataFrame],
    hot_key_rows: int,
) -> DataFrame:
    """Apply an ordered operation per segment for hot keys and over a single window for all other keys.

    Most keys have only a row or two, so aggregating their segments would just copy them. Both paths are equivalent.
    """
    struct_cols = {"_key": struct(*keys), "_position": struct(*order_by)}
    is_hot = _build_hot_key_filter(df, keys, hot_key_rows)
    if is_hot is None:
        return operation(df.withColumns(struct_cols), ["_position"]).drop(*struct_cols)

    materialized = keep(df).withColumns(struct_cols)
    levels = {f"_segment_{level}": segment for level, segment in enumerate(segments)}
    # A hot key's rows compress so well that AQE would otherwise coalesce them back into one partition.
    hot_rows = (
        materialized.filter(is_hot)
        .withColumns(levels)
        .repartition(get_parallelism(df.sparkSession), "_key", *levels)
    )
    hot_result = operation(hot_rows, [*levels, "_position"]).drop(*levels)
    return (
        operation(materialized.filter(~is_hot), ["_position"])
        .unionByName(hot_result)
        .drop(*struct_cols)
    )
