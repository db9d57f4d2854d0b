"""DataFrame upserts for storage backends that do not support ``MERGE INTO``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    first,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from quayside.operators.keys import has_null, join_on


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging changes, at most one per key, into a target table.

    keys: the merge key columns.
    null_safe: whether null key values match each other. If not, changes with a null key are inserted on every merge.
    newer_by: if set, a change replaces a target row only if it is at least as recent according to these columns.
    delete_flag: a boolean column in the changes; when true, the matching target rows are deleted instead.
    insert_only: leave target rows unchanged and skip changes that match one.
    """

    keys: Sequence[str]
    null_safe: bool = True
    newer_by: Sequence[str] = ()
    delete_flag: str | None = None
    insert_only: bool = False

    def insertable(self, changes: DataFrame) -> DataFrame:
        """Filter out deletes and drop the delete flag column."""
        return (
            changes.filter(~col(self.delete_flag)).drop(self.delete_flag)
            if self.delete_flag
            else changes
        )

    def can_match(self) -> Column:
        """Return whether a row's key can match: always if null-safe, otherwise only if it contains no nulls."""
        return lit(True) if self.null_safe else ~has_null(self.keys)


def update_matched(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the target rows with matching changes applied to all columns. Duplicate rows are preserved."""
    change_structs = changes.selectExpr(*rule.keys, "struct(*) AS _change")
    joined = join_on(
        target, change_structs, rule.keys, "left", null_safe=rule.null_safe
    )
    return _apply_changes(joined, target.columns, rule)


def find_matched_partitions(
    changes: DataFrame, target: DataFrame, rule: MergeRule, partition: str
) -> DataFrame:
    """Return partitions with a matched key, and their maximum rows per key as ``most_stored`` and ``most_changes``.

    Only a 64-bit hash of each key is shuffled. A collision can add a partition or inflate a count, never hide a match.
    """
    key_hash = xxhash64(*rule.keys, *map(isnull, rule.keys)).alias("_key")
    hashes = [
        df.filter(rule.can_match()).select(partition, key_hash)
        for df in (target, changes)
    ]
    counts = [
        count_if(~col("_is_change")).alias("_stored"),
        count_if("_is_change").alias("_changes"),
    ]
    key_counts = (
        _union_stored_and_changes(*hashes).groupBy(partition, "_key").agg(*counts)
    )
    partitions = key_counts.groupBy(partition).agg(
        F.max("_stored").alias("most_stored"),
        F.max("_changes").alias("most_changes"),
        bool_or(least("_stored", "_changes") > 0).alias("_matched"),
    )
    return partitions.filter("_matched").drop("_matched")


def get_unmatched_changes(
    target: DataFrame, changes: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the changes that match no target row, excluding deletes."""
    target_keys = target.select(*rule.keys).distinct()
    unmatched = join_on(
        rule.insertable(changes),
        target_keys,
        rule.keys,
        "left_anti",
        null_safe=rule.null_safe,
    )
    return unmatched.select(target.columns)


def merge(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the result of upserting ``changes`` into ``target``.

    Uses a left join and an anti join instead of a full outer join, which Spark can neither broadcast when there
    are few changes nor split when a target key is skewed.
    """
    updated = target if rule.insert_only else update_matched(target, changes, rule)
    return updated.unionByName(get_unmatched_changes(target, changes, rule))


def merge_sorted(
    target: DataFrame, changes: DataFrame, rule: MergeRule, partition: str
) -> DataFrame:
    """Upsert like :func:`merge` in a single shuffle, returning rows sorted by partition and key, ready to write.

    A large partition is split across tasks, but rows with the same key are not, so use :func:`merge` for hot keys.
    """
    sort_cols = list(dict.fromkeys([partition, *rule.keys]))
    is_change = col("_is_change")
    key_window = Window.partitionBy(*sort_cols)
    change_struct = struct(*[f"`{name}`" for name in changes.columns])
    is_applicable = is_change & rule.can_match() & lit(not rule.insert_only)
    change = first(when(is_applicable, change_struct), ignorenulls=True).over(
        key_window
    )
    is_insert = ~rule.can_match() | bool_and(is_change).over(key_window)
    if rule.delete_flag:
        is_insert &= ~col(rule.delete_flag)
    # Sort explicitly: the window's own sort would run after the struct is built and so buffer every change twice.
    sorted_df = (
        _union_stored_and_changes(target, changes)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    with_changes = sorted_df.withColumns(
        {"_change": when(~is_change, change), "_stays": ~is_change | is_insert}
    )
    value_cols = [name for name in target.columns if name != partition]
    return _apply_changes(
        with_changes.filter("_stays"), value_cols, rule, unchanged=[partition]
    )


def preview_merge(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Dry-run a merge, adding ``change_type``, ``stored_rows`` and ``changed_columns`` to each change.

    Target rows are first aggregated per key to each column's min, max and non-null count. They all equal a new value
    if and only if the min and max do and no nulls are mixed in, so the join stays one-to-one despite duplicates.
    """
    target_stats = target.groupBy(*keys).agg(
        count("*").alias("stored_rows"),
        *[
            struct(
                F.min(name).alias("low"),
                F.max(name).alias("high"),
                count(name).alias("filled"),
            ).alias(f"_stored_{name}")
            for name in compare_cols
        ],
    )

    def has_changed(name: str) -> Column:
        stats = col(f"_stored_{name}")
        value = col(name)
        all_or_none_null = stats["filled"].isin(0, col("stored_rows"))
        return ~(
            all_or_none_null
            & stats["low"].eqNullSafe(value)
            & stats["high"].eqNullSafe(value)
        )

    is_insert = isnull("stored_rows")
    changed_cols = when(
        ~is_insert,
        concat_ws(",", *[when(has_changed(name), name) for name in compare_cols]),
    )
    change_type = (
        when(is_insert, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return (
        join_on(changes, target_stats, keys, "left")
        .withColumn("changed_columns", changed_cols)
        .select(
            *changes.columns,
            change_type.alias("change_type"),
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
            "changed_columns",
        )
    )


def _union_stored_and_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    flagged_changes = changes.withColumn("_is_change", lit(True))
    return target.withColumn("_is_change", lit(False)).unionByName(
        flagged_changes, allowMissingColumns=True
    )


def _apply_changes(
    df: DataFrame,
    columns: Sequence[str],
    rule: MergeRule,
    unchanged: Sequence[str] = (),
) -> DataFrame:
    """Update or delete each row according to its ``_change`` struct, if present."""
    change = col("_change")
    should_apply = change.isNotNull()
    if rule.newer_by:
        should_apply &= struct(
            *[change[name].alias(name) for name in rule.newer_by]
        ) >= struct(*rule.newer_by)
    if rule.delete_flag:
        df = df.filter(~(should_apply & change[rule.delete_flag]))
    update_exprs = [
        f"IF(_applies, _change.`{name}`, `{name}`) AS `{name}`" for name in columns
    ]
    return df.withColumn("_applies", should_apply).selectExpr(
        *update_exprs, *[f"`{name}`" for name in unchanged]
    )
