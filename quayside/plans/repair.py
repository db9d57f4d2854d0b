"""Repair jobs for the bronze table. Each rewrites only the affected partitions and is safe to rerun."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from quayside import trips
from quayside.errors import InputError
from quayside.operators.dedup import latest_per_key
from quayside.operators.keys import has_null, join_on
from quayside.operators.merge import MergeRule, update_matched
from quayside.scratch import Scratch, keep
from quayside.sources.table import Table

log = logging.getLogger(__name__)


def remove_null_key_duplicates(table: Table) -> int:
    """Deduplicate trips that have a null key column and return the number of rows removed.

    Merges that are not null-safe reinsert these trips on every load. The most recently ingested row is kept, with
    the value columns as tiebreakers.
    """
    has_null_key = has_null(trips.KEY_COLUMNS)
    with table.writing():
        duplicates_df = (
            table.read()
            .filter(has_null_key)
            .groupBy("pickup_day", *trips.KEY_COLUMNS)
            .count()
            .filter("count > 1")
        )
        duplicates_by_day = dict(
            duplicates_df.groupBy("pickup_day").agg(F.sum(col("count") - 1)).collect()
        )
        existing_df = table.rows(duplicates_by_day.keys())
        deduplicated_df = latest_per_key(
            existing_df.filter(has_null_key),
            trips.KEY_COLUMNS,
            ["ingestion_timestamp", *trips.VALUE_COLUMNS],
        )
        table.replace_partitions(
            existing_df.filter(~has_null_key).unionByName(deduplicated_df),
            duplicates_by_day.keys(),
        )
    removed_count = sum(duplicates_by_day.values())
    log.info(
        "removed %d surplus rows from %d days of %s",
        removed_count,
        len(duplicates_by_day),
        table.name,
    )
    return removed_count


def backfill_days(
    raw_df: DataFrame,
    table: Table,
    first_day: date,
    last_day: date,
    loaded_at: datetime,
    order_by: tuple[str, ...] = trips.ARRIVAL_ORDER,
) -> None:
    """Rebuild the pickup day partitions from ``first_day`` to ``last_day``, inclusive, from the raw records.

    Days with no raw records are cleared. Lineage columns are persisted if present.
    """
    lineage_columns = _get_lineage_columns(raw_df)
    cleaned_df = trips.cleaned(
        raw_df, list(dict.fromkeys([*order_by, *lineage_columns]))
    )
    latest_df = latest_per_key(
        cleaned_df.filter(trips.pickup_day().between(first_day, last_day)),
        trips.KEY_COLUMNS,
        order_by,
    )
    with Scratch(table.spark) as scratch, table.writing():
        backfill_df = scratch.keep(
            trips.with_ingestion_timestamp(latest_df, loaded_at).select(
                *trips.BRONZE_COLUMNS, *lineage_columns
            )
        )
        affected_days = set(table.partitioning.values_in(backfill_df))
        if table.exists():
            table.add_columns(backfill_df.schema)
            existing_df = table.read().filter(
                col("pickup_day").between(first_day, last_day)
            )
            affected_days |= set(table.partitioning.values_in(existing_df))
        table.replace_partitions(table.padded(backfill_df), affected_days)


def roll_back_upload(
    upload_id: str,
    raw_df: DataFrame,
    pre_load_df: DataFrame | None,
    table: Table,
    loaded_at: datetime,
) -> DataFrame:
    """Roll back one upload from a load of ``raw_df`` and return the ``remedy`` for each trip sourced from it.

    Each trip is restored from its latest record in another upload (``restore_raw``), falling back to its rows in
    ``pre_load_df`` (``restore_stored``), and is otherwise deleted (``delete``). Without ``pre_load_df`` there is no way
    to tell whether the upload overwrote an existing trip, so a rollback that would delete any raises ``InputError``.
    """
    lineage_columns = [
        name for name in _get_lineage_columns(raw_df) if name in table.rows().columns
    ]
    baseline_df = (
        table.rows().limit(0) if pre_load_df is None else table.padded(pre_load_df)
    )
    with Scratch(table.spark) as scratch:
        actions_df = keep(
            _plan_rollback(upload_id, raw_df, baseline_df, lineage_columns, scratch)
        )
        action = col("remedy")
    if pre_load_df is None and (
        delete_count := actions_df.filter(action == "delete").count()
    ):
        raise InputError(
            f"{delete_count} trips are in no other upload; without the earlier table they cannot be restored"
        )
    with table.writing():
        affected_days = table.partitioning.values_in(actions_df)
        remaining_df = join_on(
            table.rows(affected_days),
            actions_df.filter(action != "restore_raw"),
            trips.KEY_COLUMNS,
            "left_anti",
        )
        updates_df = trips.with_ingestion_timestamp(
            actions_df.filter(action == "restore_raw"), loaded_at
        )
        updates_df = table.padded(
            updates_df.select(*trips.BRONZE_COLUMNS, *lineage_columns)
        )
        restored_df = join_on(
            baseline_df,
            actions_df.filter(action == "restore_stored"),
            trips.KEY_COLUMNS,
            "left_semi",
        )
        table.replace_partitions(
            update_matched(
                remaining_df, updates_df, MergeRule(trips.KEY_COLUMNS)
            ).unionByName(restored_df),
            affected_days,
        )
    return actions_df.select(*trips.KEY_COLUMNS, "remedy", *trips.POSITION_COLUMNS)


def _get_lineage_columns(raw_df: DataFrame) -> tuple[str, ...]:
    return (
        trips.LINEAGE_COLUMNS
        if set(trips.LINEAGE_COLUMNS) <= set(raw_df.columns)
        else ()
    )


def _plan_rollback(
    upload_id: str,
    raw_df: DataFrame,
    pre_load_df: DataFrame,
    lineage_columns: list[str],
    scratch: Scratch,
) -> DataFrame:
    """Determine the rollback action per trip, aggregating only the raw and existing rows of trips in the upload.

    The affected keys are materialized first so that Spark knows their size and can broadcast them if small enough.
    """
    arrival_order = struct(*trips.ARRIVAL_ORDER)
    is_target_upload = col("upload_id") == upload_id
    passthrough_columns = list(dict.fromkeys([*trips.ARRIVAL_ORDER, *lineage_columns]))
    affected_keys_df = scratch.keep(
        trips.cleaned(raw_df.filter(is_target_upload), (), trips.KEY_COLUMNS).distinct()
    )
    rollback_df = (
        join_on(
            trips.cleaned(raw_df, passthrough_columns),
            affected_keys_df,
            trips.KEY_COLUMNS,
        )
        .groupBy(*trips.KEY_COLUMNS)
        .agg(
            max_by(is_target_upload, arrival_order).alias("is_withdrawn"),
            max_by(
                struct(*passthrough_columns, *trips.VALUE_COLUMNS),
                when(~is_target_upload, arrival_order),
            ).alias("other"),
        )
        .filter("is_withdrawn")
    )
    existing_df = join_on(
        pre_load_df.select(*trips.KEY_COLUMNS), affected_keys_df, trips.KEY_COLUMNS
    )
    existing_keys_df = existing_df.distinct().withColumn("was_stored", lit(True))
    action = (
        when(isnotnull("other"), "restore_raw")
        .when(col("was_stored"), "restore_stored")
        .otherwise("delete")
    )
    return join_on(rollback_df, existing_keys_df, trips.KEY_COLUMNS, "left").select(
        *trips.KEY_COLUMNS, action.alias("remedy"), "other.*"
    )
