"""Maintain the upload ledger, a table that tracks the status of each upload in a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from quayside.operators import ordered
from quayside.operators.events import CHUNK_KEY
from quayside.operators.keys import join_on
from quayside.operators.merge import MergeRule
from quayside.scratch import Scratch
from quayside.sources.table import Table

LEDGER_SCHEMA = """
    ledger_id bigint, upload_id string, dataset_name string, status string, total_chunks bigint,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""
_NUMBERING_SEGMENTS = 4096


def refresh_ledger(ledger: Table, events: DataFrame, landed_chunks: DataFrame) -> None:
    """Insert new uploads from valid events, and mark uploads as completed once all their chunks have landed.

    ``landed_chunks`` has ``upload_id``, ``chunk_id`` and ``landed_at``. Only changed rows are upserted, so repeating
    a refresh writes nothing.
    """
    with Scratch(ledger.spark) as scratch, ledger.writing():
        ledger_df = (
            ledger.rows()
            if ledger.exists()
            else ledger.spark.createDataFrame([], LEDGER_SCHEMA)
        )
        entries = scratch.keep(_get_announced_entries(ledger_df, events))
        changed_entries = scratch.keep(_get_changed_entries(entries, landed_chunks))
        last_id = ledger_df.agg(F.max("ledger_id")).first()[0] or 0
        ledger.upsert(
            _assign_ledger_ids(changed_entries, last_id).select(ledger_df.columns),
            MergeRule(["upload_id"]),
        )


def _get_announced_entries(ledger_df: DataFrame, events: DataFrame) -> DataFrame:
    """Return the existing ledger entry for each upload in ``events``, or a new entry with a null id."""
    first_published_at = F.min("published_at")
    new_entries = events.groupBy("upload_id").agg(
        struct(
            lit(None).cast("bigint").alias("ledger_id"),
            F.min("dataset_name").alias("dataset_name"),
            lit("processing").alias("status"),
            F.max("chunk_id").alias("total_chunks"),
            first_published_at.alias("created_at"),
            first_published_at.alias("updated_at"),
        ).alias("fresh")
    )
    existing_entries = ledger_df.select(
        "upload_id", struct(*ledger_df.drop("upload_id").columns).alias("known")
    )
    entries = new_entries.join(existing_entries, "upload_id", "left").withColumn(
        "entry", coalesce("known", "fresh")
    )
    return entries.select("upload_id", "entry.*")


def _get_changed_entries(entries: DataFrame, landed_chunks: DataFrame) -> DataFrame:
    """Update ``status`` and ``updated_at`` from the landed chunks, and return only new or changed entries."""
    latest_chunks = landed_chunks.groupBy(*CHUNK_KEY).agg(
        F.max("landed_at").alias("landed_at")
    )
    progress = (
        join_on(
            latest_chunks, entries.select("upload_id", "total_chunks"), ["upload_id"]
        )
        .groupBy("upload_id")
        .agg(
            count_if(col("chunk_id").between(1, col("total_chunks"))).alias(
                "chunks_landed"
            ),
            F.max("landed_at").alias("landed_at"),
        )
    )
    all_landed = coalesce("chunks_landed", lit(0)) >= col("total_chunks")
    status = when((col("status") == "completed") | all_landed, "completed").otherwise(
        "processing"
    )
    updated_at = greatest("updated_at", "landed_at")
    return (
        entries.join(progress, "upload_id", "left")
        .filter(
            isnull("ledger_id")
            | (status != col("status"))
            | (updated_at != col("updated_at"))
        )
        .withColumns({"status": status, "updated_at": updated_at})
        .select(entries.columns)
    )


def _assign_ledger_ids(entries: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive ids after ``last_id`` to entries without one. The ids are deterministic across retries."""
    segment = pmod(xxhash64("upload_id"), lit(_NUMBERING_SEGMENTS))
    segmented_df = entries.withColumns(
        {"is_new": isnull("ledger_id"), "segment": segment}
    )
    indexed_df = ordered.add_ordered_aggregates(
        segmented_df,
        ["is_new"],
        ["segment", "upload_id"],
        before={"index": ordered.count()},
    )
    return indexed_df.withColumn(
        "ledger_id", coalesce("ledger_id", col("index") + last_id + 1)
    )
