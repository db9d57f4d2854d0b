"""Reconcile chunk events against the chunk store and landed records.

``events`` are valid events, ``files`` are stored chunks, and ``landed`` are landed records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    sort_array,
    when,
)

from quayside import trips
from quayside.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    seconds_between,
    timestamp_literal,
)
from quayside.functions.numbers import floor_div
from quayside.functions.text import MIB, parse_header_names, size_mib, count_data_rows
from quayside.operators import ordered, quantiles
from quayside.operators.csv_files import FILE_KEY
from quayside.operators.events import (
    CHUNK_KEY,
    MESSAGE_ID,
    SEND_ORDER,
    get_latest_events,
    decode_events,
)
from quayside.operators.keys import join_on
from quayside.scratch import keep

RETENTION_HOURS = 24


def find_missing_chunks(events: DataFrame, files: DataFrame) -> DataFrame:
    """Return files referenced by events but missing from the store, with a listing of their upload directory."""
    stored_keys = files.select(*FILE_KEY)
    missing_files = keep(
        events.select(*FILE_KEY)
        .distinct()
        .join(stored_keys, list(FILE_KEY), "left_anti")
    )
    dir_listings = (
        join_on(
            stored_keys,
            missing_files.select("upload_id").distinct(),
            ["upload_id"],
            "left_semi",
        )
        .groupBy("upload_id")
        .agg(sort_array(collect_list("filename")).alias("names"))
    )
    return join_on(missing_files, dir_listings, ["upload_id"], "left").select(
        "upload_id",
        col("filename").alias("requested_file"),
        isnotnull("names").alias("directory_exists"),
        coalesce("names", array()).alias("available_files"),
    )


def find_orphan_files(files: DataFrame, events: DataFrame) -> DataFrame:
    """Return stored files that are not referenced by any event."""
    return files.join(events.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti")


def find_expired_chunks(
    files: DataFrame, as_of: datetime, retention_hours: float = RETENTION_HOURS
) -> DataFrame:
    """Return files past the retention period and flag fully expired directories. Nothing is deleted."""
    age_micros = micros_between(col("saved_at"), timestamp_literal(as_of))
    is_expired = age_micros > int(retention_hours * MICROS_PER_HOUR)
    dir_expiry = files.groupBy("upload_id").agg(
        bool_and(is_expired).alias("folder_expired")
    )
    return join_on(files.filter(is_expired), dir_expiry, ["upload_id"]).select(
        *FILE_KEY,
        "saved_at",
        floor_div(age_micros, MICROS_PER_HOUR).alias("age_hours"),
        "size_bytes",
        "folder_expired",
    )


def check_chunk_integrity(events: DataFrame, files: DataFrame) -> DataFrame:
    """Check each chunk file's row count, size and headers against its latest event.

    File statistics are computed before the join to avoid shuffling file contents.
    """
    csv_text = col("csv_text")
    file_stats = files.select(
        *FILE_KEY,
        count_data_rows(csv_text).alias("actual_rows"),
        size_mib(csv_text).alias("actual_mb"),
        when(csv_text != "", parse_header_names(csv_text)).alias("actual_headers"),
    )
    headers_match = col("headers").eqNullSafe(col("actual_headers"))
    sizes_match = F.abs(col("chunk_size_mb") - col("actual_mb")) < 0.5 / MIB
    latest_events = get_latest_events(
        events.select(
            *CHUNK_KEY, *SEND_ORDER, "filename", "row_count", "chunk_size_mb", "headers"
        )
    )
    return join_on(latest_events, file_stats, FILE_KEY).select(
        *CHUNK_KEY,
        col("row_count").alias("claimed_rows"),
        "actual_rows",
        col("chunk_size_mb").alias("claimed_mb"),
        "actual_mb",
        headers_match.alias("headers_match"),
        (headers_match & sizes_match & (col("row_count") == col("actual_rows"))).alias(
            "intact"
        ),
    )


def find_sequence_gaps(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ranges of chunk IDs with no event, up to each upload's highest chunk ID or ledger total.

    Gaps are derived from adjacent IDs, so the cost scales with the number of events rather than the gap length.
    """
    chunk_number = col("number")
    chunk_ids = keep(
        events.select(
            "upload_id", greatest("chunk_id", lit(0)).alias("number")
        ).distinct()
    )
    with_previous = ordered.add_ordered_aggregates(
        ordered.add_integer_segments(chunk_ids, "number"),
        ["upload_id"],
        ordered.integer_order_columns("number"),
        before={"previous": ordered.last(chunk_number)},
    )
    inner_gaps = with_previous.selectExpr(
        "upload_id", "coalesce(previous, 0) AS after", "number - 1 AS through"
    )
    max_chunk_ids = chunk_ids.groupBy("upload_id").agg(
        F.max(chunk_number).alias("after")
    )
    trailing_gaps = max_chunk_ids.join(
        ledger.select("upload_id", col("total_chunks").alias("through")), "upload_id"
    )
    return (
        inner_gaps.unionByName(trailing_gaps)
        .filter("through > after")
        .select(
            "upload_id",
            (col("after") + 1).alias("first_missing"),
            col("through").alias("last_missing"),
            (col("through") - col("after")).alias("missing_count"),
        )
    )


def audit_topic(messages: DataFrame) -> DataFrame:
    """Return each topic partition's offset range and counts of redelivered, invalid and incorrectly keyed messages.

    An upload's events stay ordered only when keyed by its upload ID, which routes them to the same partition.
    """
    is_invalid = isnotnull("reason")
    is_miskeyed = ~is_invalid & ~col("msg_key").eqNullSafe(col("upload_id"))
    return (
        decode_events(messages)
        .groupBy(
            *MESSAGE_ID, is_invalid.alias("invalid"), is_miskeyed.alias("miskeyed")
        )
        .count()
        .groupBy("topic_partition")
        .agg(
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            count("*").alias("message_count"),
            F.sum(col("count") - 1).alias("redelivery_count"),
            count_if("invalid").alias("invalid_count"),
            count_if("miskeyed").alias("miskeyed_count"),
        )
    )


def audit_landings(
    events: DataFrame, landed: DataFrame, dataset_name: str = trips.DATASET
) -> DataFrame:
    """Reconcile announced and landed row counts for each chunk of a dataset."""
    expected_counts = (
        get_latest_events(
            events.select(*CHUNK_KEY, *SEND_ORDER, "dataset_name", "row_count")
        )
        .filter(col("dataset_name") == dataset_name)
        .select(*CHUNK_KEY, col("row_count").alias("announced_rows"))
    )
    actual_counts = landed.groupBy(*CHUNK_KEY).agg(count("*").alias("landed_rows"))
    expected = col("announced_rows")
    actual = col("landed_rows")
    outcome = (
        when(expected.isNull(), "unannounced")
        .when(actual.isNull(), "not_landed")
        .when(actual < expected, "short")
        .when(actual > expected, "excess")
        .otherwise("ok")
    )
    return expected_counts.join(actual_counts, list(CHUNK_KEY), "full").select(
        *CHUNK_KEY,
        expected,
        coalesce(actual, lit(0)).alias("landed_rows"),
        outcome.alias("outcome"),
    )


def compute_landing_latency(events: DataFrame, landed: DataFrame) -> DataFrame:
    """Compute chunk counts and the exact p50, p95 and maximum landing latency per publish date."""
    publish_times = events.groupBy(*CHUNK_KEY).agg(
        F.min("published_at").alias("announced_at")
    )
    landing_times = landed.groupBy(*CHUNK_KEY).agg(
        F.min("landed_at").alias("landed_at")
    )
    latencies = publish_times.join(landing_times, list(CHUNK_KEY), "left").select(
        col("announced_at").cast("date").alias("announced_day"),
        seconds_between(col("announced_at"), col("landed_at")).alias("wait"),
    )
    latencies = keep(latencies)
    daily_counts = latencies.groupBy("announced_day").agg(
        count("*").alias("chunk_count"), count("wait").alias("landed_count")
    )
    latency_stats = (
        quantiles.cumulative_distribution(latencies, ["announced_day"], col("wait"))
        .groupBy("announced_day")
        .agg(
            quantiles.percentile(50).alias("p50_seconds"),
            quantiles.percentile(95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )
    return daily_counts.join(latency_stats, "announced_day", "left")
