"""Queries that replay the streaming jobs against a snapshot.

The snapshot's history is split into ``runs`` batches. After each batch is appended, the job resumes from its
checkpoint, processes the new data and stops, as in a scheduled run. Each function returns the job's final output.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from itertools import zip_longest
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from quayside import trips
from quayside.operators.events import MESSAGE_ID
from quayside.plans.landing import list_landed_objects
from quayside.sources.feed import Feed
from quayside.sources.snapshot import SNAPSHOT_TIME, WorkingCopy
from quayside.streaming.bronze import RawFileLoadJob, TripUpsertJob
from quayside.streaming.events import EventRouter, EventValidator, ManifestKeeper
from quayside.streaming.job import StreamJob
from quayside.streaming.landing import ChunkLanding, ChunkLoadJob, ChunkRoute
from quayside.streaming.monitors import (
    HeaderChanges,
    HourlyThroughput,
    OverdueChunkMonitor,
    UploadProgress,
)
from quayside.streaming.totals import ZoneTotals

RUNS = 2
LOAD_RUNS = 3

Job = TypeVar("Job", bound=StreamJob)


def stream_consume_events(
    spark: SparkSession,
    snapshot_dir: str,
    runs: int = RUNS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the routing attributes of every message on the topic."""
    return (
        _run_consumer(
            WorkingCopy(spark, snapshot_dir), EventRouter, runs, files_per_batch
        )
        .routes.rows()
        .drop("batch_id")
    )


def stream_validate_events(
    spark: SparkSession, snapshot_dir: str, runs: int = RUNS
) -> DataFrame:
    """Return each message's validation result and rejection reason, if any."""
    job = _run_consumer(WorkingCopy(spark, snapshot_dir), EventValidator, runs)
    results = job.valid.rows().unionByName(
        job.rejected.rows(), allowMissingColumns=True
    )
    return results.select(
        *MESSAGE_ID, isnull("reason").alias("is_valid"), "reason", "bad_field"
    )


def stream_dedup_events(
    spark: SparkSession, snapshot_dir: str, runs: int = RUNS
) -> DataFrame:
    """Return the manifest, deduplicated to the latest event per chunk."""
    return _run_consumer(
        WorkingCopy(spark, snapshot_dir), ManifestKeeper, runs
    ).manifest.rows()


def stream_upload_progress(
    spark: SparkSession, snapshot_dir: str, runs: int = RUNS
) -> DataFrame:
    """Compare each upload's announced chunks with its expected total in the ledger."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    return _run_consumer(working_copy, UploadProgress, runs).against_ledger(
        working_copy.read("upload_ledger")
    )


def stream_hourly_throughput(
    spark: SparkSession, snapshot_dir: str, runs: int = RUNS
) -> DataFrame:
    """Return hourly throughput per dataset, as reported by chunk events."""
    return _run_consumer(
        WorkingCopy(spark, snapshot_dir), HourlyThroughput, runs
    ).throughput.rows()


def stream_header_changes(
    spark: SparkSession, snapshot_dir: str, runs: int = RUNS
) -> DataFrame:
    """Return the CSV header version history of each dataset."""
    return _run_consumer(
        WorkingCopy(spark, snapshot_dir), HeaderChanges, runs
    ).layouts.rows()


def stream_overdue_chunks(
    spark: SparkSession,
    snapshot_dir: str,
    runs: int = RUNS,
    allowed: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Return the trip chunks that exceeded the ``allowed`` landing delay or never landed."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    topic = working_copy.empty_topic()
    trip_feed = working_copy.empty_trip_feed()
    job = OverdueChunkMonitor(
        topic,
        trip_feed,
        working_copy.warehouse,
        working_copy.location("checkpoint"),
        allowed,
    )
    _replay(
        job,
        {
            topic: _get_message_batches(working_copy, runs),
            trip_feed: _get_landed_batches(working_copy, runs, needed=()),
        },
    )
    return job.alerts()


def stream_land_chunks(
    spark: SparkSession, snapshot_dir: str, runs: int = RUNS
) -> DataFrame:
    """Land chunks in an empty raw zone and return each object's Parquet footer metadata."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    topic = working_copy.empty_topic()
    raw_zone = working_copy.empty_raw_zone()
    job = ChunkLanding(
        ChunkRoute(topic, working_copy.restore_chunk_store(), raw_zone),
        working_copy.warehouse,
        working_copy.location("checkpoint"),
    )
    _replay(job, {topic: _get_message_batches(working_copy, runs)})
    return list_landed_objects(raw_zone).drop("filename", "landed_at")


def stream_events_to_bronze(
    spark: SparkSession,
    snapshot_dir: str,
    runs: int = RUNS,
    loaded_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Land the announced trip chunks, load them into a new bronze table and return its rows."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    topic = working_copy.empty_topic()
    table = working_copy.warehouse.trip_table()
    pipeline = ChunkRoute(
        topic, working_copy.restore_chunk_store(), working_copy.empty_raw_zone()
    )
    job = ChunkLoadJob(
        pipeline,
        working_copy.warehouse,
        table,
        working_copy.location("checkpoint"),
        loaded_at,
    )
    _replay(job, {topic: _get_message_batches(working_copy, runs)})
    return table.rows().select(*trips.BRONZE_COLUMNS)


def stream_upsert_bronze(
    spark: SparkSession,
    snapshot_dir: str,
    runs: int = LOAD_RUNS,
    loaded_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert landed records into the bronze table in arrival order and return its rows."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    trip_feed = working_copy.empty_trip_feed()
    table = working_copy.restore_bronze()
    _replay(
        TripUpsertJob(trip_feed, table, working_copy.location("checkpoint"), loaded_at),
        {trip_feed: _get_landed_batches(working_copy, runs)},
    )
    return table.rows()


def stream_raw_files_to_bronze(
    spark: SparkSession,
    snapshot_dir: str,
    runs: int = LOAD_RUNS,
    loaded_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Incrementally load raw files into a new bronze table and return each trip with its source file."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.warehouse.trip_table()
    for objects in working_copy.deliveries("raw_objects", "modified_at", runs):
        RawFileLoadJob(
            working_copy.restore_raw_zone(objects),
            working_copy.warehouse,
            table,
            working_copy.location("checkpoint"),
            loaded_at,
        ).run()
    return table.rows().select(*trips.BRONZE_COLUMNS, "data_source")


def stream_zone_totals(
    spark: SparkSession, snapshot_dir: str, runs: int = RUNS
) -> DataFrame:
    """Return daily totals per pickup zone, using the latest amount for each trip."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    trip_feed = working_copy.empty_trip_feed()
    job = ZoneTotals(
        trip_feed, working_copy.warehouse, working_copy.location("checkpoint")
    )
    _replay(
        job, {trip_feed: _get_landed_batches(working_copy, runs, ZoneTotals.COLUMNS)}
    )
    return job.totals.rows().select(
        "pickup_day", "pu_location_id", "trip_count", "total_sum", "superseded_rows"
    )


def _get_message_batches(working_copy: WorkingCopy, runs: int) -> list[DataFrame]:
    return working_copy.deliveries("chunk_events", "sent_at", runs)


def _get_landed_batches(
    working_copy: WorkingCopy, runs: int, needed: Collection[str] = trips.COLUMNS
) -> list[DataFrame]:
    """Return the landed records in batches, pruning raw columns that the job does not need."""
    columns = [
        *trips.ARRIVAL_ORDER,
        *(rule.source for rule in trips.COLUMN_RULES if rule.target in needed),
    ]
    return [
        batch.select(columns)
        for batch in working_copy.deliveries("raw_trips", "landed_at", runs)
    ]


def _replay(job: StreamJob, batches_by_feed: dict[Feed, list[DataFrame]]) -> None:
    for run_batches in zip_longest(*batches_by_feed.values()):
        for feed, batch in zip(batches_by_feed, run_batches):
            if batch is not None:
                feed.append(batch)
        job.run()


def _run_consumer(
    working_copy: WorkingCopy,
    job_type: type[Job],
    runs: int,
    files_per_batch: int | None = None,
) -> Job:
    topic = working_copy.empty_topic(files_per_batch)
    job = job_type(topic, working_copy.warehouse, working_copy.location("checkpoint"))
    _replay(job, {topic: _get_message_batches(working_copy, runs)})
    return job
