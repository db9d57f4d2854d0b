"""Incrementally maintained monitoring tables for the chunk topic.

Stateful aggregations reduce events to one row per chunk or header layout, which deduplicates replays. Each batch
contains only the rows that changed, and only the affected part of each table is recomputed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    split,
    struct,
    try_sum,
    when,
)

from quayside import trips
from quayside.functions.clock import hour_start, timestamp_literal
from quayside.operators import ordered
from quayside.operators.dedup import latest_per_key
from quayside.operators.events import CHUNK_KEY, SEND_ORDER, get_valid_events
from quayside.operators.merge import MergeRule
from quayside.scratch import Scratch
from quayside.sources.feed import Feed
from quayside.sources.table import by_day
from quayside.sources.topic import Topic
from quayside.sources.warehouse import Warehouse
from quayside.streaming.job import StreamJob


class UploadProgress(StreamJob):
    """Maintains ``progress``: each upload's announced chunk and row counts, and its highest contiguous chunk ID."""

    def __init__(self, topic: Topic, warehouse: Warehouse, checkpoint: str):
        super().__init__(checkpoint)
        self.topic = topic
        self.chunks = warehouse.keyed_table("announced_chunks")
        self.progress = warehouse.keyed_table("upload_progress")

    def stream(self) -> DataFrame:
        events = get_valid_events(self.topic.stream()).select(
            *CHUNK_KEY, "row_count", *SEND_ORDER
        )
        return latest_per_key(events, CHUNK_KEY, SEND_ORDER).drop(*SEND_ORDER)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self.chunks.partitioning.values_in(batch)
        self.chunks.upsert(batch, MergeRule(CHUNK_KEY), buckets)
        chunks = self.chunks.rows(buckets).join(
            batch.select("upload_id").distinct(), "upload_id", "left_semi"
        )
        with Scratch(batch.sparkSession) as scratch:
            self.progress.upsert(
                scratch.keep(self._summarise(chunks)), MergeRule(["upload_id"]), buckets
            )

    def against_ledger(self, ledger: DataFrame) -> DataFrame:
        """Return progress with each upload's ``total_chunks``. Joining the ledger at read time avoids stale totals."""
        totals = ledger.select("upload_id", col("total_chunks").cast("bigint"))
        progress = self.progress.rows().join(totals, "upload_id", "left")
        return progress.withColumn(
            "fully_announced", col("contiguous_through") >= col("total_chunks")
        )

    @staticmethod
    def _summarise(chunks: DataFrame) -> DataFrame:
        """Aggregate progress per upload.

        The contiguous range ends at the lowest chunk ID with no successor, which can be found without sorting.
        """
        chunk_id = col("chunk_id")
        predecessors = chunks.filter(chunk_id > 1).select(
            "upload_id", (chunk_id - 1).alias("chunk_id")
        )
        flagged_chunks = chunks.join(
            predecessors.withColumn("has_successor", lit(True)), list(CHUNK_KEY), "left"
        )
        last_contiguous_id = F.min(
            when((chunk_id >= 1) & isnull("has_successor"), chunk_id)
        )
        return flagged_chunks.groupBy("upload_id").agg(
            count("*").alias("chunks_seen"),
            try_sum("row_count").alias("rows_announced"),
            when(bool_or(chunk_id == 1), last_contiguous_id)
            .otherwise(0)
            .alias("contiguous_through"),
        )


class HourlyThroughput(StreamJob):
    """Maintains ``throughput``: hourly chunks, uploads, rows and MiB per dataset, from each chunk's first-sent event."""

    def __init__(self, topic: Topic, warehouse: Warehouse, checkpoint: str):
        super().__init__(checkpoint)
        self.topic = topic
        self.first_events = warehouse.table(
            "first_chunk_events", by_day("day", "hour_start")
        )
        self.throughput = warehouse.table(
            "hourly_throughput", by_day("day", "hour_start")
        )

    def stream(self) -> DataFrame:
        """Stream the first-sent event for each chunk.

        An out-of-order event can move a chunk to another hour, so ``days`` lists the day partitions of all its events.
        """
        events = get_valid_events(self.topic.stream()).withColumn(
            "hour_start", hour_start(col("published_at"))
        )
        first = min_by(
            struct("dataset_name", "hour_start", "row_count", "chunk_size_mb"),
            struct(*SEND_ORDER),
        )
        days = collect_set(self.throughput.partitioning.value())
        chunks = events.groupBy(*CHUNK_KEY).agg(
            first.alias("first"), days.alias("days")
        )
        return chunks.select(*CHUNK_KEY, "first.*", "days")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = [row[0] for row in batch.select(explode("days")).distinct().collect()]
        with self.first_events.writing():
            merged = batch.drop("days")
            if self.first_events.exists():
                merged = merged.unionByName(
                    self.first_events.rows(days).join(
                        batch, list(CHUNK_KEY), "left_anti"
                    )
                )
            self.first_events.replace_partitions(merged, days)
        hourly_totals = (
            self.first_events.rows(days)
            .groupBy("dataset_name", "hour_start")
            .agg(
                count("*").alias("chunk_count"),
                count_distinct("upload_id").alias("upload_count"),
                try_sum("row_count").alias("row_sum"),
                F.sum("chunk_size_mb").alias("mb_sum"),
            )
        )
        self.throughput.replace_partitions(hourly_totals, days)


class HeaderChanges(StreamJob):
    """Maintains ``layouts``: each dataset's header versions in first-seen order, with added and removed column counts."""

    _LAYOUT = ("dataset_name", "header_line")

    def __init__(self, topic: Topic, warehouse: Warehouse, checkpoint: str):
        super().__init__(checkpoint)
        self.topic = topic
        self.layouts = warehouse.keyed_table("header_layouts", "dataset_name")

    def stream(self) -> DataFrame:
        """Stream the first-seen time and upload count for each header layout.

        Streaming does not support distinct counts, so uploads are deduplicated per layout and then counted.
        """
        events = get_valid_events(self.topic.stream()).withColumn(
            "header_line", array_join("headers", ",")
        )
        uploads = events.select(*self._LAYOUT, "upload_id").dropDuplicates()
        combined = events.select(*self._LAYOUT, "published_at").unionByName(
            uploads, allowMissingColumns=True
        )
        return combined.groupBy(*self._LAYOUT).agg(
            F.min("published_at").alias("first_seen_at"),
            count("upload_id").alias("upload_count"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self.layouts.partitioning.values_in(batch)
        merged = batch
        with self.layouts.writing():
            if self.layouts.exists():
                existing = self.layouts.rows(buckets).select(batch.columns)
                merged = existing.join(
                    batch, list(self._LAYOUT), "left_anti"
                ).unionByName(batch)
            self.layouts.replace_partitions(self._as_versions(merged), buckets)

    @staticmethod
    def _as_versions(layouts: DataFrame) -> DataFrame:
        columns = split("header_line", ",")
        previous_columns = split("previous_line", ",")
        sort_keys = {
            "hour": hour_start(col("first_seen_at")),
            "place": struct("first_seen_at", "header_line"),
        }
        preceding_aggs = {
            "earlier": ordered.count(),
            "previous_line": ordered.last(col("header_line")),
        }
        return ordered.add_ordered_aggregates(
            layouts.withColumns(sort_keys),
            ["dataset_name"],
            list(sort_keys),
            before=preceding_aggs,
        ).select(
            "dataset_name",
            (col("earlier") + 1).cast("int").alias("version_no"),
            "header_line",
            "first_seen_at",
            "upload_count",
            array_size(array_except(columns, previous_columns)).alias("added_count"),
            array_size(array_except(previous_columns, columns)).alias("removed_count"),
        )


class OverdueChunkMonitor(StreamJob):
    """Maintains ``waiting``: announced trip chunks that landed after their deadline or have not landed yet.

    Uses a union and an aggregation instead of a stream-stream join, so state holds two timestamps per chunk rather
    than every landed row, and the result does not depend on which stream is ahead.
    """

    def __init__(
        self,
        topic: Topic,
        landed_feed: Feed,
        warehouse: Warehouse,
        checkpoint: str,
        max_delay: timedelta = timedelta(hours=2),
    ):
        super().__init__(checkpoint)
        self.topic = topic
        self.landed = landed_feed
        self.allowed = max_delay
        self.waiting = warehouse.keyed_table("overdue_chunks")

    def stream(self) -> DataFrame:
        events = get_valid_events(self.topic.stream()).filter(
            col("dataset_name") == trips.DATASET
        )
        landings = self.landed.stream().select(*CHUNK_KEY, "landed_at")
        return (
            events.select(*CHUNK_KEY, "published_at")
            .unionByName(landings, allowMissingColumns=True)
            .groupBy(*CHUNK_KEY)
            .agg(
                F.min("published_at").alias("announced_at"),
                F.min("landed_at").alias("landed_at"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        due_at = col("announced_at") + lit(self.allowed)
        on_time = (col("landed_at") <= due_at).eqNullSafe(True)
        changes = batch.filter(isnotnull("announced_at")).select(
            *CHUNK_KEY,
            "announced_at",
            due_at.alias("due_at"),
            "landed_at",
            on_time.alias("on_time"),
        )
        self.waiting.upsert(changes, MergeRule(CHUNK_KEY, delete_flag="on_time"))

    def alerts(self, as_of: datetime | None = None) -> DataFrame:
        """Return the chunks that were overdue at ``as_of``, or all late and pending chunks if it is omitted."""
        chunks = self.waiting.rows()
        return (
            chunks
            if as_of is None
            else chunks.filter(col("due_at") < timestamp_literal(as_of))
        )
