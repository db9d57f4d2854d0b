"""Read-only snapshots of the ingestion system and writable working copies.

A snapshot is a directory with one Parquet export per system component. Reports read it in place. Jobs that write use
a working copy, so a load, repair or backfill can be tested before it runs in production.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from quayside import trips
from quayside.functions.clock import epoch_micros, from_epoch_micros, timestamp_literal
from quayside.operators.events import get_valid_events
from quayside.scratch import Scratch
from quayside.sources.chunk_store import ChunkStore, file_key
from quayside.sources.feed import Feed
from quayside.sources.listing import write_files
from quayside.sources.raw_zone import RawZone
from quayside.sources.table import Table
from quayside.sources.topic import MESSAGE_SCHEMA, FolderTopic
from quayside.sources.uploads import LINE_SCHEMA, REQUEST_SCHEMA
from quayside.sources.warehouse import Warehouse

# When the snapshot was taken. Jobs that run on a snapshot use it as the default current time.
SNAPSHOT_TIME = datetime(2025, 10, 20)

EXPORTS = {
    "upload_requests": REQUEST_SCHEMA,
    "upload_lines": LINE_SCHEMA,
    "chunk_files": "upload_id string, filename string, saved_at timestamp_ntz, csv_text string",
    "chunk_events": MESSAGE_SCHEMA,
    "upload_ledger": """
        ledger_id bigint, upload_id string, dataset_name string, status string, total_chunks int,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "raw_objects": "object_key string, modified_at timestamp_ntz, object_bytes binary",
    "raw_trips": trips.LANDED_SCHEMA,
    "bronze_trips": trips.BRONZE_SCHEMA,
}


class Snapshot:
    """A read-only directory containing ``<name>.parquet`` for each name in ``EXPORTS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read the named export."""
        return self.spark.read.schema(EXPORTS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def events(self) -> DataFrame:
        """Return the valid events from the topic's messages."""
        return get_valid_events(self.read("chunk_events"))

    def deliveries(
        self, name: str, time_column: str, num_batches: int
    ) -> list[DataFrame]:
        """Split an export into roughly ``num_batches`` consecutive time ranges for replay to a stream."""
        df = self.read(name)
        time_micros = epoch_micros(col(time_column))
        percentiles = [index / num_batches for index in range(1, num_batches)]
        bounds = (
            df.agg(percentile_approx(time_micros, percentiles, 100)).first()[0]
            if percentiles
            else None
        )
        predicates = [
            col(time_column) > timestamp_literal(from_epoch_micros(bound))
            for bound in sorted(set(bounds or ()))
        ]
        return [
            df.filter(after_start & ~after_end)
            for after_start, after_end in pairwise([lit(True), *predicates, lit(False)])
        ]


class WorkingCopy(Snapshot):
    """A snapshot with its own scratch directory and namespace, into which components are restored on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._root = Scratch(spark).folder
        num_buckets = max(spark.sparkContext.defaultParallelism // 4, 1)
        self.warehouse = Warehouse(
            spark,
            f"copy_{uuid.uuid4().hex}",
            self.location("tables"),
            buckets=num_buckets,
        )

    def location(self, name: str) -> str:
        """Return the URI of a subdirectory of this working copy."""
        return (self._root / name).uri

    def empty_topic(self, files_per_batch: int | None = None) -> FolderTopic:
        """Return the topic without restoring its messages."""
        return FolderTopic(self.spark, self.location("topic"), files_per_batch)

    def empty_trip_feed(self) -> Feed:
        """Return the feed of landed trip records without restoring its rows."""
        return Feed(self.spark, self.location("landed"), trips.LANDED_SCHEMA)

    def empty_chunk_store(self) -> ChunkStore:
        """Return the chunk store without restoring its files."""
        return ChunkStore(self.spark, self.location("chunks"))

    def empty_raw_zone(self) -> RawZone:
        """Return the raw zone without restoring its objects."""
        return RawZone(self.spark, self.location("raw"))

    def restore_chunk_store(self) -> ChunkStore:
        """Restore the chunk store from the snapshot."""
        files_df = self.read("chunk_files")
        store = ChunkStore(self.spark, self.location("chunks"), recorded_times=files_df)
        content = col("csv_text").cast("binary")
        write_files(
            files_df.select(
                file_key().alias("object_key"), content.alias("object_bytes")
            ),
            store.folder,
        )
        return store

    def restore_raw_zone(self, objects_df: DataFrame | None = None) -> RawZone:
        """Restore all exported objects to the raw zone, or add only ``objects_df`` if given."""
        exported_df = self.read("raw_objects")
        zone = RawZone(self.spark, self.location("raw"), recorded_times=exported_df)
        write_files(exported_df if objects_df is None else objects_df, zone.folder)
        return zone

    def restore_bronze(self) -> Table:
        """Restore the bronze trips table from the snapshot."""
        table = self.warehouse.trip_table()
        table.write_partitions(self.read("bronze_trips"))
        return table

    def restore_ledger(self) -> Table:
        """Restore the upload ledger from the snapshot."""
        table = self.warehouse.keyed_table("upload_ledger")
        ledger_df = self.read("upload_ledger")
        table.write_partitions(
            ledger_df.withColumn("total_chunks", col("total_chunks").cast("bigint"))
        )
        return table
