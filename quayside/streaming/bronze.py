"""Incremental bronze loads. Each run processes only the data that has landed since the previous run."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from quayside import trips
from quayside.functions.clock import utc_now
from quayside.plans.load import (
    INCREMENTAL,
    TRIP_FILES,
    LoadPolicy,
    add_file_lineage,
    upsert_trips,
)
from quayside.scratch import Scratch
from quayside.sources.feed import Feed
from quayside.sources.listing import LISTING_SCHEMA, Glob
from quayside.sources.raw_zone import RawFiles, RawZone, flag_missing_columns
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse
from quayside.streaming.job import StreamJob, write_batch_log

log = logging.getLogger(__name__)


class TripUpsertJob(StreamJob):
    """Upserts a feed of landed trip records into the bronze table.

    Rows are stamped with ``loaded_at``, which defaults to the batch's processing time. The default policy is
    last-write-wins across batches, so records must be appended in arrival order unless the policy stores that order.
    """

    stores_batches = False

    def __init__(
        self,
        landed_feed: Feed,
        table: Table,
        checkpoint: str,
        loaded_at: datetime | None = None,
        policy: LoadPolicy = LoadPolicy(),
    ):
        super().__init__(checkpoint)
        self.landed = landed_feed
        self.table = table
        self.loaded_at = loaded_at
        self.policy = policy

    def stream(self) -> DataFrame:
        return self.landed.stream()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        report = upsert_trips(
            batch, self.table, self.loaded_at or utc_now(), self.policy
        )
        log.info("batch %d: %s", batch_id, report)


class RawFileLoadJob(StreamJob):
    """Loads new or overwritten raw files, regardless of their column types.

    Each run first appends these files to the ``arrivals`` feed, which the stream then reads. Spark's built-in file
    source is unsuitable: it misses overwritten and empty objects, and tracks every seen path in a single process.
    Trips are stored with their source file, its modification time and their row position, so run order does not matter.
    Files are validated individually: extra columns are ignored, and files that are unreadable or missing a trip column
    are recorded in ``skipped``.
    """

    def __init__(
        self,
        zone: RawZone,
        warehouse: Warehouse,
        table: Table,
        checkpoint: str,
        loaded_at: datetime | None = None,
        glob: Glob = TRIP_FILES,
    ):
        super().__init__(f"{checkpoint}/stream")
        self.zone = zone
        self.table = table
        self.loaded_at = loaded_at
        self.glob = glob
        self.arrivals = Feed(zone.spark, f"{checkpoint}/arrivals", LISTING_SCHEMA)
        self.skipped = warehouse.batch_log("skipped_raw_files")

    def run(self) -> None:
        self.note_arrivals()
        super().run()

    def note_arrivals(self) -> None:
        """Append new or overwritten files to ``arrivals``. Call this periodically when using a long-running trigger."""
        seen = self.arrivals.read()
        self.arrivals.append(
            self.zone.discover(self.glob)
            .join(seen, seen.columns, "left_anti")
            .hint("rebalance")
        )

    def stream(self) -> DataFrame:
        return self.arrivals.stream()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.zone.spark) as scratch:
            raw_files = RawFiles.of(
                scratch.keep(
                    flag_missing_columns(self.zone.inspect(batch), trips.RAW_COLUMNS)
                )
            )
            write_batch_log(self.skipped, raw_files.skipped_files(), batch_id)
            raw_trips = add_file_lineage(
                self.zone.read_text(raw_files, trips.RAW_COLUMNS, ["modified_at"])
            )
            report = upsert_trips(
                raw_trips, self.table, self.loaded_at or utc_now(), INCREMENTAL
            )
        log.info("batch %d: %s", batch_id, report)
