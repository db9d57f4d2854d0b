"""Consume the chunk topic, land chunks in the raw zone, and load trip chunks into the bronze table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from quayside import trips
from quayside.functions.clock import utc_now
from quayside.operators.events import decode_events
from quayside.plans.landing import LandingOptions, land_chunks
from quayside.plans.load import INCREMENTAL, upsert_trips
from quayside.scratch import Scratch
from quayside.sources.chunk_store import ChunkStore
from quayside.sources.raw_zone import RawFiles, RawZone
from quayside.sources.table import Table
from quayside.sources.topic import Topic
from quayside.sources.warehouse import Warehouse
from quayside.streaming.events import get_rejected_messages
from quayside.streaming.job import StreamJob, write_batch_log

log = logging.getLogger(__name__)

SAVE_ORDER = ("saved_at", "upload_id", "filename")
VERSIONED_LANDING_OPTIONS = LandingOptions(exact_text=True, keep_versions=True)
INCOMPLETE_CHUNK_CONDITION = "outcome = 'name_too_long' OR undecodable > 0 OR (row_count < announced_rows AND outcome != 'absent')"


@dataclass(frozen=True)
class ChunkRoute:
    """The endpoints for landing chunks: the event topic, the source chunk store and the target raw zone."""

    topic: Topic
    store: ChunkStore
    zone: RawZone


class ChunkLanding(StreamJob):
    """Lands every announced chunk in the raw zone.

    ``landings`` records each event's outcome, including missing chunks, and ``rejected`` records invalid messages.
    Chunks matching ``INCOMPLETE_CHUNK_CONDITION`` also log a warning. Empty lines count towards the announced rows
    but produce no records.
    """

    def __init__(
        self,
        pipeline: ChunkRoute,
        warehouse: Warehouse,
        checkpoint: str,
        options: LandingOptions = LandingOptions(),
    ):
        super().__init__(checkpoint)
        self.route = pipeline
        self.options = options
        self.landings = warehouse.batch_log("chunk_landings")
        self.rejected = warehouse.batch_log("unlanded_messages")

    def stream(self) -> DataFrame:
        return decode_events(self.route.topic.stream())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_log(self.rejected, get_rejected_messages(batch), batch_id)
        outcomes = land_chunks(
            batch.filter(isnull("reason")),
            self.route.store,
            self.route.zone,
            self.options,
        )
        write_batch_log(self.landings, outcomes, batch_id)
        for chunk in (
            self.landings.rows([batch_id])
            .filter(INCOMPLETE_CHUNK_CONDITION)
            .toLocalIterator()
        ):
            log.warning(
                "%(upload_id)s/%(filename)s is %(outcome)s with %(row_count)d records of %(announced_rows)d announced "
                "rows and %(undecodable)d undecodable characters",
                chunk.asDict(),
            )


class ChunkLoadJob(ChunkLanding):
    """Lands every announced chunk, then loads the landed trip files into the bronze table.

    Both steps run in one micro-batch, so a failure between them replays both. Trips are stored with their lineage, so
    a late or replayed event cannot overwrite a newer record. ``order`` lists the columns that determine chunk
    precedence: a timestamp, then tie-breakers. Landed files that are no longer readable are recorded in ``skipped``.
    """

    def __init__(
        self,
        pipeline: ChunkRoute,
        warehouse: Warehouse,
        table: Table,
        checkpoint: str,
        loaded_at: datetime | None = None,
        options: LandingOptions = VERSIONED_LANDING_OPTIONS,
        order: Sequence[str] = SAVE_ORDER,
    ):
        super().__init__(pipeline, warehouse, checkpoint, options)
        self.table = table
        self.loaded_at = loaded_at
        self.order = order
        self.skipped = warehouse.batch_log("skipped_landed_files")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        zone = self.route.zone
        is_landed_trip_file = col("outcome").isin("landed", "superseded") & (
            col("dataset_name") == trips.DATASET
        )
        trip_files = (
            self.landings.rows([batch_id])
            .filter(is_landed_trip_file)
            .select("object_key", *self.order)
        )
        with Scratch(zone.spark) as scratch:
            raw_files = RawFiles.of(scratch.keep(zone.inspect(trip_files)))
            if raw_files.skipped:
                write_batch_log(self.skipped, raw_files.skipped_files(), batch_id)
            raw_trips = trips.with_lineage(
                zone.read_text(raw_files, trips.RAW_COLUMNS, self.order), *self.order
            )
            log.info(
                "batch %d: %s",
                batch_id,
                upsert_trips(
                    raw_trips, self.table, self.loaded_at or utc_now(), INCREMENTAL
                ),
            )
