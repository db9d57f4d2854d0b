"""Streaming daily totals per pickup zone. A trip correction replaces the trip's previous amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from quayside import trips
from quayside.functions.numbers import finite_sum
from quayside.sources.feed import Feed
from quayside.sources.table import by_day
from quayside.sources.warehouse import Warehouse
from quayside.streaming.job import StreamJob


class ZoneTotals(StreamJob):
    """Maintains ``totals`` from a feed of landed trip records, which may arrive out of order.

    Any trip can be corrected at any time, so per-trip state never expires. That is too large for Spark's state
    store, so it is kept in the day-partitioned ``amounts`` table. Each batch reads and rewrites only the affected days.
    """

    COLUMNS = (*trips.KEY_COLUMNS, "total_amount")

    def __init__(self, landed_feed: Feed, warehouse: Warehouse, checkpoint: str):
        super().__init__(checkpoint)
        self.landed = landed_feed
        self.amounts = warehouse.trip_table("current_trip_amounts")
        self.totals = warehouse.table("zone_daily_totals", by_day("pickup_day"))

    def stream(self) -> DataFrame:
        records = trips.cleaned(self.landed.stream(), columns=self.COLUMNS)
        return records.select(
            *trips.KEY_COLUMNS,
            struct(*trips.ARRIVAL_ORDER, "total_amount").alias("latest"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = self.amounts.partitioning.values_in(batch)
        with self.amounts.writing():
            existing = self.amounts.rows(days) if self.amounts.exists() else None
            self.amounts.replace_partitions(
                self._absorb(batch, batch_id, existing), days
            )
        totals = (
            self.amounts.read(days)
            .groupBy("pickup_day", "pu_location_id")
            .agg(
                count("*").alias("trip_count"),
                finite_sum("latest.total_amount").alias("total_sum"),
                F.sum(col("records") - 1).alias("superseded_rows"),
            )
        )
        self.totals.write_partitions(totals)

    @staticmethod
    def _absorb(
        batch: DataFrame, batch_id: int, existing: DataFrame | None
    ) -> DataFrame:
        """Merge the batch with the existing state, returning each trip's latest record and record count.

        Trips already stamped with this ``batch_id`` keep their count, so a replayed batch is not double-counted.
        """
        combined = batch.withColumns(
            {"records": lit(1).cast("bigint"), "batch_id": lit(None).cast("bigint")}
        )
        if existing is not None:
            combined = combined.unionByName(existing)
        previous_attempt_count = F.max(
            when(col("batch_id") == batch_id, col("records"))
        )
        return combined.groupBy(*trips.KEY_COLUMNS).agg(
            F.max("latest").alias("latest"),
            coalesce(previous_attempt_count, F.sum("records")).alias("records"),
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
