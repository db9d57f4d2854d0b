"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from quayside.scratch import Scratch
from quayside.sources.table import Table


class StreamJob(ABC):
    """Base class for a streaming query with a ``foreachBatch`` sink.

    Spark replays the uncommitted batch after a restart, so :meth:`process` must be idempotent. Streaming
    aggregations run in update mode, so a batch contains only the groups that changed. No job sets a watermark,
    because late events and trips must never be dropped.
    """

    #: Whether to materialise each batch. This updates stream state exactly once, allows repeated reads, and moves the
    #: work to the caller's session, where AQE is enabled. Stateless jobs that read each batch once can disable it.
    stores_batches = True

    def __init__(self, checkpoint: str):
        self.checkpoint = checkpoint

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch."""

    def run(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with any Spark trigger, for example ``processingTime="1 hour"``."""
        stream = self.stream()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with Scratch(stream.sparkSession) as scratch:
                self.process(
                    scratch.keep(batch) if self.stores_batches else batch, batch_id
                )

        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def write_batch_log(log_table: Table, df: DataFrame, batch_id: int) -> None:
    """Write ``df`` to a batch log table, overwriting the output of any earlier attempt at this batch."""
    log_table.write_partitions(df.withColumn("batch_id", lit(batch_id)))
