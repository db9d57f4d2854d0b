"""Consumers that persist events from the chunk topic.

These streams are stateless. Redelivered messages are deduplicated against the rows already in the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, lit

from quayside.operators.dedup import latest_per_key
from quayside.operators.events import (
    CHUNK_KEY,
    EVENT_FIELDS,
    MESSAGE_ID,
    ROUTING_FIELDS,
    SEND_ORDER,
    decode_events,
    get_valid_events,
)
from quayside.operators.merge import MergeRule
from quayside.scratch import Scratch
from quayside.sources.table import by_range
from quayside.sources.topic import Topic
from quayside.sources.warehouse import Warehouse
from quayside.streaming.job import StreamJob

# An insert-only merge makes message redelivery a no-op.
_INSERT_ONLY_RULE = MergeRule(MESSAGE_ID, insert_only=True)
# A batch contains adjacent offsets, so it touches only a few partitions however large the topic grows.
_OFFSET_PARTITIONING = by_range("topic_offset", 20)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw value and rejection reason."""
    return decoded.filter(isnotnull("reason")).drop(*EVENT_FIELDS)


class EventRouter(StreamJob):
    """Writes each message's four chunk routing fields, where they can be parsed, to ``routes``."""

    def __init__(self, topic: Topic, warehouse: Warehouse, checkpoint: str):
        super().__init__(checkpoint)
        self.topic = topic
        self.routes = warehouse.table("chunk_routes", _OFFSET_PARTITIONING)

    def stream(self) -> DataFrame:
        return decode_events(self.topic.stream()).select(
            *MESSAGE_ID, "msg_key", *ROUTING_FIELDS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.routes.upsert(
            batch.distinct().withColumn("batch_id", lit(batch_id).cast("bigint")),
            _INSERT_ONLY_RULE,
        )


class EventValidator(StreamJob):
    """Splits messages into typed ``valid`` events and ``rejected`` messages."""

    def __init__(self, topic: Topic, warehouse: Warehouse, checkpoint: str):
        super().__init__(checkpoint)
        self.topic = topic
        self.valid = warehouse.table("valid_events", _OFFSET_PARTITIONING)
        self.rejected = warehouse.table("rejected_events", _OFFSET_PARTITIONING)

    def stream(self) -> DataFrame:
        return decode_events(self.topic.stream())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_events = batch.filter(isnull("reason"))
        partitions = _OFFSET_PARTITIONING.values_in(batch)
        self.valid.upsert(
            valid_events.select(*SEND_ORDER, *EVENT_FIELDS).distinct(),
            _INSERT_ONLY_RULE,
            partitions,
        )
        self.rejected.upsert(
            get_rejected_messages(batch).distinct(), _INSERT_ONLY_RULE, partitions
        )


class ManifestKeeper(StreamJob):
    """Maintains ``manifest`` with one row per chunk: its most recently sent event and its message count."""

    def __init__(self, topic: Topic, warehouse: Warehouse, checkpoint: str):
        super().__init__(checkpoint)
        self.topic = topic
        self.announcements = warehouse.keyed_table("chunk_announcements")
        self.manifest = warehouse.keyed_table("chunk_manifest")

    def stream(self) -> DataFrame:
        return get_valid_events(self.topic.stream()).select(
            *CHUNK_KEY,
            "dataset_name",
            "filename",
            "chunk_size_mb",
            "row_count",
            "published_at",
            *SEND_ORDER,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        buckets = self.manifest.partitioning.values_in(batch)
        self.announcements.upsert(batch.distinct(), _INSERT_ONLY_RULE, buckets)
        events = self.announcements.rows(buckets).join(
            batch, list(CHUNK_KEY), "left_semi"
        )
        latest_events = latest_per_key(
            events, CHUNK_KEY, SEND_ORDER, count("*").alias("message_count")
        )
        with Scratch(batch.sparkSession) as scratch:
            self.manifest.upsert(
                scratch.keep(latest_events.drop(*SEND_ORDER)),
                MergeRule(CHUNK_KEY),
                buckets,
            )
