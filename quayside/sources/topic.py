"""The chunk event topic, backed by Kafka or, when no broker is available, a directory of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from quayside.functions.clock import timestamp_literal, utc_now
from quayside.sources.feed import Feed

MESSAGE_SCHEMA = "topic_partition int, topic_offset bigint, sent_at timestamp_ntz, msg_key string, msg_value string"
_OFFSET_MARKER = ".offset"


class Topic(Protocol):
    """A topic of keyed messages. Reads use ``MESSAGE_SCHEMA`` and start from the earliest offset."""

    def publish(self, messages: DataFrame, order_by: str) -> None:
        """Publish ``msg_key`` and ``msg_value``, ordered by ``order_by`` within each key. Raises on failure."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self) -> DataFrame:
        """Read the messages as a streaming DataFrame."""


class FolderTopic(Feed):
    """A directory-backed topic. Concurrent publishers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        files_per_batch: int | None = None,
        partitions: int = 3,
    ):
        super().__init__(spark, location, MESSAGE_SCHEMA, files_per_batch)
        self.partitions = partitions

    def publish(self, messages: DataFrame, order_by: str) -> None:
        """Append the messages. Offsets increase with gaps, so tasks can assign them in parallel even within a key."""
        first_offset = self._next_offset()
        self.append(
            messages.orderBy("msg_key", order_by).select(
                pmod(xxhash64("msg_key"), lit(self.partitions))
                .cast("int")
                .alias("topic_partition"),
                (monotonically_increasing_id() + first_offset).alias("topic_offset"),
                timestamp_literal(utc_now()).alias("sent_at"),
                "msg_key",
                "msg_value",
            )
        )

    def _next_offset(self) -> int:
        """Compute and save the next offset. Parquet statistics let the scan skip data older than the last publish."""
        saved_offset = (
            int(self.folder.read(_OFFSET_MARKER))
            if self.folder.info(_OFFSET_MARKER).is_file
            else 0
        )
        max_offset = (
            self.read()
            .filter(col("topic_offset") >= saved_offset)
            .agg(F.max("topic_offset"))
            .first()[0]
        )
        next_offset = saved_offset if max_offset is None else max_offset + 1
        self.folder.write(_OFFSET_MARKER, str(next_offset).encode())
        return next_offset


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector; pass its ``kafka.*`` settings in ``options``."""

    spark: SparkSession
    bootstrap_servers: str
    name: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, order_by: str) -> None:
        """Publish the messages. Kafka only guarantees ordering per producer, so each key is sent by a single task."""
        sorted_messages = messages.repartition("msg_key").sortWithinPartitions(
            "msg_key", order_by
        )
        records = sorted_messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return parse_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self) -> DataFrame:
        """Read the messages as a streaming DataFrame."""
        rate_limit = (
            {"maxOffsetsPerTrigger": self.messages_per_batch}
            if self.messages_per_batch
            else {}
        )
        return parse_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self._subscription(), **rate_limit)
            .load()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``MESSAGE_SCHEMA``."""
    sent_at = convert_timezone(None, lit("UTC"), col("timestamp").cast("timestamp_ntz"))
    return records.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        sent_at.alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
