"""A namespace of tables that share a format and a parent directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayside.sources.iceberg_table import IcebergTable
from quayside.sources.parquet_table import ParquetTable
from quayside.sources.table import Partitioning, Table, by_batch, by_day, by_hash

TABLE_FORMATS = {"parquet": ParquetTable, "iceberg": IcebergTable}
DEFAULT_NAMESPACE = "bronze"
DEFAULT_TRIP_TABLE = "taxi_trips"
DEFAULT_BUCKETS = 64


@dataclass(frozen=True)
class Warehouse:
    """Storage configuration and factory for a job's tables.

    namespace: ``database`` or ``catalog.database``.
    location: the parent directory for new tables. Defaults to the catalog's location.
    buckets: the number of hash partitions in tables keyed by upload. Must not change once such a table exists.
    """

    spark: SparkSession
    namespace: str = DEFAULT_NAMESPACE
    location: str | None = None
    table_format: str = "parquet"
    buckets: int = DEFAULT_BUCKETS

    def table(self, name: str, partitioning: Partitioning) -> Table:
        """Return a handle to a table in this namespace. The table need not exist yet."""
        location = f"{self.location.rstrip('/')}/{name}" if self.location else None
        return TABLE_FORMATS[self.table_format](
            self.spark, f"{self.namespace}.{name}", partitioning, location
        )

    def trip_table(self, name: str = DEFAULT_TRIP_TABLE) -> Table:
        """Return a trip table partitioned by pickup day."""
        return self.table(name, by_day("pickup_day", "pickup_datetime"))

    def keyed_table(self, name: str, key: str = "upload_id") -> Table:
        """Return a table hash-partitioned on its leading key column."""
        return self.table(name, by_hash(key, self.buckets))

    def batch_log(self, name: str) -> Table:
        """Return a log table with one partition per micro-batch."""
        return self.table(name, by_batch())
