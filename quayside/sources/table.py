"""Format-independent table interface and partitioning helpers."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructField, StructType

from quayside.operators.merge import MergeRule

PartitionValue = date | int | None


@dataclass(frozen=True)
class Partitioning:
    """Partition spec. The partition ``column`` is either derived from ``source`` or is the source column itself."""

    column: str
    source: str
    data_type: str
    buckets: int | None = None
    range_bits: int = 0

    @property
    def is_derived(self) -> bool:
        return self.column != self.source

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        value = (
            pmod(xxhash64(self.source), lit(self.buckets))
            if self.buckets
            else col(self.source)
        )
        return (shiftright(value, self.range_bits) if self.range_bits else value).cast(
            self.data_type
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        return df.withColumn(self.column, self.value())

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Drop the partition column from ``df`` if it is derived."""
        return df.drop(self.column) if self.is_derived else df

    def values_in(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``df``. The result is bounded by the number of days or buckets."""
        return [row[0] for row in df.select(self.value()).distinct().collect()]

    def only(self, df: DataFrame, values: Collection[PartitionValue]) -> DataFrame:
        """Filter ``df`` to the given partitions."""
        return self.add_to(df).filter(self.is_among(values)).select(df.columns)

    def is_among(self, values: Collection[PartitionValue]) -> Column:
        """Build a partition pruning predicate for the given values. Null is a valid partition value."""
        literals = ", ".join(
            f"CAST('{value}' AS {self.data_type})"
            for value in values
            if value is not None
        )
        predicate = expr(f"{self.column} IN ({literals})") if literals else lit(False)
        return predicate | isnull(self.column) if None in values else predicate


def by_day(column: str, source: str | None = None) -> Partitioning:
    """Partition by the date of a timestamp column, or directly by a date column."""
    return Partitioning(column, source or column, "date")


def by_hash(source: str, buckets: int) -> Partitioning:
    """Partition by a hash of a column, for keyed tables without a natural date column."""
    return Partitioning(f"{source}_bucket", source, "int", buckets)


def by_range(source: str, bits: int) -> Partitioning:
    """Partition an increasing numeric column into ranges of ``2 ** bits`` values to colocate recent rows."""
    return Partitioning(f"{source}_range", source, "bigint", range_bits=bits)


def by_batch() -> Partitioning:
    """Partition a streaming log table by micro-batch, so a retried batch overwrites its own rows."""
    return Partitioning("batch_id", "batch_id", "bigint")


def sql_string_literal(text: str) -> str:
    """Quote and escape a SQL string literal, for DDL clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table(ABC):
    """A partitioned table, named ``[catalog.]namespace.table`` in a catalog that the caller has configured.

    Every write creates the namespace and the table if they are missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partitioning: Partitioning,
        location: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.partitioning = partitioning
        self.location = location
        self._name_parts = [
            "`" + part.replace("`", "``") + "`" for part in name.split(".")
        ]
        self.identifier = ".".join(self._name_parts)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, including the partition column."""
        df = self.spark.table(self.identifier)
        if self.partitioning.column not in df.columns:
            df = self.partitioning.add_to(df)
        return (
            df
            if partitions is None
            else df.filter(self.partitioning.is_among(partitions))
        )

    def rows(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Like :meth:`read`, but drop the partition column if it is derived."""
        return self.partitioning.remove_from(self.read(partitions))

    def writing(self) -> AbstractContextManager:
        """Return a context manager that guards a read-modify-write against concurrent writers. No-op by default."""
        return nullcontext()

    def upsert(
        self,
        changes: DataFrame,
        rule: MergeRule,
        partitions: Collection[PartitionValue] | None = None,
    ) -> None:
        """Merge ``changes`` into the table, creating it if needed. Partitions without changes are not modified.

        ``changes`` is evaluated more than once, so pass a scan rather than an expensive plan. A key must always map
        to the same partition. If the affected ``partitions`` are already known, pass them to avoid an extra scan.
        """
        with self.writing():
            if self.exists():
                self._merge(
                    changes,
                    rule,
                    (
                        self.partitioning.values_in(changes)
                        if partitions is None
                        else partitions
                    ),
                )
            else:
                self.write_partitions(rule.insertable(changes))

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add any missing columns to the schema. No files are rewritten; the new columns are null for existing rows."""
        existing_columns = self.read().columns
        if new_fields := StructType(
            [field for field in fields if field.name not in existing_columns]
        ):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
            )

    def padded(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as typed nulls."""
        table_schema = self.rows().schema if self.exists() else []
        missing_fields = [
            field for field in table_schema if field.name not in df.columns
        ]
        return df.select(
            "*",
            *[
                lit(None).cast(field.dataType).alias(field.name)
                for field in missing_fields
            ],
        )

    def _create_namespace(self) -> None:
        if namespace := ".".join(self._name_parts[:-1]):
            location_sql = (
                f"LOCATION {sql_string_literal(posixpath.dirname(self.location))}"
                if self.location
                else ""
            )
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_sql}")

    @abstractmethod
    def write_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` (dynamic partition overwrite)."""

    @abstractmethod
    def replace_partitions(
        self, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from this table."""

    @abstractmethod
    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""

    @abstractmethod
    def redefine(self, df: DataFrame) -> None:
        """Like :meth:`replace_all`, but allow the schema to change."""

    @abstractmethod
    def _merge(
        self,
        changes: DataFrame,
        rule: MergeRule,
        partitions: Collection[PartitionValue],
    ) -> None:
        """Merge ``changes`` into the existing table. Every change must belong to one of ``partitions``."""
