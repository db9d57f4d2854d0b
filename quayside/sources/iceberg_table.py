"""Tables in an Iceberg catalog. The session needs the Iceberg runtime and ``spark.sql.catalog.*`` settings."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, time
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, DataFrameWriterV2
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.functions import partitioning as transforms

from quayside.functions.clock import timestamp_literal
from quayside.operators.merge import MergeRule
from quayside.sources.table import PartitionValue, Table

# Properties for new tables: format version 2, which supports row-level changes, and the compression codec.
TABLE_PROPERTIES = {"format-version": "2", "write.parquet.compression-codec": "snappy"}


class IcebergTable(Table):
    """A table where each write is one atomic commit. Daily partitions use hidden partitioning, not a stored column."""

    @property
    def _hides_partition(self) -> bool:
        return self.partitioning.is_derived and self.partitioning.data_type == "date"

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        df = super().read()
        return df if partitions is None else df.filter(self._is_among(partitions))

    def write_partitions(self, df: DataFrame) -> None:
        if self.exists():
            self._stored_form(df).writeTo(self.identifier).overwritePartitions()
        else:
            self._definition(df).create()

    def redefine(self, df: DataFrame) -> None:
        self._definition(df).createOrReplace()

    def _definition(self, df: DataFrame) -> DataFrameWriterV2:
        self._create_namespace()
        writer = self._stored_form(df).writeTo(self.identifier)
        for name, value in (
            TABLE_PROPERTIES | ({"location": self.location} if self.location else {})
        ).items():
            writer = writer.tableProperty(name, value)
        partition_expr = (
            transforms.days(self.partitioning.source)
            if self._hides_partition
            else col(self.partitioning.column)
        )
        return writer.using("iceberg").partitionedBy(partition_expr)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        self._overwrite(df, self._is_among(partitions))

    def replace_all(self, df: DataFrame) -> None:
        self._overwrite(df, lit(True))

    def _overwrite(self, df: DataFrame, condition: Column) -> None:
        if self.exists():
            self._stored_form(df).writeTo(self.identifier).overwrite(condition)
        else:
            self.write_partitions(df)

    def _merge(
        self,
        changes: DataFrame,
        rule: MergeRule,
        affected_partitions: Collection[PartitionValue],
    ) -> None:
        target = self._name_parts[-1]
        equality_op = "<=>" if rule.null_safe else "="
        key_condition = reduce(
            and_,
            [
                expr(f"{target}.`{key}` {equality_op} incoming.`{key}`")
                for key in rule.keys
            ],
        )
        partition_filter = self._is_among(affected_partitions, f"{target}.")
        is_delete = (
            col(f"incoming.{rule.delete_flag}") if rule.delete_flag else lit(False)
        )
        should_apply = lit(True)
        if rule.newer_by:
            source_version, target_version = (
                struct(*[f"{side}.`{name}`" for name in rule.newer_by])
                for side in ("incoming", target)
            )
            should_apply = source_version >= target_version
        writer = (
            self._stored_form(changes)
            .alias("incoming")
            .mergeInto(self.identifier, partition_filter & key_condition)
        )
        if not rule.insert_only:
            writer = (
                writer.whenMatched(should_apply & is_delete)
                .delete()
                .whenMatched(should_apply)
                .updateAll()
            )
        writer.whenNotMatched(~is_delete).insertAll().merge()

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return (
            self.partitioning.remove_from(df)
            if self._hides_partition
            else self.partitioning.add_to(df)
        )

    def _is_among(
        self, partitions: Collection[PartitionValue], qualifier: str = ""
    ) -> Column:
        """Build a partition filter on stored columns only, so the catalog can use it for pruning and overwrites."""
        column = col(
            qualifier
            + (
                self.partitioning.source
                if self._hides_partition
                else self.partitioning.column
            )
        )

        def matches_partition(value: PartitionValue) -> Column:
            if value is None:
                return column.isNull()
            if self._hides_partition:
                return column.between(
                    *(
                        timestamp_literal(datetime.combine(value, bound))
                        for bound in (time.min, time.max)
                    )
                )
            return column == value

        return reduce(
            or_, [matches_partition(value) for value in partitions], lit(False)
        )
