"""Catalog tables stored as plain, partitioned Snappy Parquet, with no table format dependency."""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from quayside.errors import ConfigurationError
from quayside.frames import get_parallelism, create_local_dataframe
from quayside.functions.clock import utc_now
from quayside.operators.dedup import HOT_KEY_ROWS
from quayside.operators.merge import (
    MergeRule,
    get_unmatched_changes,
    find_matched_partitions,
    merge,
    merge_sorted,
)
from quayside.sources.lease import lease
from quayside.sources.storage import Folder
from quayside.sources.table import PartitionValue, Table, sql_string_literal
from quayside.sources.tasks import map_files

log = logging.getLogger(__name__)

LayoutTransform = Callable[[DataFrame], DataFrame]

_SCHEMA_FILE = ".schema.json"
# Spark's placeholder for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionFiles(NamedTuple):
    """Count and total size of a partition's data files."""

    count: int
    size_bytes: int


class ParquetTable(Table):
    """A Parquet table updated by appending to or overwriting entire partitions.

    Spark's partition overwrite is not atomic: a job that fails during commit can leave a partition missing. That is
    recoverable if the rows came from another source, but loses data if they came from the partition itself. Upserts
    and similar rewrites therefore stage their files in the table's ``.rewrites`` directory and write a manifest of the
    files to swap before moving any. The next reader or writer completes an interrupted swap. Replaced files are
    retained in ``.replaced``, with one directory per rewrite.
    """

    _confirm_lease: Callable[[], None] | None = None

    @cached_property
    def folder(self) -> Folder:
        """The table directory, resolved from the catalog, then the configured location, then Spark's warehouse."""
        if super().exists():
            metadata = json.loads(
                self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {self.identifier} AS JSON"
                ).first()[0]
            )
            column = self.partitioning.column
            if metadata.get("provider", "").lower() != "parquet" or metadata.get(
                "partition_columns"
            ) != [column]:
                raise ConfigurationError(
                    f"{self.name} is not a Parquet table partitioned by {column}"
                )
            return Folder.at(self.spark, unquote(metadata["location"]))
        namespace, table = ["default", *self.name.split(".")][-2:]
        warehouse_dir = self.spark.conf.get("spark.sql.warehouse.dir")
        return Folder.at(
            self.spark, self.location or f"{warehouse_dir}/{namespace}.db/{table}"
        )

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if only its files remain from an earlier session."""
        if super().exists():
            return True
        if self.folder.info(_SCHEMA_FILE).is_file:
            self._register(
                StructType.fromJson(json.loads(self.folder.read(_SCHEMA_FILE)))
            )
        elif any(self.folder.entries(name) for name in self._partition_folders()):
            df = self.spark.read.parquet(self.folder.uri)
            column = self.partitioning.column
            self._register(
                df.withColumn(
                    column, col(column).cast(self.partitioning.data_type)
                ).schema
            )
        else:
            return False
        self._update_catalog()
        return True

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table after completing any pending rewrite. Raise if that rewrite's writer is still active."""
        if not self.exists():
            raise ConfigurationError(
                f"there is no table {self.name}, in the catalog or at {self.folder.uri}"
            )
        with self.writing() if self._unfinished_rewrites() else nullcontext():
            return super().read(partitions)

    def partition_files(self) -> dict[PartitionValue, PartitionFiles]:
        """Return the data file count and size per partition. Listing runs on executors and opens no files."""
        folder = self.folder
        schema = StructType.fromDDL("name string, count bigint, size bigint")

        def get_file_stats(partition: dict) -> list[dict]:
            sizes = [
                entry.size
                for entry in folder.entries(partition["name"])
                if entry.base_name.endswith(".parquet")
            ]
            return (
                [partition | {"count": len(sizes), "size": sum(sizes)}] if sizes else []
            )

        dirs_df = create_local_dataframe(
            self.spark, [(name,) for name in self._partition_folders()], "name string"
        )
        value = substring_index("name", "=", -1).try_cast(self.partitioning.data_type)
        stats_df = map_files(
            dirs_df.repartition(get_parallelism(self.spark)), get_file_stats, schema
        ).select(value, "count", "size")
        return {
            value: PartitionFiles(count, size)
            for value, count, size in stats_df.collect()
        }

    @contextmanager
    def writing(self) -> Iterator[None]:
        if self._confirm_lease:
            yield
            return
        with lease(self.folder / ".writers") as self._confirm_lease:
            try:
                for rewrite in self._unfinished_rewrites():
                    self._exchange_files(rewrite)
                    log.warning(
                        "finished an interrupted rewrite of %s; %s is no longer needed",
                        self.name,
                        rewrite.uri,
                    )
                if self.exists():
                    self._update_catalog()
                yield
            finally:
                self._confirm_lease = None

    def add_columns(self, fields: Iterable[StructField]) -> None:
        with self.writing():
            super().add_columns(fields)
            self._note_schema()

    def write_partitions(
        self, df: DataFrame, layout: LayoutTransform | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``.

        ``layout`` distributes the rows across write tasks. By default adaptive query execution rebalances them, which
        writes one file for a small partition and splits a skewed one across many tasks.
        """
        with self.writing():
            if self.exists():
                self._require_same_columns(df)
            else:
                self._create(df)
            self._confirm_lease()
            writer = self._writer(self._arranged(df, layout))
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.folder.uri)
            self._update_catalog()

    def replace_all(self, df: DataFrame) -> None:
        with self.writing():
            stale_partitions = (
                self._left_empty(df, self.partitioning.values_in(self.read()))
                if self.exists()
                else []
            )
            self.write_partitions(df)
            self._empty(stale_partitions)

    def redefine(self, df: DataFrame) -> None:
        with self.writing():
            if self.exists() and self._differing_columns(df):
                if self.spark.catalog.getTable(self.identifier).tableType != "EXTERNAL":
                    raise ConfigurationError(
                        f"{self.name} has other columns, and the catalog would delete it with its entry"
                    )
                self.spark.sql(f"DROP TABLE {self.identifier}")
                self._create(df)
                self._update_catalog()
            self.replace_all(df)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        layout: LayoutTransform | None = None,
    ) -> None:
        with self.writing():
            if not self.exists():
                self.write_partitions(df, layout)
            elif partitions:
                self._require_same_columns(df)
                self._rewrite(self._arranged(df, layout), partitions)

    def _merge(
        self,
        changes_df: DataFrame,
        rule: MergeRule,
        affected_partitions: Collection[PartitionValue],
    ) -> None:
        """Rewrite partitions where a change matches an existing row and append to the rest, in a single write."""
        self._require_same_columns(rule.insertable(changes_df))
        if rule.insert_only:
            self._rewrite(
                self._arranged(
                    get_unmatched_changes(
                        self.rows(affected_partitions), changes_df, rule
                    )
                ),
                replaced=(),
            )
        elif matched := self._matched(changes_df, rule, affected_partitions):
            self._rewrite(self._merged(changes_df, rule, matched), replaced=matched)
        elif affected_partitions:
            self._rewrite(self._arranged(rule.insertable(changes_df)), replaced=())

    def _matched(
        self,
        changes_df: DataFrame,
        rule: MergeRule,
        affected_partitions: Collection[PartitionValue],
    ) -> dict[PartitionValue, bool]:
        """Map each partition with matching rows to whether it has a hot key or multiple changes for one key."""
        partition_dirs = self._partition_folders()
        existing = [
            value
            for value in affected_partitions
            if self._folder_name(value) in partition_dirs
        ]
        if not existing:
            return {}
        candidates_df = self.partitioning.add_to(changes_df).filter(
            self.partitioning.is_among(existing)
        )
        matches = find_matched_partitions(
            candidates_df, self.read(existing), rule, self.partitioning.column
        ).collect()
        return {
            value: max_existing > HOT_KEY_ROWS or max_changes > 1
            for value, max_existing, max_changes in matches
        }

    def _merged(
        self,
        changes_df: DataFrame,
        rule: MergeRule,
        matched: dict[PartitionValue, bool],
    ) -> DataFrame:
        """Return merged rows ready to write. Joins cost more but can split a key, so only skewed partitions use them."""
        skewed = [value for value, is_skewed in matched.items() if is_skewed]
        is_unskewed = ~self.partitioning.is_among(skewed).eqNullSafe(True)
        merge_inputs = [
            df.filter(is_unskewed)
            for df in (self.read(matched), self.partitioning.add_to(changes_df))
        ]
        unskewed_df = merge_sorted(*merge_inputs, rule, self.partitioning.column)
        if not skewed:
            return unskewed_df
        skewed_df = merge(
            self.rows(skewed), self.partitioning.only(changes_df, skewed), rule
        )
        return unskewed_df.unionByName(self._arranged(skewed_df))

    def _arranged(
        self, df: DataFrame, layout: LayoutTransform | None = None
    ) -> DataFrame:
        """Add the partition column and distribute the rows across write tasks."""
        df = self.partitioning.add_to(df)
        return layout(df) if layout else df.hint("rebalance", self.partitioning.column)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(self.partitioning.column).option(
            "compression", "snappy"
        )

    def _rewrite(self, df: DataFrame, replaced: Collection[PartitionValue]) -> None:
        """Stage ``df`` and add it to the table, swapping out all existing files in the ``replaced`` partitions."""
        rewrite = (
            self.folder
            / ".rewrites"
            / f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
        )
        staging_dir = rewrite / "files"
        self._writer(df).parquet(staging_dir.uri)
        new_keys = [
            staging_dir.key_of(entry)
            for entry in staging_dir.entries(recursive=True)
            if entry.is_file
        ]
        old_entries = [
            entry
            for value in replaced
            for entry in self.folder.entries(self._folder_name(value))
        ]
        old_keys = [self.folder.key_of(entry) for entry in old_entries if entry.is_file]
        self._confirm_lease()
        rewrite.write(
            "ready",
            json.dumps(
                {"out": old_keys, "in": [key for key in new_keys if "/" in key]}
            ).encode(),
        )
        self._exchange_files(rewrite)
        self._update_catalog()
        rewrite.filesystem.delete_dir(rewrite.path)

    def _unfinished_rewrites(self) -> list[Folder]:
        rewrites = [
            self.folder / self.folder.key_of(entry)
            for entry in self.folder.entries(".rewrites")
        ]
        ready = [rewrite for rewrite in rewrites if rewrite.info("ready").is_file]
        return [rewrite for rewrite in ready if not rewrite.info("applied").is_file]

    def _exchange_files(self, rewrite: Folder) -> None:
        """Apply a rewrite's pending file moves. This is idempotent because file names are never reused."""

        def move_if_exists(source: Folder, target: Folder, key: str) -> None:
            if source.info(key).is_file:
                source.move(key, target)

        manifest = json.loads(rewrite.read("ready"))
        backup_dir = self.folder / ".replaced" / posixpath.basename(rewrite.path)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    partial(move_if_exists, self.folder, backup_dir), manifest["out"]
                )
            )
            list(
                pool.map(
                    partial(move_if_exists, rewrite / "files", self.folder),
                    manifest["in"],
                )
            )
        rewrite.write("applied", b"")

    def _left_empty(
        self, df: DataFrame, partitions: Collection[PartitionValue]
    ) -> list[str]:
        """Return the given partitions that have no rows in ``df``, as SQL literals."""
        populated = set(self.partitioning.values_in(df)) if partitions else set()
        return [
            "NULL" if value is None else f"'{value}'"
            for value in partitions
            if value not in populated
        ]

    def _empty(self, partition_literals: list[str]) -> None:
        column = self.partitioning.column
        for literal in partition_literals:
            empty_df = self.spark.createDataFrame(
                [], self.read().drop(column).schema
            ).limit(0)
            statement = f"INSERT OVERWRITE {self.identifier} PARTITION ({column} = {literal}) SELECT * FROM {{nothing}}"
            self.spark.sql(statement, nothing=empty_df)

    def _register(self, schema: StructType) -> None:
        self._create_namespace()
        self.spark.sql(
            f"CREATE TABLE {self.identifier} ({schema.toNullable().toDDL()}) "
            "USING parquet OPTIONS (compression 'snappy') "
            f"PARTITIONED BY ({self.partitioning.column}) LOCATION {sql_string_literal(self.folder.uri)}"
        )

    def _create(self, df: DataFrame) -> None:
        self._register(self.partitioning.add_to(df).schema)
        self._note_schema()

    def _note_schema(self) -> None:
        """Persist the schema, which can't be inferred from one data file if the table is empty or has added columns."""
        self.folder.write(
            _SCHEMA_FILE, self.spark.table(self.identifier).schema.json().encode()
        )

    def _folder_name(self, value: PartitionValue) -> str:
        return (
            f"{self.partitioning.column}={_NULL_PARTITION if value is None else value}"
        )

    def _partition_folders(self) -> set[str]:
        prefix = f"{self.partitioning.column}="
        return {
            entry.base_name
            for entry in self.folder.entries()
            if entry.base_name.startswith(prefix)
        }

    def _update_catalog(self) -> None:
        """Sync the catalog and session cache with storage, including files a failed writer left unregistered."""
        registered = {
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        }
        if self._partition_folders() - registered:
            self.spark.catalog.recoverPartitions(self.identifier)
        else:
            self.spark.catalog.refreshTable(self.identifier)

    def _differing_columns(self, df: DataFrame) -> set[tuple[str, str]]:
        return set(self.partitioning.add_to(df).dtypes) ^ set(
            self.spark.table(self.identifier).dtypes
        )

    def _require_same_columns(self, df: DataFrame) -> None:
        """Raise on a schema mismatch. Path-based writes skip the catalog's check, and mixed schemas break reads."""
        if mismatches := self._differing_columns(df):
            raise ConfigurationError(
                f"the rows do not fit the table {self.name}; they differ in {sorted(mismatches)}"
            )
