"""Load each landed dataset into its own typed table, with a schema inferred from its files."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnull,
    lit,
    lower,
    size,
    struct,
    when,
)

from quayside.functions.csv import TYPE_INFERENCE_PATTERNS
from quayside.functions.naming import extract_dataset_name
from quayside.functions.parsing import is_full_match
from quayside.plans.landing import ALL_DATASETS
from quayside.scratch import Scratch
from quayside.sources.arrow_text import as_text
from quayside.sources.listing import Glob
from quayside.sources.raw_zone import RawFiles, RawZone, type_name
from quayside.sources.table import Table, by_day
from quayside.sources.warehouse import Warehouse

# Lineage columns. A data column whose name collides with one of these gets underscores appended.
SOURCE = "_data_source"
LANDED_AT = "_landed_at"
ROW_NO = "_row_no"
LANDING_DAY = "landing_day"
PROFILE_SCHEMA = """
    dataset_name string, column_name string, column_type string, row_count bigint, null_count bigint,
    rescued_count bigint, number_sum double, latest_time timestamp_ntz
"""


@dataclass(frozen=True)
class DatasetTable:
    """A dataset's column types, its ``records`` table, and the ``rescued`` table of values that failed to parse."""

    dataset_name: str
    column_types: dict[str, str]
    records: Table
    rescued: Table

    def stored_names(self) -> list[str]:
        """Return the column names used in the table, with underscores appended to resolve collisions."""
        used_names = {"", SOURCE, LANDED_AT, ROW_NO, LANDING_DAY}
        names = []
        for column in self.column_types:
            name = column
            while name in used_names or (name != column and name in self.column_types):
                name += "_"
            used_names.add(name)
            names.append(name)
        return names

    def profile(self) -> DataFrame:
        """Profile each stored column: row, null and rescued counts, sum of finite values, and latest timestamp."""

        def build_column_stats(column: str, data_type: str, value: Column) -> Column:
            number = (
                value.cast("double")
                if data_type in ("bigint", "double")
                else lit(None).cast("double")
            )
            timestamp = (
                value if data_type == "timestamp" else lit(None).cast("timestamp_ntz")
            )
            return struct(
                lit(column).alias("column_name"),
                lit(data_type).alias("column_type"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("null_count"),
                F.sum(when(F.abs(number) < float("inf"), number)).alias("number_sum"),
                F.max(timestamp).alias("latest_time"),
            )

        value_cols = [
            col("`" + name.replace("`", "``") + "`") for name in self.stored_names()
        ]
        stats_cols = [
            build_column_stats(*column, value)
            for column, value in zip(self.column_types.items(), value_cols)
        ]
        stats_df = (
            self.records.rows()
            .agg(array(*stats_cols).alias("columns"))
            .select(inline("columns"))
        )
        return stats_df.join(
            self.rescued.rows().groupBy("column_name").count(), "column_name", "left"
        ).select(
            lit(self.dataset_name).alias("dataset_name"),
            *stats_df.columns[:4],
            coalesce("count", lit(0)).alias("rescued_count"),
            *stats_df.columns[4:],
        )


def load_datasets(
    zone: RawZone, warehouse: Warehouse, glob: Glob = ALL_DATASETS
) -> list[DatasetTable]:
    """Fully reload the ``raw_<dataset>`` table of every dataset in the zone.

    Each column gets the narrowest of bigint, double, timestamp and string that covers its types across all files,
    ignoring files that store it as a string. Strings that do not parse as that type become null and are saved in
    ``rescued_<dataset>``. Files that cannot be opened are reported. A corrupt page fails the job before any table changes.
    """
    with Scratch(zone.spark) as scratch:
        files = zone.inspect(zone.discover(glob)).withColumn(
            "dataset_name", extract_dataset_name(col("object_key"))
        )
        raw_files = RawFiles.of(scratch.keep(files)).report_skipped(warehouse)
        datasets = [
            _build_dataset_table(name, columns, warehouse)
            for name, columns in _infer_column_types(raw_files.files).items()
        ]
        staged_dfs = [
            scratch.keep(_read_typed_records(zone, raw_files, dataset))
            for dataset in datasets
        ]
        for dataset, df in zip(datasets, staged_dfs):
            lineage_cols = [SOURCE, LANDED_AT, ROW_NO]
            dataset.records.redefine(
                df.drop("rescued").toDF(*dataset.stored_names(), *lineage_cols)
            )
            dataset.rescued.replace_all(df.select(*lineage_cols, inline("rescued")))
    return datasets


def _infer_column_types(files: DataFrame) -> dict[str, dict[str, str]]:
    observed_types = collect_set(when(col("type") != "string", col("type")))
    common_type = when(size(observed_types) == 0, "string")
    for target_type, narrower_types in (
        ("bigint", ["int"]),
        ("double", ["int", "bigint", "float"]),
        ("timestamp", []),
    ):
        common_type = common_type.when(
            size(array_except(observed_types, lit([target_type, *narrower_types])))
            == 0,
            target_type,
        )
    grouped_fields = files.select("dataset_name", inline("fields")).groupBy(
        "dataset_name", lower("name")
    )
    types_by_dataset = defaultdict(dict)
    for dataset, column, data_type in sorted(
        grouped_fields.agg(common_type.otherwise("string")).collect()
    ):
        types_by_dataset[dataset][column] = data_type
    return types_by_dataset


def _build_dataset_table(
    name: str, column_types: dict[str, str], warehouse: Warehouse
) -> DatasetTable:
    """Build a :class:`DatasetTable` with catalog-safe table names.

    Catalogs are case-insensitive and allow few characters, so unsupported names are sanitized and given a hash suffix
    to avoid collisions.
    """
    safe_name = re.sub(r"[^a-z0-9_]", "_", name.lower())[:100]
    suffix = (
        safe_name
        if safe_name == name
        else f"{safe_name}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"
    )
    tables = [
        warehouse.table(f"{prefix}_{suffix}", by_day(LANDING_DAY, LANDED_AT))
        for prefix in ("raw", "rescued")
    ]
    return DatasetTable(name, column_types, *tables)


def _read_typed_records(
    zone: RawZone, raw_files: RawFiles, dataset: DatasetTable
) -> DataFrame:
    """Read the dataset's typed columns in order, followed by the lineage columns and an array of ``rescued`` values."""
    column_types = dataset.column_types

    def decode_row_group(
        parquet_file: pq.ParquetFile, row_group: int
    ) -> Iterator[list[pa.Array]]:
        """Yield a typed and a text array per column for each batch, populating the one that matches the file's type."""
        file_columns = [name.lower() for name in parquet_file.schema_arrow.names]
        for batch in parquet_file.iter_batches(
            row_groups=[row_group], use_threads=False
        ):
            nulls = pa.nulls(batch.num_rows, pa.string())
            arrays = []
            for name, data_type in column_types.items():
                values = (
                    batch[file_columns.index(name)] if name in file_columns else nulls
                )
                if type_name(values.type) == "string":
                    arrays += [nulls, as_text(values)]
                else:
                    widened = (
                        values.cast(pa.float64(), safe=False)
                        if data_type == "double"
                        else values
                    )
                    arrays += [as_text(widened), nulls]
            yield arrays

    value_cols, rescued_cols = [], []
    for index, (name, data_type) in enumerate(column_types.items()):
        text = col(f"text_{index}")
        valid_text = (
            text
            if data_type == "string"
            else when(is_full_match(text, TYPE_INFERENCE_PATTERNS[data_type]), text)
        )
        stored_type = "timestamp_ntz" if data_type == "timestamp" else data_type
        value = coalesce(f"typed_{index}", valid_text).try_cast(stored_type)
        value_cols.append(value.alias(f"value_{index}"))
        parse_failed = text.isNotNull() & isnull(f"value_{index}")
        rescued_cols.append(
            when(
                parse_failed,
                struct(lit(name).alias("column_name"), text.alias("value_text")),
            )
        )

    dataset_files = replace(
        raw_files,
        files=raw_files.files.filter(col("dataset_name") == dataset.dataset_name),
    )
    decoded_fields = [
        f"{prefix}_{index} string"
        for index in range(len(column_types))
        for prefix in ("typed", "text")
    ]
    df = zone.read_row_groups(
        dataset_files, decode_row_group, decoded_fields, ["modified_at"]
    ).select("*", *value_cols)
    return df.select(
        *[f"value_{index}" for index in range(len(value_cols))],
        *[
            col(name).alias(stored_name)
            for name, stored_name in zip(df.columns, (SOURCE, LANDED_AT, ROW_NO))
        ],
        array_compact(array(*rescued_cols)).alias("rescued"),
    )
