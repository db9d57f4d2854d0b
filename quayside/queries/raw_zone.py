"""Queries that read, audit, compact and salvage raw zone Parquet files with schema drift.

Files skipped during a read are recorded, with the reason, in the working copy's ``skipped_files`` table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_distinct,
    isnull,
    lit,
)

from quayside import trips
from quayside.frames import create_local_dataframe
from quayside.functions.naming import extract_dataset_name, extract_upload_id
from quayside.plans.compaction import TARGET_FILE_BYTES, compact_raw_zone
from quayside.plans.datasets import PROFILE_SCHEMA, load_datasets
from quayside.plans.landing import ALL_DATASETS
from quayside.plans.load import TRIP_FILES
from quayside.plans.salvage import salvage_files
from quayside.reports import raw_files as reports
from quayside.scratch import keep
from quayside.sources.listing import Glob
from quayside.sources.raw_zone import RawFiles, column_names, write_skipped_files
from quayside.sources.snapshot import WorkingCopy
from quayside.sources.table import by_day

ALL_TRIP_LAYOUTS = Glob("{taxi,taxi_v2}/*/*.parquet")
EVOLVED_COLUMNS = (*trips.RAW_COLUMNS, "airport_fee")


def raw_file_audit(
    spark: SparkSession, snapshot_dir: str, glob: Glob = TRIP_FILES
) -> DataFrame:
    """Report how the trip load would handle each object in the raw zone."""
    return reports.file_audit(WorkingCopy(spark, snapshot_dir).restore_raw_zone(), glob)


def raw_schema_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report schema drift as the data types observed per dataset and column."""
    return reports.detect_schema_drift(
        WorkingCopy(spark, snapshot_dir).restore_raw_zone(), ALL_DATASETS
    )


def raw_scan_drift(
    spark: SparkSession, snapshot_dir: str, glob: Glob = TRIP_FILES
) -> DataFrame:
    """Return records from all readable trip files as strings, with their source file, row number and upload ID."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    raw_zone = working_copy.restore_raw_zone()
    files_df = raw_zone.discover(glob).withColumn(
        "upload_id", extract_upload_id(col("object_key"))
    )
    inspected_files = RawFiles.of(keep(raw_zone.inspect(files_df))).report_skipped(
        working_copy.warehouse
    )
    raw_df = raw_zone.read_text(
        inspected_files.require_any().require_layout(trips.RAW_COLUMNS),
        trips.RAW_COLUMNS,
        ["upload_id"],
    )
    return raw_df.select("data_source", "row_no", "upload_id", *trips.RAW_COLUMNS)


def raw_union_evolved(
    spark: SparkSession, snapshot_dir: str, glob: Glob = ALL_TRIP_LAYOUTS
) -> DataFrame:
    """Union records from the old and new trip schemas, with the number of columns missing from each source file."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    raw_zone = working_copy.restore_raw_zone()
    metadata_columns = {
        "dataset_name": extract_dataset_name(col("object_key")),
        "absent_columns": array_size(
            array_except(lit(list(EVOLVED_COLUMNS)), column_names())
        ),
    }
    inspected_files = RawFiles.of(
        keep(raw_zone.inspect(raw_zone.discover(glob)).withColumns(metadata_columns))
    ).report_skipped(working_copy.warehouse)
    raw_df = raw_zone.read_text(
        inspected_files, EVOLVED_COLUMNS, list(metadata_columns)
    )
    return raw_df.select("data_source", "row_no", *metadata_columns, *EVOLVED_COLUMNS)


def raw_zone_compaction(
    spark: SparkSession, snapshot_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the trip files by landing day and return file, row and null counts per partition."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    compacted_table = working_copy.warehouse.table(
        "compacted_trips", by_day("landing_day", "modified_at")
    )
    write_skipped_files(
        compact_raw_zone(
            working_copy.restore_raw_zone(), compacted_table, target_bytes=target_bytes
        ),
        working_copy.warehouse,
    )
    nulls_per_row = sum(isnull(name).cast("int") for name in trips.RAW_COLUMNS)
    file_stats_df = (
        compacted_table.read()
        .groupBy("landing_day", "data_source", col("_metadata.file_path"))
        .agg(count("*").alias("rows"), F.sum(nulls_per_row).alias("nulls"))
    )
    return file_stats_df.groupBy("landing_day").agg(
        count_distinct("data_source").alias("source_files"),
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        count_distinct("file_path").alias("file_count"),
    )


def raw_salvage_damaged_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Recover readable data from every Parquet object, including quarantined ones, and report data loss per file."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    raw_zone = working_copy.restore_raw_zone()
    return salvage_files(
        raw_zone,
        raw_zone.objects().filter(col("object_key").endswith(".parquet")),
        working_copy.warehouse,
    ).losses


def raw_datasets_to_tables(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load each raw zone dataset into its own typed table and return the column profiles of those tables."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    profiles = [
        dataset.profile()
        for dataset in load_datasets(
            working_copy.restore_raw_zone(), working_copy.warehouse
        )
    ]
    return reduce(
        DataFrame.union, profiles, create_local_dataframe(spark, [], PROFILE_SCHEMA)
    )
