"""Compact small files into larger ones, in a table or in the raw zone."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, least, xxhash64

from quayside import trips
from quayside.functions.text import MIB
from quayside.operators.layout import spread_over_files
from quayside.plans.load import FILE_ARRIVAL_ORDER, TRIP_FILES, read_trip_files
from quayside.scratch import Scratch, keep
from quayside.sources.listing import Glob
from quayside.sources.parquet_table import ParquetTable, PartitionFiles
from quayside.sources.raw_zone import RawZone
from quayside.sources.table import PartitionValue

TARGET_FILE_BYTES = 128 * MIB


def compact_table(
    table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[PartitionValue, tuple[int, int]]:
    """Rewrite fragmented partitions and return each partition's file count before and after.

    A partition is fragmented if it has multiple files averaging under half the target size. Merged files are smaller
    than their inputs combined, which can leave a partition fragmented, so compaction repeats until none is.
    """
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    with table.writing():
        files_before = files_after = table.partition_files()
        while target_counts := _get_target_file_counts(files_after, target_bytes):
            repartition = partial(
                spread_over_files,
                partition=table.partitioning.column,
                file_counts=target_counts,
                spread=row_hash,
            )
            table.replace_partitions(
                table.rows(target_counts.keys()), target_counts.keys(), repartition
            )
            files_after = table.partition_files()
    return {
        partition: (files_before[partition].count, files.count)
        for partition, files in files_after.items()
    }


def _get_target_file_counts(
    partitions: dict[PartitionValue, PartitionFiles], target_bytes: int
) -> dict[PartitionValue, int]:
    return {
        partition: math.ceil(files.size_bytes / target_bytes)
        for partition, files in partitions.items()
        if files.count > 1 and files.size_bytes < files.count * target_bytes / 2
    }


def compact_raw_zone(
    zone: RawZone,
    target_table: ParquetTable,
    glob: Glob = TRIP_FILES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy raw trip records, as strings, into a table partitioned by the date of ``modified_at``.

    Each record keeps its source file, timestamp and position, so the copy can be loaded like the original files. Source
    objects are retained, and a rerun overwrites the partitions it writes. Returns the skipped files with their reasons.
    """
    partitioning = target_table.partitioning
    with Scratch(zone.spark) as scratch:
        records, raw_files = read_trip_files(zone, glob, scratch)
        num_files = least(count("*"), ceil(F.sum("size_bytes") / target_bytes))
        target_counts = dict(
            raw_files.files.filter("row_count > 0")
            .groupBy(partitioning.value())
            .agg(num_files)
            .collect()
        )
        row_hash = xxhash64("data_source", "row_no")
        repartition = partial(
            spread_over_files,
            partition=partitioning.column,
            file_counts=target_counts,
            spread=row_hash,
        )
        target_table.write_partitions(
            records.select(*FILE_ARRIVAL_ORDER, *trips.RAW_COLUMNS), repartition
        )
        return keep(raw_files.skipped_files())
