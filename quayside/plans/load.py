"""Bronze load: clean raw trips, deduplicate to the latest record per trip, and upsert into the bronze table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, count, lit, when

from quayside import trips
from quayside.functions.clock import timestamp_literal
from quayside.functions.naming import extract_chunk_id, extract_upload_id
from quayside.operators.cleaning import ColumnRule, is_missing_required
from quayside.operators.dedup import latest_per_high_cardinality_key
from quayside.operators.merge import MergeRule
from quayside.scratch import Scratch, keep
from quayside.sources.listing import Glob
from quayside.sources.raw_zone import RawFiles, RawZone, column_names
from quayside.sources.table import Table

log = logging.getLogger(__name__)

TRIP_FILES = Glob(f"{trips.DATASET}/*/*.parquet")
NEWER_TRIP_FILES = Glob(f"{trips.DATASET_V2}/*/*.parquet")
FILE_ARRIVAL_ORDER = ("modified_at", "data_source", "row_no")


@dataclass(frozen=True)
class LoadPolicy:
    """Cleaning, deduplication and merge settings for a load.

    order: raw columns to order by when deduplicating. The record with the highest values is kept.
    stored: raw columns to persist with each trip. If they include all of ``order``, an existing row is only
        replaced by a later record, so loads can run in any order. Otherwise the last write wins.
    null_safe: match keys with null-safe equality, which makes reruns idempotent. With plain SQL equality,
        every load reinserts trips that have a null key column.
    key: columns that identify a trip. Must include the pickup time, by which the table is partitioned.
    rules: column cleaning rules, e.g. to cast amounts to double or parse a different timestamp format.
    overrides: use last-write-wins even if the ordering columns are persisted. Intended for full loads.
    read_once: materialize the cleaned records to avoid rescanning an expensive source, such as raw files.
    """

    order: Sequence[str] = trips.ARRIVAL_ORDER
    stored: Sequence[str] = ()
    null_safe: bool = True
    key: Sequence[str] = trips.KEY_COLUMNS
    rules: Sequence[ColumnRule] = trips.COLUMN_RULES
    overrides: bool = False
    read_once: bool = False

    def merge_rule(self) -> MergeRule:
        """Build the merge rule for this policy."""
        compare_order = set(self.order) <= set(self.stored) and not self.overrides
        return MergeRule(self.key, self.null_safe, self.order if compare_order else ())


# Incremental and full load policies for records with lineage columns.
INCREMENTAL = LoadPolicy(trips.LINEAGE_ORDER, trips.LINEAGE_COLUMNS, read_once=True)
FULL = replace(INCREMENTAL, overrides=True)

_WITHOUT_LINEAGE = LoadPolicy(FILE_ARRIVAL_ORDER, read_once=True)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. ``rows_read`` is the sum of the filtered, duplicate and kept rows."""

    rows_read: int
    rows_filtered: int
    rows_duplicate: int
    rows_kept: int
    days: list[date | None] = field(repr=False)
    table_rows: int | None = None


@dataclass(frozen=True, kw_only=True)
class FileLoadReport(LoadReport):
    """Metrics for a load of raw files. ``skipped`` lists the files that could not be opened, with the reason."""

    files_read: int
    files_skipped: int
    skipped: DataFrame = field(repr=False)


def upsert_trips(
    raw_df: DataFrame,
    table: Table,
    loaded_at: datetime,
    policy: LoadPolicy = LoadPolicy(),
) -> LoadReport:
    """Create or update the table from raw string records, rewriting only the affected pickup day partitions.

    Records missing a timestamp go through deduplication as separate groups, so the metrics can be computed from the
    staged result. This keeps them exact under task retries and avoids another scan. New columns are added to the
    table schema, and columns that exist only in the table are set to null for the loaded trips.
    """
    passthrough_columns = dict.fromkeys([*policy.order, *policy.stored])
    target_columns = [rule.target for rule in policy.rules]
    cleaned_df = raw_df.select(
        *passthrough_columns,
        is_missing_required(policy.rules).alias("dropped"),
        *[rule.cleaned() for rule in policy.rules],
    )
    with Scratch(table.spark) as scratch:
        cleaned_df = scratch.keep(cleaned_df) if policy.read_once else cleaned_df
        latest_df = latest_per_high_cardinality_key(
            cleaned_df,
            [*policy.key, "dropped"],
            policy.order,
            count("*").alias("records"),
        )
        staged_df = scratch.keep(
            latest_df.select(*target_columns, *policy.stored, "dropped", "records")
        )
        report = _build_load_report(staged_df)
        valid_df = trips.with_ingestion_timestamp(
            staged_df.filter("NOT dropped"), loaded_at
        )
        valid_df = valid_df.select(
            *target_columns, "ingestion_timestamp", *policy.stored
        )
        with table.writing():
            if table.exists():
                table.add_columns(valid_df.schema)
            table.upsert(table.padded(valid_df), policy.merge_rule(), report.days)
    return report


def load_trips(
    raw_df: DataFrame,
    table: Table,
    loaded_at: datetime,
    policy: LoadPolicy = LoadPolicy(),
) -> LoadReport:
    """Run :func:`upsert_trips` and add the table's row count to the report."""
    report = replace(
        upsert_trips(raw_df, table, loaded_at, policy), table_rows=table.read().count()
    )
    log.info("loaded %s: %s", table.name, report)
    return report


def read_trip_files(
    zone: RawZone, glob: Glob, scratch: Scratch, allow_missing_columns: bool = False
) -> tuple[DataFrame, RawFiles]:
    """Return the matching files' records as strings, with ``FILE_ARRIVAL_ORDER`` and lineage, and the file listing."""
    raw_files = RawFiles.of(
        scratch.keep(zone.inspect(zone.discover(glob)))
    ).require_any()
    if not allow_missing_columns:
        raw_files.require_layout(trips.RAW_COLUMNS)
    return (
        add_file_lineage(zone.read_text(raw_files, trips.RAW_COLUMNS, ["modified_at"])),
        raw_files,
    )


def add_file_lineage(df: DataFrame) -> DataFrame:
    """Add lineage columns, using the source file's modification time as the arrival time."""
    return trips.with_lineage(df, "modified_at", "data_source")


def read_landed_records(
    zone: RawZone, glob: Glob = TRIP_FILES, lineage: bool = False
) -> DataFrame:
    """Read trips from a live raw zone with the ``trips.ARRIVAL_ORDER`` columns, for reports, the ledger and rollbacks.

    If a chunk is a directory of several files, row numbers continue across the files in filename order.
    Set ``lineage`` to also include ``trips.LINEAGE_COLUMNS``.
    """
    object_key = col("object_key")
    chunk_columns = {
        "upload_id": coalesce(extract_upload_id(object_key), object_key),
        "chunk_id": coalesce(extract_chunk_id(object_key), lit(0)),
    }
    row_offset = F.sum("row_count").over(
        Window.partitionBy(*chunk_columns).orderBy(object_key)
    ) - col("row_count")
    files_df = (
        zone.inspect(zone.discover(glob))
        .withColumns(chunk_columns)
        .withColumn("rows_before", row_offset)
    )
    records_df = zone.read_text(
        RawFiles.of(keep(files_df)),
        trips.RAW_COLUMNS,
        [*chunk_columns, "rows_before", "modified_at"],
    )
    arrival_columns = {
        "row_no": col("rows_before") + col("row_no"),
        "landed_at": col("modified_at"),
    }
    output_columns = dict.fromkeys(
        [
            *chunk_columns,
            *arrival_columns,
            *trips.RAW_COLUMNS,
            *(trips.LINEAGE_COLUMNS if lineage else ()),
        ]
    )
    return (
        add_file_lineage(records_df)
        .withColumns(arrival_columns)
        .select(*output_columns)
    )


def load_raw_zone(
    zone: RawZone,
    table: Table,
    loaded_at: datetime,
    glob: Glob = TRIP_FILES,
    *,
    record_source: bool = False,
    allow_missing_columns: bool = False,
) -> FileLoadReport:
    """Load all raw files matching ``glob``. Files that cannot be opened are reported and skipped.

    Nothing is written if no file is readable, if a Parquet page is corrupt, or if the files' column names differ and
    ``allow_missing_columns`` is false. Set ``record_source`` to persist each trip's lineage.
    """
    policy = FULL if record_source else _WITHOUT_LINEAGE
    with Scratch(zone.spark) as scratch:
        raw_df, raw_files = read_trip_files(zone, glob, scratch, allow_missing_columns)
        return _build_file_load_report(
            load_trips(raw_df, table, loaded_at, policy), raw_files
        )


def load_newer_layout(
    zone: RawZone,
    table: Table,
    loaded_at: datetime,
    glob: Glob = NEWER_TRIP_FILES,
    new_column_rules: Sequence[ColumnRule] = (trips.AIRPORT_FEE_RULE,),
    *,
    record_source: bool = False,
) -> FileLoadReport:
    """Evolve the table schema with ``new_column_rules`` and load raw files that may have those columns or lack others.

    A new column is null, rather than its default, for trips whose file lacks it and for trips outside this load.
    Partitions with no incoming trips are not rewritten. If no file is readable, only the schema is updated.
    """
    with Scratch(zone.spark) as scratch:
        raw_files = RawFiles.of(
            scratch.keep(
                zone.inspect(zone.discover(glob)).withColumn("layout", column_names())
            )
        )
        source_columns = [
            *trips.RAW_COLUMNS,
            *(rule.source for rule in new_column_rules),
        ]
        new_columns = {
            rule.target: when(array_contains("layout", rule.source), rule.cleaned())
            for rule in new_column_rules
        }
        raw_df = add_file_lineage(
            zone.read_text(raw_files, source_columns, ["modified_at", "layout"])
        ).withColumns(new_columns)
        policy = FULL if record_source else _WITHOUT_LINEAGE
        return _build_file_load_report(
            load_trips(
                raw_df,
                table,
                loaded_at,
                replace(policy, stored=[*new_columns, *policy.stored]),
            ),
            raw_files,
        )


def run_scheduled_loads(
    landed_df: DataFrame,
    table: Table,
    load_times: Iterable[datetime],
    policy: LoadPolicy = LoadPolicy(),
) -> list[LoadReport]:
    """Run catch-up full loads in time order. Each reads the records landed before its load time; the last reads all."""
    *earlier_times, final_time = sorted(load_times)
    with table.writing():
        reports = [
            load_trips(
                landed_df.filter(col("landed_at") < timestamp_literal(loaded_at)),
                table,
                loaded_at,
                policy,
            )
            for loaded_at in earlier_times
        ]
        return [*reports, load_trips(landed_df, table, final_time, policy)]


def register_stage_views(raw_df: DataFrame, prefix: str = "trips") -> None:
    """Register the load stages as the temporary views ``<prefix>_raw``, ``_cleaned`` and ``_deduplicated``."""
    for stage, stage_df in {
        "raw": raw_df,
        "cleaned": trips.cleaned(raw_df),
        "deduplicated": trips.get_latest_trips(raw_df),
    }.items():
        stage_df.createOrReplaceTempView(f"{prefix}_{stage}")


def _build_file_load_report(report: LoadReport, raw_files: RawFiles) -> FileLoadReport:
    skipped_df = keep(raw_files.skipped_files())
    return FileLoadReport(
        **vars(report),
        files_read=raw_files.readable,
        files_skipped=raw_files.skipped,
        skipped=skipped_df,
    )


def _build_load_report(staged_df: DataFrame) -> LoadReport:
    aggregations = [F.sum("records").alias("records"), count("*").alias("trips")]
    groups = (
        staged_df.groupBy("dropped", trips.pickup_day()).agg(*aggregations).collect()
    )
    valid_groups = [group for group in groups if not group.dropped]
    return LoadReport(
        rows_read=sum(group.records for group in groups),
        rows_filtered=sum(group.records for group in groups if group.dropped),
        rows_duplicate=sum(group.records - group.trips for group in valid_groups),
        rows_kept=sum(group.trips for group in valid_groups),
        days=[group.pickup_day for group in valid_groups],
    )
