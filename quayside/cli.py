"""Command-line interface: ``python -m quayside COMMAND``. A command that fails exits with a non-zero status."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside import trips
from quayside.errors import QuaysideError, ConfigurationError
from quayside.frames import create_local_dataframe
from quayside.functions.clock import utc_now
from quayside.operators.events import get_valid_events
from quayside.plans import compaction, gold, load, repair, salvage, silver, upload
from quayside.plans.datasets import load_datasets
from quayside.plans.ingest import UPLOAD_ORDER, ingest_uploads
from quayside.plans.landing import LINE_BY_LINE, LandingOptions, list_landed_objects
from quayside.plans.ledger import refresh_ledger
from quayside.queries.catalog import get_all_queries
from quayside.reports import chunks, loads, quality, raw_files
from quayside.scratch import Scratch, scratch_scope
from quayside.sources.chunk_store import ChunkStore
from quayside.sources.listing import Glob
from quayside.sources.parquet_table import ParquetTable
from quayside.sources.raw_zone import RawZone
from quayside.sources.table import Table, by_day
from quayside.sources.topic import FolderTopic, KafkaTopic, Topic
from quayside.sources.uploads import ChunkSettings, read_uploads
from quayside.sources.warehouse import (
    DEFAULT_NAMESPACE,
    DEFAULT_TRIP_TABLE,
    TABLE_FORMATS,
    Warehouse,
)
from quayside.streaming.bronze import RawFileLoadJob
from quayside.streaming.events import EventRouter, EventValidator, ManifestKeeper
from quayside.streaming.landing import ChunkLanding, ChunkLoadJob, ChunkRoute
from quayside.streaming.monitors import HeaderChanges, HourlyThroughput, UploadProgress

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
MONITORS = {
    "routes": EventRouter,
    "validation": EventValidator,
    "manifest": ManifestKeeper,
    "progress": UploadProgress,
    "throughput": HourlyThroughput,
    "headers": HeaderChanges,
}


def upload_files(spark: SparkSession, args: Arguments) -> None:
    """Split CSV files into chunks, store the chunks and publish their events."""
    with Scratch(spark) as scratch:
        requests_df, lines_df = _read_uploads_from_args(scratch, args)
        store = ChunkStore(spark, args.chunk_store)
        topic = _build_topic(spark, args)
        _report_uploads(
            upload.upload_chunks(
                requests_df,
                lines_df,
                store,
                topic,
                args.base_url,
                _build_upload_limits(args),
            ),
            args,
        )


def land(spark: SparkSession, args: Arguments) -> None:
    """Consume new chunk events and land the chunks in the raw zone as Parquet."""
    ChunkLanding(
        _build_route(spark, args),
        _build_warehouse(spark, args),
        args.checkpoint,
        _build_landing_options(args),
    ).run()


def land_and_load(spark: SparkSession, args: Arguments) -> None:
    """Consume new chunk events, land the chunks and load their trips."""
    pipeline = _build_route(spark, args)
    table = _get_trip_table(spark, args)
    options = _build_landing_options(args)
    ChunkLoadJob(
        pipeline,
        _build_warehouse(spark, args),
        table,
        args.checkpoint,
        args.load_time,
        options,
        UPLOAD_ORDER,
    ).run()


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV files end to end into the bronze table."""
    with Scratch(spark) as scratch:
        result = ingest_uploads(
            *_read_uploads_from_args(scratch, args),
            _build_route(spark, args),
            _build_warehouse(spark, args),
            _get_trip_table(spark, args),
            args.checkpoint,
            base_url=args.base_url,
            loaded_at=args.load_time,
            limits=_build_upload_limits(args),
        )
        _report_uploads(result, args)


def load_all(spark: SparkSession, args: Arguments) -> None:
    """Load all raw trip files into the bronze table, and list any skipped files."""
    zone, glob = _resolve_input(spark, args)
    options = {
        "record_source": True,
        "allow_missing_columns": args.allow_missing_columns,
    }
    _report_load(
        load.load_raw_zone(
            zone, _get_trip_table(spark, args), args.load_time, glob, **options
        ),
        args,
    )


def load_newer(spark: SparkSession, args: Arguments) -> None:
    """Add airport_fee to the bronze table and load raw trip files with the newer schema."""
    zone, glob = _resolve_input(spark, args)
    _report_load(
        load.load_newer_layout(
            zone, _get_trip_table(spark, args), args.load_time, glob, record_source=True
        ),
        args,
    )


def load_every_dataset(spark: SparkSession, args: Arguments) -> None:
    """Load each dataset in the raw zone into its own typed table."""
    for dataset in load_datasets(
        RawZone(spark, args.raw_zone), _build_warehouse(spark, args)
    ):
        print(
            f"{dataset.dataset_name}: {dataset.records.name}, with misfitting values in {dataset.rescued.name}"
        )


def load_new(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load the raw trip files added since the last run."""
    zone, glob = _resolve_input(spark, args)
    RawFileLoadJob(
        zone,
        _build_warehouse(spark, args),
        _get_trip_table(spark, args),
        args.checkpoint,
        args.load_time,
        glob,
    ).run()


def load_damaged(spark: SparkSession, args: Arguments) -> None:
    """Load the recoverable records from corrupt raw files, and report the data loss."""
    zone, glob = _resolve_input(spark, args)
    salvage_result = salvage.salvage_files(
        zone, zone.discover(glob), _build_warehouse(spark, args)
    )
    print(salvage_result.load(_get_trip_table(spark, args), args.load_time))
    _output_rejected(salvage_result.losses.filter("outcome != 'intact'"), args.output)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a range of pickup days from the raw files."""
    zone, glob = _resolve_input(spark, args)
    with Scratch(spark) as scratch:
        raw_df, discovered_files = load.read_trip_files(zone, glob, scratch)
        _output_rejected(discovered_files.skipped_files())
        repair.backfill_days(
            raw_df,
            _get_trip_table(spark, args),
            args.first_day,
            args.last_day,
            args.load_time,
            load.FILE_ARRIVAL_ORDER,
        )


def rollback(spark: SparkSession, args: Arguments) -> None:
    """Roll back a loaded upload. Remove its files from the raw zone before the next full load."""
    table = _get_trip_table(spark, args)
    landed_df = load.read_landed_records(RawZone(spark, args.raw_zone), lineage=True)
    pre_load_df = (
        create_local_dataframe(spark, [], trips.BRONZE_SCHEMA)
        if args.allow_delete
        else None
    )
    if args.earlier_table:
        pre_load_df = (
            _build_warehouse(spark, args).trip_table(args.earlier_table).rows()
        )
    _output_result(
        repair.roll_back_upload(
            args.upload_id, landed_df, pre_load_df, table, args.load_time
        ),
        args,
    )


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write the raw values that cleaning drops or replaces to the trip_quarantine table."""
    invalid_values_df = quality.find_invalid_values(
        load.read_landed_records(RawZone(spark, args.raw_zone))
    )
    _build_warehouse(spark, args).table(
        "trip_quarantine", by_day("landing_day", "landed_at")
    ).replace_all(invalid_values_df)


def update_ledger(spark: SparkSession, args: Arguments) -> None:
    """Refresh the upload_ledger table from the topic and the raw zone."""
    landed_objects_df = list_landed_objects(RawZone(spark, args.raw_zone))
    ledger = _build_warehouse(spark, args).keyed_table("upload_ledger")
    refresh_ledger(
        ledger, get_valid_events(_build_topic(spark, args).read()), landed_objects_df
    )


def repair_null_keys(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate trips that have a null key column."""
    print(
        f"rows removed: {repair.remove_null_key_duplicates(_get_trip_table(spark, args))}"
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files of a Parquet trip table."""
    table = _get_trip_table(spark, args)
    if not isinstance(table, ParquetTable):
        raise ConfigurationError(
            "compact an Iceberg table with its catalog's rewrite_data_files procedure"
        )
    file_counts = compaction.compact_table(table, args.target_bytes).values()
    print(
        f"files before: {sum(before for before, _ in file_counts)}, after: {sum(after for _, after in file_counts)}"
    )


def build_marts(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the silver table, its quarantine table and the gold tables from the bronze table."""
    warehouse = _build_warehouse(spark, args)
    bronze_table = _get_trip_table(spark, args)
    silver_table = warehouse.trip_table("silver_trips")
    rejected_table = warehouse.trip_table("rejected_trips")
    silver.promote_to_silver(bronze_table.rows(), silver_table, rejected_table)
    gold.build_daily_summary(
        bronze_table, warehouse.table("daily_summary", by_day("pickup_day"))
    )
    warehouse.table("zone_hourly", by_day("day", "hour_start")).replace_all(
        gold.zone_hourly(bronze_table.rows())
    )


def audit_table(spark: SparkSession, args: Arguments) -> None:
    """Audit the bronze table by pickup day."""
    _output_result(
        loads.table_audit(_get_trip_table(spark, args).rows()).orderBy("pickup_day"),
        args,
    )


def audit_files(spark: SparkSession, args: Arguments) -> None:
    """Show which raw files a load would read, skip or ignore."""
    location, glob = Glob.split_path(args.input)
    _output_result(raw_files.file_audit(RawZone(spark, location), glob), args)


def list_missing(spark: SparkSession, args: Arguments) -> None:
    """List the chunks that have a valid event but are missing from the chunk store."""
    events_df = get_valid_events(_build_topic(spark, args).read())
    _output_result(
        chunks.find_missing_chunks(
            events_df, ChunkStore(spark, args.chunk_store).files()
        ),
        args,
    )


def list_expired(spark: SparkSession, args: Arguments) -> None:
    """List the stored chunks that are past their retention period."""
    _output_result(
        chunks.find_expired_chunks(
            ChunkStore(spark, args.chunk_store).files(), utc_now(), args.retention_hours
        ),
        args,
    )


def reannounce(spark: SparkSession, args: Arguments) -> None:
    """Publish events for stored chunks that have no valid event."""
    store = ChunkStore(spark, args.chunk_store)
    topic = _build_topic(spark, args)
    orphan_chunks_df = store.fetch(
        chunks.find_orphan_files(store.files(), get_valid_events(topic.read()))
    )
    _output_result(
        upload.publish_stored_chunk_events(
            upload.describe_stored_chunks(orphan_chunks_df),
            topic,
            store.folder.uri,
            args.base_url,
        ),
        args,
    )


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Refresh one of the topic's materialized views."""
    MONITORS[args.view](
        _build_topic(spark, args), _build_warehouse(spark, args), args.checkpoint
    ).run()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a report on a snapshot, or dry-run a job on a working copy of it."""
    _output_result(get_all_queries()[args.name](spark, args.snapshot), args)


def _define_option(*names: str, **kwargs: object) -> list[tuple[tuple[str, ...], dict]]:
    return [(names, kwargs)]


_SESSION_OPTIONS = _define_option(
    "--conf",
    action="append",
    default=[],
    metavar="KEY=VALUE",
    help="a Spark setting; repeatable",
)
_WAREHOUSE_OPTIONS = (
    _define_option(
        "--database",
        default=DEFAULT_NAMESPACE,
        help="[catalog.]database (default: %(default)s)",
    )
    + _define_option(
        "--location", help="parent folder of new tables (default: the catalog's)"
    )
    + _define_option(
        "--format",
        default="parquet",
        choices=TABLE_FORMATS,
        help="table format (default: %(default)s)",
    )
)
_TABLE_OPTIONS = _WAREHOUSE_OPTIONS + _define_option(
    "--table", default=DEFAULT_TRIP_TABLE, help="the trip table (default: %(default)s)"
)
_LOAD_OPTIONS = _TABLE_OPTIONS + _define_option(
    "--load-time",
    type=datetime.fromisoformat,
    help="the stamp on loaded rows (default: now)",
)
_INPUT_OPTIONS = _define_option(
    "input", help="the raw files, such as 's3a://raw/taxi/*/*.parquet'"
)
_CHECKPOINT_OPTIONS = _define_option(
    "--checkpoint",
    required=True,
    help="the folder in which this job remembers its progress",
)
_CHUNK_STORE_OPTIONS = _define_option(
    "--chunk-store", required=True, help="the folder of the CSV chunks"
)
_BASE_URL_OPTIONS = _define_option(
    "--base-url",
    required=True,
    help="the address under which events say that chunks are served",
)
_TOPIC_OPTIONS = (
    _define_option(
        "--topic", required=True, help="a folder, or a topic name if --kafka is given"
    )
    + _define_option("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    + _define_option(
        "--kafka-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a connector option; repeatable",
    )
    + _define_option(
        "--batch-limit", type=int, help="files (folder) or messages (Kafka) per batch"
    )
)
_RAW_ZONE_OPTIONS = _define_option(
    "--raw-zone", required=True, help="the folder of the raw zone"
)
_ROUTE_OPTIONS = (
    _TOPIC_OPTIONS + _CHUNK_STORE_OPTIONS + _RAW_ZONE_OPTIONS + _CHECKPOINT_OPTIONS
)
_MULTILINE_OPTIONS = _define_option(
    "--multiline",
    action="store_true",
    help="quotes may span lines; not for chunks of 'upload'",
)
_UPLOAD_OPTIONS = (
    _define_option("files", nargs="+", help="CSV files, folders or patterns")
    + _define_option(
        "--dataset",
        required=True,
        help=f"the target dataset; only '{trips.DATASET}' is loaded as trips",
    )
    + _define_option("--chunk-type", help="'size' (default) or 'rows'")
    + _define_option("--chunk-size", type=int, help="MiB per chunk (default: 50)")
    + _define_option("--chunk-rows", type=int, help="rows per chunk (default: 10000)")
    + _define_option("--max-file-mib", type=int, help="refuse larger files")
    + _define_option(
        "--max-chunks", type=int, help="refuse files that give more chunks"
    )
    + _BASE_URL_OPTIONS
)
_SHOW_OPTIONS = _define_option(
    "--show",
    type=int,
    default=50,
    metavar="ROWS",
    help="rows to print (default: %(default)s)",
)
_OUTPUT_OPTIONS = _SHOW_OPTIONS + _define_option(
    "--output",
    help="write the whole result to this new Parquet folder instead of printing",
)

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], list]] = {
    "upload": (
        upload_files,
        _UPLOAD_OPTIONS + _TOPIC_OPTIONS + _CHUNK_STORE_OPTIONS + _OUTPUT_OPTIONS,
    ),
    "land": (land, _ROUTE_OPTIONS + _MULTILINE_OPTIONS + _WAREHOUSE_OPTIONS),
    "land-and-load": (
        land_and_load,
        _ROUTE_OPTIONS + _MULTILINE_OPTIONS + _LOAD_OPTIONS,
    ),
    "ingest": (
        ingest,
        _UPLOAD_OPTIONS + _ROUTE_OPTIONS + _LOAD_OPTIONS + _OUTPUT_OPTIONS,
    ),
    "load": (
        load_all,
        _INPUT_OPTIONS
        + _LOAD_OPTIONS
        + _OUTPUT_OPTIONS
        + _define_option(
            "--allow-missing-columns",
            action="store_true",
            help="read columns that a file lacks as null",
        ),
    ),
    "load-new": (load_new, _INPUT_OPTIONS + _LOAD_OPTIONS + _CHECKPOINT_OPTIONS),
    "load-newer-layout": (load_newer, _INPUT_OPTIONS + _LOAD_OPTIONS + _OUTPUT_OPTIONS),
    "load-datasets": (load_every_dataset, _RAW_ZONE_OPTIONS + _WAREHOUSE_OPTIONS),
    "salvage": (load_damaged, _INPUT_OPTIONS + _LOAD_OPTIONS + _OUTPUT_OPTIONS),
    "backfill": (
        backfill,
        _INPUT_OPTIONS
        + _define_option("first_day", type=date.fromisoformat)
        + _define_option("last_day", type=date.fromisoformat)
        + _LOAD_OPTIONS,
    ),
    "rollback": (
        rollback,
        _define_option("upload_id")
        + _RAW_ZONE_OPTIONS
        + _LOAD_OPTIONS
        + _OUTPUT_OPTIONS
        + _define_option(
            "--earlier-table",
            help="a copy from before the load, if the table has trips that no raw file has",
        )
        + _define_option(
            "--allow-delete",
            action="store_true",
            help="without such a copy, delete trips of no other upload",
        ),
    ),
    "quarantine": (quarantine, _RAW_ZONE_OPTIONS + _WAREHOUSE_OPTIONS),
    "ledger": (update_ledger, _TOPIC_OPTIONS + _RAW_ZONE_OPTIONS + _WAREHOUSE_OPTIONS),
    "repair": (repair_null_keys, _TABLE_OPTIONS),
    "compact": (
        compact,
        _TABLE_OPTIONS
        + _define_option(
            "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
        ),
    ),
    "marts": (build_marts, _TABLE_OPTIONS),
    "audit-table": (audit_table, _TABLE_OPTIONS + _OUTPUT_OPTIONS),
    "audit-files": (audit_files, _INPUT_OPTIONS + _OUTPUT_OPTIONS),
    "missing": (list_missing, _TOPIC_OPTIONS + _CHUNK_STORE_OPTIONS + _OUTPUT_OPTIONS),
    "expired": (
        list_expired,
        _CHUNK_STORE_OPTIONS
        + _OUTPUT_OPTIONS
        + _define_option(
            "--retention-hours", type=float, default=chunks.RETENTION_HOURS
        ),
    ),
    "reannounce": (
        reannounce,
        _TOPIC_OPTIONS + _CHUNK_STORE_OPTIONS + _BASE_URL_OPTIONS + _OUTPUT_OPTIONS,
    ),
    "monitor": (
        monitor,
        _define_option("view", choices=MONITORS)
        + _TOPIC_OPTIONS
        + _WAREHOUSE_OPTIONS
        + _CHECKPOINT_OPTIONS,
    ),
    "query": (
        query,
        _define_option("name", choices=get_all_queries(), metavar="NAME")
        + _define_option("snapshot")
        + _OUTPUT_OPTIONS,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"quayside {args.command}")
        .config(map=_parse_spark_conf(args.conf))
        .getOrCreate()
    )
    args.load_time = getattr(args, "load_time", None) or utc_now()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except QuaysideError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="CSV uploads to lakehouse tables, as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for names, kwargs in options + _SESSION_OPTIONS:
            subparser.add_argument(*names, **kwargs)
    return parser


def _parse_spark_conf(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.database, args.location, args.format)


def _get_trip_table(spark: SparkSession, args: Arguments) -> Table:
    return _build_warehouse(spark, args).trip_table(args.table)


def _resolve_input(spark: SparkSession, args: Arguments) -> tuple[RawZone, Glob]:
    """Return the raw zone and glob. For a dataset's upload directories, keys keep the dataset prefix, as in landing."""
    location, glob = Glob.split_path(args.input)
    zone_path, _, dataset = location.rpartition("/")
    if (
        glob.pattern.count("/") == 1
        and zone_path
        and not zone_path.endswith(("/", ":"))
        and dataset.strip(".")
    ):
        return RawZone(spark, zone_path), Glob(f"{dataset}/{glob.pattern}")
    return RawZone(spark, location), glob


def _build_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(
            spark,
            args.kafka,
            args.topic,
            args.batch_limit,
            _parse_spark_conf(args.kafka_option),
        )
    return FolderTopic(spark, args.topic, args.batch_limit)


def _build_route(spark: SparkSession, args: Arguments) -> ChunkRoute:
    return ChunkRoute(
        _build_topic(spark, args),
        ChunkStore(spark, args.chunk_store),
        RawZone(spark, args.raw_zone),
    )


def _build_landing_options(args: Arguments) -> LandingOptions:
    return replace(LINE_BY_LINE, multiline=args.multiline)


def _read_uploads_from_args(
    scratch: Scratch, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    settings = ChunkSettings(args.chunk_type, args.chunk_size, args.chunk_rows)
    return read_uploads(scratch, args.files, args.dataset, settings)


def _build_upload_limits(args: Arguments) -> upload.UploadLimits:
    return upload.UploadLimits(args.max_file_mib, args.max_chunks)


def _report_uploads(result: upload.UploadResult, args: Arguments) -> None:
    _output_result(result.receipts, args)
    _output_rejected(
        result.refused, args.output and f"{args.output.rstrip('/')}-refused"
    )


def _report_load(report: load.FileLoadReport, args: Arguments) -> None:
    print(report)
    if report.files_skipped:
        _output_rejected(report.skipped, args.output)


def _output_rejected(rejected_df: DataFrame, output_path: str | None = None) -> None:
    """Write or print a job's rejected or skipped input. The output is never truncated."""
    if output_path:
        rejected_df.write.parquet(output_path)
    else:
        for row in rejected_df.toLocalIterator():
            print(", ".join(f"{name}={value}" for name, value in row.asDict().items()))


def _output_result(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
