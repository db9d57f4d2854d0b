import os
from dataclasses import replace
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from quayside import trips
from quayside.errors import InputError
from quayside.plans import gold, load, repair, silver
from quayside.plans.ledger import refresh_ledger
from quayside.queries import chunks, chunks_sql, common_sql
from quayside.sources.raw_zone import RawZone
from quayside.sources.snapshot import WorkingCopy
from quayside.sources.table import by_day
from tests.builders import (
    NOW,
    list_data_files,
    landed,
    make_parquet_bytes,
    write_file,
    make_raw_trip,
    corrupt_parquet_page,
)
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql

VALID_FILE = make_parquet_bytes([make_raw_trip()])
FILE_MISSING_TIP_COLUMN = make_parquet_bytes(
    [
        {
            name: value
            for name, value in make_raw_trip(day=2).items()
            if name != "tip_amount"
        }
    ]
)


@pytest.fixture
def zone(spark, tmp_path):
    """Return a factory that builds a raw zone from file contents, with increasing modification times."""

    def make_raw_zone(*contents: bytes) -> RawZone:
        for index, content in enumerate(contents):
            os.utime(
                write_file(
                    tmp_path, f"raw/taxi/upload_id=u/chunk_{9 - index}.parquet", content
                ),
                (index, index),
            )
        return RawZone(spark, str(tmp_path / "raw"))

    return make_raw_zone


def test_load_handles_schema_drift_and_reconciles_row_counts(zone, warehouse):
    first_file = make_parquet_bytes(
        [
            make_raw_trip(),
            make_raw_trip(tpep_pickup_datetime=None),
            make_raw_trip(day=2, vendorid="x"),
        ]
    )
    drifted_file = make_parquet_bytes(
        [make_raw_trip(fare_amount="8"), make_raw_trip(fare_amount="9.5")],
        vendorid=pa.float64(),
        fare_amount=pa.float32(),
        tpep_pickup_datetime=pa.timestamp("us"),
    )
    raw_zone = zone(
        first_file, b"", b"not Parquet", make_parquet_bytes([]), drifted_file
    )
    table = warehouse.trip_table()
    for _ in range(2):
        report = load.load_raw_zone(raw_zone, table, NOW, record_source=True)
        assert (
            report.rows_read,
            report.rows_filtered,
            report.rows_duplicate,
            report.rows_kept,
        ) == (5, 1, 2, 2)
        assert (report.table_rows, report.files_read, report.files_skipped) == (2, 3, 2)
        assert_rows_equal(report.skipped.select("size_bytes"), [(0,), (11,)])
        assert_rows_equal(
            table.rows().select("vendor_id", "fare_amount", "data_source"),
            [
                (1, 9.5, "taxi/upload_id=u/chunk_5.parquet"),
                (None, 1.0, "taxi/upload_id=u/chunk_9.parquet"),
            ],
        )


@pytest.mark.parametrize(
    ("contents", "error", "message"),
    [
        ((), InputError, "no readable"),
        ((b"", VALID_FILE[:-3]), InputError, "2 unreadable"),
        ((VALID_FILE, FILE_MISSING_TIP_COLUMN), InputError, "same columns"),
        ((FILE_MISSING_TIP_COLUMN,), InputError, "tip_amount"),
        (
            (VALID_FILE, corrupt_parquet_page(VALID_FILE, "extra")),
            PySparkException,
            "chunk_8.parquet",
        ),
    ],
    ids=["no file", "none opens", "columns differ", "column absent", "damaged page"],
)
def test_failed_load_writes_nothing(zone, warehouse, contents, error, message):
    table = warehouse.trip_table()
    with pytest.raises(error, match=message):
        load.load_raw_zone(zone(*contents), table, NOW)
    assert not table.exists()


def test_missing_columns_can_be_allowed(zone, warehouse):
    table = warehouse.trip_table()
    load.load_raw_zone(
        zone(VALID_FILE, FILE_MISSING_TIP_COLUMN),
        table,
        NOW,
        allow_missing_columns=True,
    )
    assert_rows_equal(table.rows().select("tip_amount"), [(0.0,), (1.0,)])


def test_key_and_column_types_are_configurable(spark, warehouse):
    rules = [
        (
            replace(rule, data_type="double")
            if rule.target in trips.AMOUNT_COLUMNS
            else rule
        )
        for rule in trips.COLUMN_RULES
    ]
    fare_and_reversal_df = landed(
        spark, [make_raw_trip(total_amount="0.1"), make_raw_trip(total_amount="-0.1")]
    )
    table = warehouse.trip_table()
    load.load_trips(
        fare_and_reversal_df,
        table,
        NOW,
        load.LoadPolicy(key=[*trips.KEY_COLUMNS, "total_amount"], rules=rules),
    )
    assert sorted(row.total_amount for row in table.rows().collect()) == [-0.1, 0.1]


def test_read_landed_records_assigns_unique_positions(spark, tmp_path):
    for name in (
        "chunk_1.parquet",
        "chunk_2.parquet/a.parquet",
        "chunk_2.parquet/b.parquet",
        "other.parquet",
    ):
        write_file(tmp_path, f"taxi/upload_id=u/{name}", VALID_FILE)
    records_df = load.read_landed_records(RawZone(spark, str(tmp_path)))
    assert records_df.dtypes == landed(spark, []).dtypes
    assert_rows_equal(
        records_df.select("upload_id", "chunk_id", "row_no"),
        [("u", 1, 1), ("u", 2, 1), ("u", 2, 2), ("u", 0, 1)],
    )


def test_repair_removes_null_key_duplicates_from_non_null_safe_reruns(spark, warehouse):
    table = warehouse.trip_table()
    raw_df = landed(spark, [make_raw_trip(day=1), make_raw_trip(day=2, vendorid="x")])
    run_times = [NOW + timedelta(hours=hour) for hour in range(3)]
    reports = load.run_scheduled_loads(
        raw_df, table, run_times, load.LoadPolicy(null_safe=False)
    )
    assert [report.table_rows for report in reports] == [2, 3, 4]

    unaffected_files = list_data_files(table.location)["pickup_day=2025-10-01"]
    assert repair.remove_null_key_duplicates(table) == 2
    files_after_repair = list_data_files(table.location)
    assert repair.remove_null_key_duplicates(table) == 0
    assert (
        files_after_repair["pickup_day=2025-10-01"] == unaffected_files
        and list_data_files(table.location) == files_after_repair
    )
    assert_rows_equal(
        table.rows().select("vendor_id", "ingestion_timestamp"),
        [(1, run_times[-1]), (None, run_times[-1])],
    )


def test_backfill_clears_partitions_with_no_source_rows(spark, warehouse):
    table = warehouse.trip_table()
    load.load_trips(
        landed(spark, [make_raw_trip(day) for day in (1, 2, 3)]), table, NOW
    )
    unaffected_files = list_data_files(table.location)["pickup_day=2025-10-01"]
    raw_df = landed(
        spark, [make_raw_trip(day, fare_amount="7") for day in (1, 3, 4, 5)]
    )
    for _ in range(2):
        repair.backfill_days(raw_df, table, date(2025, 10, 2), date(2025, 10, 4), NOW)
        assert_rows_equal(
            table.read().select(F.day("pickup_day"), "fare_amount"),
            [(1, 1.0), (3, 7.0), (4, 7.0)],
        )
    assert list_data_files(table.location)["pickup_day=2025-10-01"] == unaffected_files


def test_rollback_matches_load_without_the_upload(spark, awkward_dir):
    working_copy = WorkingCopy(spark, awkward_dir)
    raw_df = working_copy.read("raw_trips")
    table = working_copy.restore_bronze()
    load.upsert_trips(raw_df, table, NOW)
    other_uploads_sql = common_sql.select_latest(
        "(SELECT * FROM raw_trips WHERE upload_id != 'é')"
    )
    expected = run_sql(
        f"WITH others AS ({other_uploads_sql}) {common_sql.select_upserted('bronze_trips', 'others')}",
        awkward_dir,
    )
    for _ in range(2):
        actions_df = repair.roll_back_upload(
            "é", raw_df, working_copy.read("bronze_trips"), table, NOW
        )
        assert_tables_equal(table.rows(), expected)
    assert {row.remedy for row in actions_df.collect()} == {
        "restore_raw",
        "restore_stored",
        "delete",
    }


def test_registers_load_stages_as_views(spark):
    load.register_stage_views(
        landed(
            spark,
            [
                make_raw_trip(),
                make_raw_trip(),
                make_raw_trip(tpep_dropoff_datetime=None),
            ],
        ),
        "staged",
    )
    assert [
        spark.table(f"staged_{stage}").count()
        for stage in ("raw", "cleaned", "deduplicated")
    ] == [3, 2, 1]


def test_silver_and_gold_refresh_only_affected_partitions(spark, warehouse):
    bronze_table = warehouse.trip_table()
    summary_table = warehouse.table("summary", by_day("pickup_day"))
    silver_table = warehouse.trip_table("silver")
    rejected_table = warehouse.trip_table("rejected")
    invalid_trips = [
        make_raw_trip(2, extra="NaN"),
        make_raw_trip(3, vendorid="x"),
        make_raw_trip(4, tpep_dropoff_datetime="2025-01-01 00:00:00"),
    ]
    load.load_trips(
        landed(spark, [make_raw_trip(1), *invalid_trips]), bronze_table, NOW
    )
    gold.build_daily_summary(bronze_table, summary_table)
    silver.promote_to_silver(bronze_table.rows(), silver_table, rejected_table)
    assert_rows_equal(
        rejected_table.rows().select("failed_check"),
        [("not_finite",), ("null_key",), ("dropoff_not_after_pickup",)],
    )
    unaffected_files = [
        list_data_files(table.location)["pickup_day=2025-10-01"]
        for table in (summary_table, silver_table)
    ]

    affected_days = load.upsert_trips(
        landed(spark, [make_raw_trip(2), make_raw_trip(2, minute=1)]), bronze_table, NOW
    ).days
    for _ in range(2):
        gold.refresh_daily_summary(bronze_table, summary_table, affected_days, NOW)
        silver.promote_to_silver(
            bronze_table.rows(affected_days),
            silver_table,
            rejected_table,
            affected_days,
        )
    assert_rows_equal(
        summary_table.rows(affected_days).select("trip_count", "previous_count"),
        [(2, 1)],
    )
    assert (silver_table.rows().count(), rejected_table.rows().count()) == (3, 2)
    assert [
        list_data_files(table.location)["pickup_day=2025-10-01"]
        for table in (summary_table, silver_table)
    ] == unaffected_files


@pytest.mark.parametrize("snapshot", ["snapshot_dir", "awkward_dir"])
def test_ledger_refresh(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    ledger_df = chunks.upload_ledger_refresh(spark, data_dir)
    existing_ids = run_sql("SELECT ledger_id FROM upload_ledger", data_dir)[
        "ledger_id"
    ].to_pylist()
    without_new_ids_df = ledger_df.withColumn(
        "ledger_id", when(col("ledger_id").isin(existing_ids), col("ledger_id"))
    )
    assert_tables_equal(
        without_new_ids_df, run_sql(chunks_sql.LEDGER_WITHOUT_NEW_IDS, data_dir)
    )
    assert ledger_df.agg(count_distinct("ledger_id")).first()[0] == ledger_df.count()


def test_second_ledger_refresh_writes_nothing(spark, awkward_dir, warehouse):
    working_copy = WorkingCopy(spark, awkward_dir)
    ledger = warehouse.keyed_table("ledger")
    refresh_ledger(ledger, working_copy.events(), working_copy.read("raw_trips"))
    files = list_data_files(ledger.location)
    ids = sorted(row.ledger_id for row in ledger.rows().collect())
    refresh_ledger(ledger, working_copy.events(), working_copy.read("raw_trips"))
    assert list_data_files(ledger.location) == files and ids == list(
        range(1, len(ids) + 1)
    )
