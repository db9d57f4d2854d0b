"""Tests for loading files whose schema differs from the bronze table's: v2 trips and arbitrary datasets."""

import io
import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from quayside import trips
from quayside.plans import load
from quayside.plans.datasets import load_datasets
from quayside.queries import bronze, raw_zone
from quayside.sources.raw_zone import SKIPPED_FILES_TABLE, RawZone
from tests.builders import (
    NOW,
    list_data_files,
    make_parquet_bytes,
    write_file,
    make_raw_trip,
    corrupt_parquet_page,
)
from tests.compare import assert_rows_equal, assert_tables_equal


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw"))


def make_file_bytes(columns: dict) -> bytes:
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def test_v2_load_evolves_schema_and_v1_files_still_load(tmp_path, zone, warehouse):
    table = warehouse.trip_table()
    write_file(
        tmp_path,
        "raw/taxi/u/1.parquet",
        make_parquet_bytes([make_raw_trip(1), make_raw_trip(2)]),
    )
    load.load_raw_zone(zone, table, NOW)
    files_before = list_data_files(table.location)
    load.load_newer_layout(zone, table, NOW)
    assert (
        table.rows().columns == [*trips.BRONZE_COLUMNS, "airport_fee"]
        and list_data_files(table.location) == files_before
    )

    trips_with_fee = [
        make_raw_trip(2, Airport_Fee="1.25"),
        make_raw_trip(3, Airport_Fee=None),
        make_raw_trip(4, Airport_Fee="$1"),
    ]
    trip_without_extra = {
        name: value for name, value in make_raw_trip(5).items() if name != "extra"
    }
    for name, content in {
        "1": make_parquet_bytes(trips_with_fee),
        "2": make_parquet_bytes([trip_without_extra]),
        "3": b"",
    }.items():
        write_file(tmp_path, f"raw/taxi_v2/u/{name}.parquet", content)
    expected = [
        (1, 1.0, None),
        (2, 1.0, 1.25),
        (3, 1.0, 0.0),
        (4, 1.0, 0.0),
        (5, 0.0, None),
    ]
    for _ in range(2):
        assert load.load_newer_layout(zone, table, NOW).skipped.count() == 1
        assert_rows_equal(
            table.read().selectExpr("day(pickup_day)", "extra", "airport_fee"), expected
        )
    assert (
        list_data_files(table.location)["pickup_day=2025-10-01"]
        == files_before["pickup_day=2025-10-01"]
    )

    write_file(
        tmp_path,
        "raw/taxi/u/1.parquet",
        make_parquet_bytes([make_raw_trip(3, minute=1)]),
    )
    load.load_raw_zone(zone, table, NOW)
    assert_rows_equal(
        table.read().selectExpr("day(pickup_day)", "extra", "airport_fee"),
        [*expected, (3, 1.0, None)],
    )


def test_schema_evolution_keeps_existing_keys_and_adds_v2_keys(spark, snapshot_dir):
    v2_df = raw_zone.raw_union_evolved(spark, snapshot_dir).filter(
        f"dataset_name = '{trips.DATASET_V2}'"
    )
    existing_keys_df = spark.read.parquet(
        f"{snapshot_dir}/bronze_trips.parquet"
    ).select(*trips.KEY_COLUMNS)
    result_df = bronze.bronze_schema_evolution(spark, snapshot_dir)
    assert_tables_equal(
        result_df.select(*trips.KEY_COLUMNS),
        existing_keys_df.union(
            trips.cleaned(v2_df, (), trips.KEY_COLUMNS).subtract(existing_keys_df)
        ),
    )
    assert_rows_equal(
        result_df.filter("airport_fee IS NOT NULL")
        .select("ingestion_timestamp")
        .distinct(),
        [(NOW,)],
    )


def test_creates_typed_table_per_dataset_and_rescues_type_mismatches(
    spark, tmp_path, zone, warehouse
):
    noon = datetime(2025, 10, 1, 12, 0, 0, 5)
    typed_columns = {
        "N": pa.array([1, 2], pa.int32()),
        "x.`y": pa.array([0.1, math.nan], pa.float32()),
        "at": [noon, None],
    }
    string_columns = {
        "n": ["+3", "1.0"],
        "x.`y": [".5", "NaN"],
        "at": ["2025-02-30 00:00:00", None],
        "_row_no": ["a", None],
    }
    files = {
        "a b/u/1": make_file_bytes(typed_columns),
        "a b/u/2": make_file_bytes(string_columns),
        "a b/u/3": b"",
        "A b/u/1": make_file_bytes({"n": [True]}),
    }
    for key, content in files.items():
        write_file(tmp_path, f"raw/{key}.parquet", content)
    boolean_dataset, mixed_dataset = load_datasets(zone, warehouse)
    assert_rows_equal(
        boolean_dataset.profile(), [("A b", "n", "string", 1, 0, 0, None, None)]
    )
    assert_rows_equal(
        mixed_dataset.profile().drop("dataset_name"),
        [
            ("n", "bigint", 4, 1, 1, 6.0, None),
            ("x.`y", "double", 4, 1, 1, 0.5 + typed_columns["x.`y"][0].as_py(), None),
            ("at", "timestamp", 4, 3, 1, None, noon),
            ("_row_no", "string", 4, 3, 0, None, None),
        ],
    )
    expected_rescued = [
        (1, "at", "2025-02-30 00:00:00"),
        (2, "n", "1.0"),
        (2, "x.`y", "NaN"),
    ]
    assert_rows_equal(
        mixed_dataset.rescued.rows().drop("_landed_at"),
        [("a b/u/2.parquet", *row) for row in expected_rescued],
    )
    assert (
        spark.table(f"{warehouse.namespace}.{SKIPPED_FILES_TABLE}").first().object_key
        == "a b/u/3.parquet"
    )

    write_file(tmp_path, "raw/a b/u/4.parquet", make_file_bytes({"n": [0.5]}))
    widened_profile_df = (
        load_datasets(zone, warehouse)[1].profile().filter("column_name = 'n'")
    )
    assert_rows_equal(widened_profile_df, [("a b", "n", "double", 5, 0, 0, 7.5, None)])


def test_corrupt_parquet_page_fails_load_for_all_datasets(tmp_path, zone, warehouse):
    write_file(tmp_path, "raw/a/u/1.parquet", make_parquet_bytes([make_raw_trip()]))
    write_file(
        tmp_path,
        "raw/b/u/1.parquet",
        corrupt_parquet_page(make_parquet_bytes([make_raw_trip()]), "extra"),
    )
    with pytest.raises(PySparkException, match="cannot read row group"):
        load_datasets(zone, warehouse)
    assert not list(tmp_path.glob("tables/raw_*"))


def test_table_columns_and_row_counts_match_schema_drift_report(spark, snapshot_dir):
    column_counts_df = (
        raw_zone.raw_schema_drift(spark, snapshot_dir)
        .groupBy("dataset_name", "column_name")
        .sum("row_count")
    )
    row_count_expr = (
        "max(`sum(row_count)`) OVER (PARTITION BY dataset_name) AS row_count"
    )
    result_df = raw_zone.raw_datasets_to_tables(spark, snapshot_dir)
    expected_df = column_counts_df.selectExpr(
        "dataset_name", "column_name", row_count_expr
    )
    assert_tables_equal(result_df.select(expected_df.columns), expected_df)
