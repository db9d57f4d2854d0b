"""Test the raw zone against a slow reference that reads one file at a time with Spark's built-in reader and casts."""

import math
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, isnotnull, lit, spark_partition_id

from quayside.plans.compaction import compact_raw_zone
from quayside.plans.load import TRIP_FILES
from quayside.plans.salvage import salvage_files
from quayside.queries import bronze, raw_zone, raw_zone_sql, streams
from quayside.scratch import keep
from quayside.sources.arrow_text import as_text
from quayside.sources.listing import Glob
from quayside.sources.raw_zone import SKIPPED_FILES_TABLE, RawFiles, RawZone
from quayside.sources.table import by_day
from tests.builders import (
    NOW,
    list_data_files,
    make_parquet_bytes,
    write_file,
    make_raw_trip,
    corrupt_parquet_page,
)
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def objects(spark, snapshot_dir, tmp_path_factory) -> list[dict]:
    """Return every raw object, with ``rows`` set to its DataFrame, or None if it is unreadable."""
    objects_dir = tmp_path_factory.mktemp("objects")
    raw_objects = pq.read_table(f"{snapshot_dir}/raw_objects.parquet").to_pylist()
    for index, obj in enumerate(raw_objects):
        path = write_file(objects_dir, f"{index}.parquet", obj["object_bytes"])
        obj["rows"] = (
            spark.read.parquet(str(path))
            if obj["object_bytes"].endswith(b"PAR1")
            else None
        )
        obj["is_discovered"] = re.fullmatch(
            r"[^/]*/[^/]*/[^/]*\.parquet(/[^/]*\.parquet)?", obj["object_key"]
        )
    return raw_objects


@pytest.fixture(scope="module")
def raw_records(objects) -> pa.Table:
    def to_records_df(obj: dict):
        present_columns = {name.lower() for name in obj["rows"].columns}
        return obj["rows"].select(
            lit(obj["object_key"]).alias("data_source"),
            (col("_metadata.row_index") + 1).alias("row_no"),
            lit(str(obj["modified_at"])).cast("timestamp_ntz").alias("modified_at"),
            lit(len(set(raw_zone.EVOLVED_COLUMNS) - present_columns)).alias(
                "absent_columns"
            ),
            *[
                expr(f"string({name if name in present_columns else 'NULL'}) AS {name}")
                for name in raw_zone.EVOLVED_COLUMNS
            ],
        )

    dfs = [
        to_records_df(obj) for obj in objects if obj["rows"] and obj["is_discovered"]
    ]
    return reduce(lambda acc, df: acc.union(df), dfs).toArrow()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (raw_zone.raw_scan_drift, raw_zone_sql.RAW_SCAN_DRIFT),
        (raw_zone.raw_union_evolved, raw_zone_sql.RAW_UNION_EVOLVED),
        (raw_zone.raw_zone_compaction, raw_zone_sql.RAW_ZONE_COMPACTION),
        (bronze.raw_to_bronze, raw_zone_sql.RAW_TO_BRONZE),
        (streams.stream_raw_files_to_bronze, raw_zone_sql.STREAM_RAW_FILES_TO_BRONZE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql_on_raw_records(spark, snapshot_dir, raw_records, query, sql):
    assert_tables_equal(
        query(spark, snapshot_dir), run_sql(sql, snapshot_dir, raw_records=raw_records)
    )


def test_file_audit(spark, snapshot_dir, objects):
    def build_expected_row(obj: dict) -> tuple:
        key = obj["object_key"]
        size = len(obj["object_bytes"])
        df = obj["rows"]
        if not (obj["is_discovered"] and key.startswith("taxi/")):
            return key, "ignored", size, None, None, False
        if df is None:
            return key, "unreadable", size, None, None, True
        return key, "readable", size, df.count(), len(df.columns), False

    actual_df = raw_zone.raw_file_audit(spark, snapshot_dir).withColumn(
        "error_text", isnotnull("error_text")
    )
    assert_rows_equal(actual_df, [build_expected_row(obj) for obj in objects])


def test_schema_drift(spark, snapshot_dir, objects):
    stats_by_column_type = defaultdict(list)
    dataset_file_counts = defaultdict(int)
    for obj in objects:
        if obj["rows"] and obj["is_discovered"]:
            dataset = obj["object_key"].split("/")[0]
            row_count = obj["rows"].count()
            dataset_file_counts[dataset] += 1
            for name, dtype in obj["rows"].dtypes:
                stats_by_column_type[
                    dataset, name.lower(), dtype.removesuffix("_ntz")
                ].append((row_count, obj["modified_at"]))
    expected = []
    for key, file_stats in stats_by_column_type.items():
        ranked_types = sorted(
            (-len(stats), other_key)
            for other_key, stats in stats_by_column_type.items()
            if other_key[:2] == key[:2]
        )
        row_counts, modified_times = zip(*file_stats)
        files_missing_column = dataset_file_counts[key[0]] + sum(
            negated_count for negated_count, _ in ranked_types
        )
        expected.append(
            (
                *key,
                len(file_stats),
                sum(row_counts),
                min(modified_times),
                max(modified_times),
                ranked_types[0][1] == key,
                files_missing_column,
            )
        )
    assert_rows_equal(raw_zone.raw_schema_drift(spark, snapshot_dir), expected)


@pytest.mark.parametrize(
    ("kind", "texts"),
    [
        (
            pa.float32(),
            {
                0.3: "0.3",
                1: "1.0",
                -0.0: "-0.0",
                0.001: "0.001",
                9999999: "9999999.0",
                123456792.0: "1.2345679E8",
            },
        ),
        (
            pa.float64(),
            {
                1e7: "1.0E7",
                -2.5e-4: "-2.5E-4",
                2e23: "2.0E23",
                math.nan: "NaN",
                -math.inf: "-Infinity",
            },
        ),
        (
            pa.timestamp("ms"),
            {
                datetime(2020, 1, 1): "2020-01-01 00:00:00",
                datetime(1, 1, 1, 0, 0, 0, 250000): "0001-01-01 00:00:00.25",
            },
        ),
        (
            pa.timestamp("ns", "Asia/Tokyo"),
            {10**10 + 1: "1970-01-01 00:00:10.000000001"},
        ),
        (pa.dictionary(pa.int8(), pa.string()), {"a": "a"}),
        (pa.decimal128(5, 2), {Decimal("1.50"): "1.50"}),
        (pa.date32(), {date(2020, 1, 2): "2020-01-02"}),
        (pa.list_(pa.int32()), {(1, 2): "[1, 2]"}),
        (pa.float64(), {}),
        (pa.null(), {}),
    ],
    ids=str,
)
def test_as_text_formats_values_by_arrow_type(kind, texts):
    assert as_text(pa.array([*texts, None], kind)).to_pylist() == [
        *texts.values(),
        None,
    ]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            "t/*/*.parquet",
            ["t/a b/1.parquet", "t/a b/_2.parquet", "t/c/3.parquet/part.parquet"],
        ),
        ("{t,u}/*/[1-2].parquet", ["t/a b/1.parquet", "u/c/1.parquet"]),
        ("t/a b", ["t/a b/1.parquet", "t/a b/_2.parquet"]),
        ("t/top.parquet", ["t/top.parquet"]),
        ("nowhere/?/*", []),
    ],
)
def test_discovery_lists_matching_directories_one_level_deep(
    spark, tmp_path, pattern, expected
):
    keys = [
        "t/a b/1.parquet",
        "t/a b/_2.parquet",
        "t/a b/4.PARQUET",
        "t/c/3.parquet/part.parquet",
        "t/c/3.parquet/_SUCCESS",
    ]
    for key in [
        *keys,
        "t/c/3.parquet/deep/part.parquet",
        "t/top.parquet",
        "u/c/1.parquet",
    ]:
        write_file(tmp_path, key, b"")
    location, glob = Glob.split_path(f"{tmp_path}/{pattern}")
    discovered_paths = [
        f"{location}/{file.object_key}"
        for file in RawZone(spark, location).discover(glob).collect()
    ]
    assert sorted(discovered_paths) == [f"{tmp_path}/{key}" for key in expected]


def test_large_file_is_split_across_tasks_and_preserves_row_numbers(spark, tmp_path):
    write_file(
        tmp_path,
        "taxi/u/1.parquet",
        make_parquet_bytes(
            [{"N": str(n)} for n in range(1, 201)], row_group_size=7, N=pa.int64()
        ),
    )
    zone = RawZone(spark, str(tmp_path))
    df = zone.read_text(
        RawFiles.of(keep(zone.inspect(zone.discover(TRIP_FILES)))), ["n", "absent"]
    )
    assert_rows_equal(
        df.drop("data_source"), [(n, str(n), None) for n in range(1, 201)]
    )
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_compaction_uses_target_file_size_and_can_be_rerun(spark, tmp_path, warehouse):
    source_paths = [
        write_file(
            tmp_path,
            f"raw/taxi/u/{n}.parquet",
            make_parquet_bytes([make_raw_trip()] * 50),
        )
        for n in range(6)
    ]
    compacted_table = warehouse.table("compacted", by_day("landing_day", "modified_at"))
    for expected_file_count in (3, 2):
        target_bytes = source_paths[0].stat().st_size * 6 // expected_file_count
        compact_raw_zone(
            RawZone(spark, str(tmp_path / "raw")),
            compacted_table,
            target_bytes=target_bytes,
        )
        assert [
            len(names) for names in list_data_files(compacted_table.location).values()
        ] == [expected_file_count]
        assert compacted_table.rows().count() == 300
    assert all(path.exists() for path in source_paths)


def test_salvage_loads_intact_rows_and_reports_losses(spark, tmp_path, warehouse):
    valid_file = make_parquet_bytes(
        [make_raw_trip(minute=n, fare_amount=str(n)) for n in range(10)],
        row_group_size=4,
    )
    write_file(
        tmp_path,
        "raw/taxi/u/damaged.parquet",
        corrupt_parquet_page(valid_file, "fare_amount"),
    )
    write_file(tmp_path, "raw/taxi/u/cut.parquet", valid_file[:300])
    write_file(
        tmp_path,
        "raw/taxi/u/sound.parquet",
        make_parquet_bytes([make_raw_trip(day=2, fare_amount="50")]),
    )
    zone = RawZone(spark, str(tmp_path / "raw"))
    table = warehouse.trip_table()
    for _ in range(2):
        result = salvage_files(zone, zone.discover(TRIP_FILES), warehouse)
    result.load(table, NOW)
    assert_rows_equal(
        result.losses.drop("object_key", "error_text"),
        [
            ("damaged", 10, 6, 4, 0, 4, 176, "fare_amount"),
            ("unreadable", *[None] * 7),
            ("intact", 1, 1, 0, 0, 0, 18, ""),
        ],
    )
    assert_rows_equal(
        table.rows().select("fare_amount"),
        [(float(fare),) for fare in [*range(4, 10), 50]],
    )
    partial_rows_df = result.rows.filter("size(lost_columns) > 0").selectExpr(
        "row_no", "lost_columns", "slice(texts, 11, 2)"
    )
    assert_rows_equal(
        partial_rows_df, [(n, ["fare_amount"], [None, "1"]) for n in range(1, 5)]
    )


def test_salvage_recovers_all_values_before_corrupt_page(spark, tmp_path, warehouse):
    sink = pa.BufferOutputStream()
    options = {
        "compression": None,
        "use_dictionary": False,
        "write_page_checksum": True,
    }
    columns = {
        "N": [f"n{index}" for index in range(1000)],
        "m": [f"m{index}" for index in range(1000)],
    }
    pq.write_table(
        pa.table(columns), sink, data_page_size=1, write_batch_size=100, **options
    )
    # The last page of one column and the eighth of the other are deliberately corrupted.
    write_file(
        tmp_path,
        "raw/pages.parquet",
        sink.getvalue()
        .to_pybytes()
        .replace(b"n950", b"????")
        .replace(b"m750", b"????"),
    )
    zone = RawZone(spark, str(tmp_path / "raw"))
    losses_df = salvage_files(zone, zone.objects(), warehouse).losses
    assert_rows_equal(
        losses_df.drop("object_key", "error_text"),
        [("damaged", 1000, 700, 200, 100, 400, 1600, "N,m")],
    )


def test_salvage_includes_quarantined_files(spark, snapshot_dir, objects):
    reports_by_key = {
        row.object_key: row
        for row in raw_zone.raw_salvage_damaged_files(spark, snapshot_dir).collect()
    }
    for obj in (obj for obj in objects if obj["object_key"].endswith(".parquet")):
        report = reports_by_key.pop(obj["object_key"])
        assert (report.error_text is None) == (report.outcome == "intact")
        if obj["rows"] is None:
            assert report.outcome == "unreadable"
        elif obj["object_key"].startswith("set_aside/"):
            assert (
                report.outcome == "damaged"
                and report.whole_rows + report.partial_rows + report.lost_rows
                == report.row_count
            )
        else:
            arrow_table = pq.read_table(pa.BufferReader(obj["object_bytes"]))
            non_null_count = sum(
                len(column) - column.null_count for column in arrow_table.columns
            )
            assert report[1:9] == (
                "intact",
                len(arrow_table),
                len(arrow_table),
                0,
                0,
                0,
                non_null_count,
                "",
            )
    assert not reports_by_key


def test_records_every_skipped_file_with_its_error(spark, tmp_path, warehouse):
    for index in range(30):
        write_file(tmp_path, f"raw/taxi/u/{index}.parquet", "not Parquet")
    zone = RawZone(spark, str(tmp_path / "raw"))
    RawFiles.of(keep(zone.inspect(zone.discover(TRIP_FILES)))).report_skipped(warehouse)
    assert (
        spark.table(f"{warehouse.namespace}.{SKIPPED_FILES_TABLE}")
        .filter("error_text != ''")
        .count()
        == 30
    )
