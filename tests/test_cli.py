import subprocess
import sys
from pathlib import Path

import pytest

from quayside import trips
from quayside.cli import main
from quayside.queries.catalog import get_all_queries
from quayside.scratch import Scratch
from tests.builders import (
    TRIP_HEADER,
    make_parquet_bytes,
    write_file,
    make_raw_trip,
    make_trip_csv_line,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner that expands uppercase placeholders into common options and checks the exit code."""
    placeholders = {
        "TABLES": f"--database {warehouse.namespace} --location {warehouse.location}",
        "TOPIC": f"--topic {tmp_path}/topic",
        "STORE": f"--chunk-store {tmp_path}/chunks",
        "ZONE": f"--raw-zone {tmp_path}/raw --checkpoint {tmp_path}/landing",
        "FILES": f"{tmp_path}/raw/taxi/*/*.parquet",
        "URL": "--base-url http://uploads.example",
    }

    def run_command(command: str, exit_code: int = 0) -> None:
        assert (
            main(
                " ".join(
                    placeholders.get(token, token) for token in command.split()
                ).split()
            )
            == exit_code
        )

    return run_command


@pytest.fixture
def trips_csv(tmp_path) -> Path:
    lines = [
        make_trip_csv_line(1, fare_amount="5"),
        make_trip_csv_line(2, fare_amount="6"),
        make_trip_csv_line(1, fare_amount="7"),
    ]
    return write_file(tmp_path, "trips.csv", "\n".join([TRIP_HEADER, *lines]))


def test_ingest_loads_file_and_is_idempotent(run, trips_csv, warehouse):
    for _ in range(2):
        run(
            f"ingest {trips_csv} --dataset taxi --chunk-type rows --chunk-rows 2 URL TOPIC STORE ZONE TABLES"
        )
        assert_rows_equal(
            warehouse.trip_table().rows().select("fare_amount"), [(6.0,), (7.0,)]
        )


def test_pipeline_stages_and_maintenance_run_as_separate_commands(
    spark, run, trips_csv, tmp_path, warehouse, capsys
):
    run(f"upload {trips_csv} --dataset taxi URL TOPIC STORE")
    run("land TOPIC STORE ZONE TABLES")
    run("load FILES TABLES")
    assert (
        "rows_read=3, rows_filtered=0, rows_duplicate=1, rows_kept=2, table_rows=2"
        in capsys.readouterr().out
    )
    for command in (
        "backfill FILES 2025-10-01 2025-10-01 TABLES",
        "salvage FILES TABLES",
        "repair TABLES",
        "compact TABLES",
    ):
        run(command)
    run(
        f"load-new FILES TABLES --table incremental --checkpoint {tmp_path}/incremental"
    )
    run("marts TABLES")
    for table_name in ("taxi_trips", "incremental", "silver_trips"):
        assert_rows_equal(
            warehouse.trip_table(table_name).rows().select("fare_amount"),
            [(6.0,), (7.0,)],
        )

    run(f"monitor manifest TOPIC TABLES --checkpoint {tmp_path}/manifest")
    assert spark.table(f"{warehouse.namespace}.chunk_manifest").first().row_count == 3
    report_row_counts = {
        "audit-table TABLES": 2,
        "audit-files FILES": 1,
        "missing TOPIC STORE": 0,
        "reannounce TOPIC STORE URL": 0,
        "expired STORE --retention-hours 0": 1,
    }
    for i, (command, expected_count) in enumerate(report_row_counts.items()):
        run(f"{command} --output {tmp_path}/report-{i}")
        assert spark.read.parquet(f"{tmp_path}/report-{i}").count() == expected_count


def test_bad_upload_is_traced_and_rolled_back(
    spark, run, trips_csv, tmp_path, warehouse
):
    bad_csv = write_file(
        tmp_path,
        "bad.csv",
        "\n".join(
            [
                TRIP_HEADER,
                make_trip_csv_line(1, fare_amount="$7"),
                make_trip_csv_line(3),
            ]
        ),
    )
    for file in (trips_csv, bad_csv):
        run(f"upload {file} --dataset taxi URL TOPIC STORE")
        run("land TOPIC STORE ZONE TABLES")
    run("load FILES TABLES")
    raw_zone_option = f"--raw-zone {tmp_path}/raw"
    run(f"ledger TOPIC {raw_zone_option} TABLES")
    assert_rows_equal(
        spark.table(f"{warehouse.namespace}.upload_ledger").select("status"),
        [("completed",)] * 2,
    )
    run(f"quarantine {raw_zone_option} TABLES")
    (quarantined_row,) = spark.table(f"{warehouse.namespace}.trip_quarantine").collect()
    run(f"rollback {quarantined_row.upload_id} {raw_zone_option} TABLES", exit_code=1)
    assert_rows_equal(
        warehouse.trip_table().rows().select("fare_amount"), [(0.0,), (1.0,), (6.0,)]
    )
    run(f"rollback {quarantined_row.upload_id} {raw_zone_option} TABLES --allow-delete")
    assert_rows_equal(
        warehouse.trip_table().rows().select("fare_amount"), [(6.0,), (7.0,)]
    )


@pytest.mark.parametrize(
    "commands",
    [
        [
            "upload {} --dataset taxi URL TOPIC STORE",
            "land TOPIC STORE ZONE TABLES",
            "load FILES TABLES",
        ],
        [
            "upload {} --dataset taxi URL TOPIC STORE",
            "land-and-load TOPIC STORE ZONE TABLES",
        ],
        ["ingest {} --dataset taxi URL TOPIC STORE ZONE TABLES"],
    ],
    ids=["three stages", "two stages", "one stage"],
)
def test_ingestion_paths_handle_unclosed_quote_and_invalid_rate_code_consistently(
    run, tmp_path, warehouse, commands
):
    lines = [
        make_trip_csv_line(1),
        make_trip_csv_line(2, store_and_fwd_flag='"y'),
        make_trip_csv_line(3, ratecodeid="1e2"),
        make_trip_csv_line(4),
    ]
    file = write_file(tmp_path, "stray.csv", "\n".join([TRIP_HEADER, *lines]))
    for command in commands:
        run(command.format(file))
    stored_df = warehouse.trip_table().rows()
    assert stored_df.columns == [*trips.BRONZE_COLUMNS, *trips.LINEAGE_COLUMNS]
    result_df = stored_df.selectExpr(
        "day(pickup_datetime)",
        "rate_code_id",
        "pu_location_id",
        "left(store_and_fwd_flag, 4)",
    )
    assert_rows_equal(
        result_df,
        [(1, 1, 1, "N"), (2, 1, -1, '"Y,1'), (3, None, 1, "N"), (4, 1, 1, "N")],
    )


def test_load_and_repair_commands_interoperate_on_same_table(
    run, trips_csv, tmp_path, warehouse
):
    correction_csv = write_file(
        tmp_path,
        "correction.csv",
        "\n".join([TRIP_HEADER, make_trip_csv_line(1, fare_amount="8")]),
    )
    for file in (trips_csv, correction_csv):
        run(f"ingest {file} --dataset taxi URL TOPIC STORE ZONE TABLES")
    run("load FILES TABLES")
    run(f"load-new FILES TABLES --checkpoint {tmp_path}/incremental")
    run("backfill FILES 2025-10-02 2025-10-02 TABLES")
    run("repair TABLES")
    source_by_fare = dict(
        warehouse.trip_table().rows().select("fare_amount", "data_source").collect()
    )
    run(
        f"rollback {source_by_fare[8.0].split('/')[1].removeprefix('upload_id=')} --raw-zone {tmp_path}/raw TABLES"
    )
    restored_df = (
        warehouse.trip_table().rows().select("fare_amount", "data_source", "row_no")
    )
    assert_rows_equal(
        restored_df, [(6.0, source_by_fare[6.0], 2), (7.0, source_by_fare[6.0], 3)]
    )


def test_reports_all_rejected_uploads_and_unreadable_files(
    spark, run, tmp_path, capsys
):
    for i in range(60):
        write_file(tmp_path, f"incoming/{i}.txt", "a\n1")
        write_file(
            tmp_path,
            f"raw/taxi/upload_id=u/{i}.parquet",
            b"" if i else make_parquet_bytes([make_raw_trip()]),
        )
    run(
        f"upload {tmp_path}/incoming --dataset taxi URL TOPIC STORE --output {tmp_path}/receipts"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/receipts-refused")
        .filter("reason IS NOT NULL")
        .count()
        == 60
    )
    run("load FILES TABLES")
    assert capsys.readouterr().out.count("error_text=") == 59


def test_command_cleans_up_scratch_dirs(spark, run, snapshot_dir):
    scratch_root = Path(Scratch(spark).folder.path).parent
    entries_before = set(scratch_root.iterdir())
    run(f"query raw_scan_drift {snapshot_dir} --show 1")
    assert set(scratch_root.iterdir()) == entries_before


def test_query_command_runs_on_snapshot(run, snapshot_dir, capsys):
    run(f"query chunk_retention {snapshot_dir} --show 1")
    assert "folder_expired" in capsys.readouterr().out


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in get_all_queries() if f"`{name}`" not in guide] == []


def test_separate_processes_share_table_and_exit_nonzero_on_failure(tmp_path):
    def run_load(pattern: str) -> subprocess.CompletedProcess:
        settings = [
            "spark.ui.enabled=false",
            "spark.sql.shuffle.partitions=2",
            f"spark.sql.warehouse.dir={tmp_path}/tables",
        ]
        command = [
            sys.executable,
            "-m",
            "quayside",
            "load",
            f"{tmp_path}/{pattern}",
            *[f"--conf={s}" for s in settings],
        ]
        return subprocess.run(
            command,
            cwd=Path(__file__).parents[1],
            capture_output=True,
            text=True,
            timeout=300,
        )

    for day in (1, 2):
        write_file(
            tmp_path, f"raw/{day}.parquet", make_parquet_bytes([make_raw_trip(day)])
        )
        assert f"table_rows={day}" in run_load(f"raw/{day}.parquet").stdout
    failed_process = run_load("nowhere/*.parquet")
    assert (
        failed_process.returncode == 1
        and "no readable Parquet file" in failed_process.stderr
    )
