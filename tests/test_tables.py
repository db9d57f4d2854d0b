import os
import tempfile
import time
from dataclasses import replace
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from quayside.errors import InputError, ConfigurationError, TableBusyError
from quayside.operators.merge import MergeRule, merge, merge_sorted
from quayside.plans.compaction import compact_table
from quayside.queries import bronze, bronze_sql
from quayside.scratch import Scratch
from quayside.sources.iceberg_table import IcebergTable
from quayside.sources.lease import lease
from quayside.sources.parquet_table import ParquetTable
from quayside.sources.storage import Folder
from quayside.sources.table import by_day
from tests.builders import list_data_files, make_df, write_file
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql

MONDAY = datetime(2025, 10, 6, 23, 59)
TUESDAY = datetime(2025, 10, 7)
SCHEMA = "at timestamp_ntz, value int"
EXISTING_ROWS = [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 3), (None, 4)]
TIMESTAMP_MERGE_RULE = MergeRule(["at"])


@pytest.fixture
def table(spark, warehouse) -> ParquetTable:
    readings_table = warehouse.table("readings", by_day("day", "at"))
    readings_table.write_partitions(make_df(spark, SCHEMA, EXISTING_ROWS))
    return readings_table


@pytest.mark.parametrize(
    ("rule", "changes", "expected"),
    [
        (
            TIMESTAMP_MERGE_RULE,
            [(MONDAY, None), (None, 9)],
            [(MONDAY, None), (MONDAY, None), (TUESDAY, 3), (None, 9)],
        ),
        (MergeRule(["at"], null_safe=False), [(None, 9)], [*EXISTING_ROWS, (None, 9)]),
        (
            MergeRule(["at"], newer_by=["value"]),
            [(TUESDAY, 2), (None, 5)],
            [*EXISTING_ROWS[:3], (None, 5)],
        ),
        (
            MergeRule(["at"], insert_only=True),
            [(None, 9), (datetime.max, 5)],
            [*EXISTING_ROWS, (datetime.max, 5)],
        ),
    ],
    ids=[
        "copies stay copies",
        "plain equality never matches null",
        "older changes lose",
        "stored rows win",
    ],
)
def test_merge_rules(spark, rule, changes, expected):
    assert_rows_equal(
        merge(
            make_df(spark, SCHEMA, EXISTING_ROWS), make_df(spark, SCHEMA, changes), rule
        ),
        expected,
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"null_safe": False}, {"newer_by": ["value"]}, {"insert_only": True}],
    ids=str,
)
def test_sort_based_merge_matches_join_based_merge(spark, settings):
    rule = MergeRule(["at"], delete_flag="gone", **settings)
    partitioning = by_day("day", "at")
    rows = [
        (MONDAY, 1, False),
        (TUESDAY, 2, True),
        (None, 9, False),
        (datetime.max, 5, False),
        (datetime.min, 6, True),
    ]
    target_df = partitioning.add_to(make_df(spark, SCHEMA, EXISTING_ROWS))
    changes_df = partitioning.add_to(make_df(spark, f"{SCHEMA}, gone boolean", rows))
    assert_tables_equal(
        merge_sorted(target_df, changes_df, rule, "day"),
        merge(target_df, changes_df, rule),
    )


def test_upsert_keeps_all_changes_for_same_key(spark, table):
    changes = [(TUESDAY, 7), (TUESDAY, 8), (None, 9)]
    table.upsert(make_df(spark, SCHEMA, changes), TIMESTAMP_MERGE_RULE)
    assert_rows_equal(table.rows(), [*EXISTING_ROWS[:2], *changes])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.location)
    table.upsert(
        make_df(spark, SCHEMA, [(TUESDAY, 7), (datetime(2071, 1, 1), 8)]),
        TIMESTAMP_MERGE_RULE,
    )
    files_after = list_data_files(table.location)
    assert {
        day for day in files_after if files_after[day] != files_before.get(day)
    } == {"day=2025-10-07", "day=2071-01-01"}
    assert_rows_equal(
        spark.table(table.name).select("value"), [(1,), (2,), (4,), (7,), (8,)]
    )
    new_file = next(Path(table.location).glob("day=2071-01-01/*.parquet"))
    assert pq.read_metadata(new_file).row_group(0).column(0).compression == "SNAPPY"


def test_upsert_keeps_existing_files_in_insert_only_partition(spark, table):
    files_before = list_data_files(table.location)["day=2025-10-06"]
    table.upsert(
        make_df(spark, SCHEMA, [(MONDAY.replace(hour=1), 5)]), TIMESTAMP_MERGE_RULE
    )
    assert files_before < list_data_files(table.location)["day=2025-10-06"]
    assert_rows_equal(table.rows(), [*EXISTING_ROWS, (MONDAY.replace(hour=1), 5)])


def test_append_does_not_commit_leftover_files_from_killed_append(spark, table):
    task_output = next(
        Path(table.location).glob("day=2025-10-07/*.parquet")
    ).read_bytes()
    write_file(
        Path(table.location),
        "_temporary/0/task_1_0001_m_000000/day=2025-10-07/left.parquet",
        task_output,
    )
    table.upsert(make_df(spark, SCHEMA, [(datetime.max, 5)]), TIMESTAMP_MERGE_RULE)
    assert_rows_equal(table.rows(), [*EXISTING_ROWS, (datetime.max, 5)])


def test_upsert_does_not_duplicate_rows_in_unregistered_partition(spark, table):
    new_partition_df = make_df(spark, SCHEMA, [(datetime.max, 5)])
    table.partitioning.add_to(new_partition_df).write.parquet(
        table.location, mode="append", partitionBy="day"
    )
    table.upsert(new_partition_df, TIMESTAMP_MERGE_RULE)
    assert_rows_equal(table.rows(), [*EXISTING_ROWS, (datetime.max, 5)])


def test_replace_all_rejects_partitioning_mismatch(spark, warehouse, table):
    with pytest.raises(ConfigurationError, match="partitioned by pickup_day"):
        warehouse.trip_table("readings").replace_all(
            make_df(spark, "pickup_datetime timestamp_ntz", [])
        )
    assert_rows_equal(table.rows(), EXISTING_ROWS)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_deleting_the_last_row_empties_its_partition(
    spark, table, configure, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    deletions_df = make_df(
        spark,
        f"{SCHEMA}, gone boolean",
        [(None, 0, True), (MONDAY, 0, True), (datetime.max, 0, True)],
    )
    table.upsert(deletions_df, MergeRule(["at"], delete_flag="gone"))
    assert_rows_equal(table.rows(), [(TUESDAY, 3)])


def test_replace_all_removes_stale_partitions(spark, table):
    table.replace_all(make_df(spark, SCHEMA, [(TUESDAY, 9)]))
    assert_rows_equal(table.read(), [(TUESDAY, 9, date(2025, 10, 7))])


def test_upsert_rejects_schema_mismatch(spark, table):
    with pytest.raises(ConfigurationError, match="value"):
        table.upsert(
            make_df(spark, "at timestamp_ntz, value string", [(MONDAY, "x")]),
            TIMESTAMP_MERGE_RULE,
        )
    assert_rows_equal(table.rows(), EXISTING_ROWS)


def test_new_catalog_discovers_files_from_previous_session(spark, warehouse, tmp_path):
    special_chars_warehouse = replace(
        warehouse, location=str(tmp_path / "it's 100% a+b")
    )
    special_chars_warehouse.table("readings", by_day("day", "at")).write_partitions(
        make_df(spark, SCHEMA, EXISTING_ROWS)
    )
    for value, namespace in enumerate(
        [warehouse.namespace, f"{warehouse.namespace}_later"]
    ):
        reopened_table = replace(special_chars_warehouse, namespace=namespace).table(
            "readings", by_day("day", "at")
        )
        reopened_table.upsert(
            make_df(spark, SCHEMA, [(TUESDAY, value)]), TIMESTAMP_MERGE_RULE
        )
        assert_rows_equal(
            reopened_table.rows(), [*EXISTING_ROWS[:2], (TUESDAY, value), (None, 4)]
        )


def test_table_location_defaults_to_warehouse_dir(spark, warehouse):
    default_location_table = replace(warehouse, location=None).table(
        "readings", by_day("day", "at")
    )
    with pytest.raises(ConfigurationError, match="no table"):
        default_location_table.rows()
    default_location_table.upsert(
        make_df(spark, SCHEMA, EXISTING_ROWS[1:]), TIMESTAMP_MERGE_RULE
    )
    assert_rows_equal(default_location_table.rows(), EXISTING_ROWS[1:])


def test_failed_rewrite_leaves_table_unchanged(table):
    failing_df = table.rows().withColumn(
        "value", raise_error("made-up failure").cast("int")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace_partitions(failing_df, [MONDAY.date(), TUESDAY.date(), None])
    with table.writing():
        assert_rows_equal(table.rows(), EXISTING_ROWS)


@pytest.mark.parametrize("moves_made", [0, 2, 5])
def test_interrupted_commit_loses_no_rows(
    spark, warehouse, table, monkeypatch, moves_made
):
    def move_or_interrupt(*args, original_move=Folder.move, move_counter=count()):
        if next(move_counter) >= moves_made:
            raise KeyboardInterrupt
        original_move(*args)

    early_monday = MONDAY.replace(hour=1)
    table.upsert(make_df(spark, SCHEMA, [(early_monday, 0)]), TIMESTAMP_MERGE_RULE)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        table.upsert(make_df(spark, SCHEMA, [(early_monday, 5)]), TIMESTAMP_MERGE_RULE)
    reader = warehouse.table("readings", by_day("day", "at"))
    with lease(table.folder / ".writers"), pytest.raises(TableBusyError):
        reader.rows()
    assert_rows_equal(reader.rows(), [*EXISTING_ROWS, (early_monday, 5)])

    for value in (6, 7):
        reopened_table = warehouse.table("readings", by_day("day", "at"))
        reopened_table.upsert(
            make_df(spark, SCHEMA, [(MONDAY.replace(hour=value), value)]),
            TIMESTAMP_MERGE_RULE,
        )
    assert_rows_equal(
        reopened_table.rows().select("value"), [(value,) for value in range(1, 8)]
    )


def test_upsert_writes_once_and_retains_replaced_files(spark, table, monkeypatch):
    written_paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path) or original_write(writer, path),
    )
    table.upsert(
        make_df(spark, SCHEMA, [(TUESDAY, 7), (datetime.max, 8)]), TIMESTAMP_MERGE_RULE
    )
    assert len(written_paths) == 1
    (replaced_file,) = Path(table.location).glob(".replaced/*/*/*.parquet")
    assert pq.ParquetFile(replaced_file).read()["value"].to_pylist() == [3]


def test_added_columns_persist_in_new_catalog_without_rewriting_files(
    spark, warehouse, table
):
    files_before = list_data_files(table.location)
    table.add_columns(StructType.fromDDL("value int, note string"))
    reopened_table = replace(warehouse, namespace=f"{warehouse.namespace}_later").table(
        "readings", by_day("day", "at")
    )
    assert_rows_equal(reopened_table.rows(), [(*row, None) for row in EXISTING_ROWS])
    assert list_data_files(table.location) == files_before


def test_concurrent_writer_is_rejected(spark, warehouse, table):
    second_writer = warehouse.table("readings", by_day("day", "at"))
    with table.writing(), pytest.raises(TableBusyError):
        second_writer.upsert(
            make_df(spark, SCHEMA, [(TUESDAY, 9)]), TIMESTAMP_MERGE_RULE
        )
    with second_writer.writing():
        assert_rows_equal(second_writer.rows(), EXISTING_ROWS)


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path):
    lease_dir = Folder.at(spark, str(tmp_path))
    os.utime(write_file(tmp_path, "killed-long-ago", b""), (0, 0))
    with lease(lease_dir, seconds=1):
        time.sleep(1.5)
        with pytest.raises(TableBusyError), lease(lease_dir, seconds=1):
            pass


def test_writer_detects_failed_lease_renewal(spark, tmp_path, monkeypatch):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    with lease(Folder.at(spark, str(tmp_path)), seconds=1) as check_lease:
        check_lease()
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "write", simulate_outage)
            time.sleep(1.3)
        time.sleep(0.5)
        with pytest.raises(TableBusyError, match="renewed"):
            check_lease()


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    fragmented_df = make_df(
        spark,
        SCHEMA,
        [(timestamp, n % 3) for timestamp in (MONDAY, None) for n in range(120)],
    )
    table.write_partitions(fragmented_df, lambda df: df.repartition(12))
    rows_before = table.rows().collect()
    files_before = list_data_files(table.location)
    monday_bytes = table.partition_files()[MONDAY.date()].size_bytes
    assert compact_table(table, target_bytes=monday_bytes // 12)[MONDAY.date()] == (
        12,
        12,
    )
    assert compact_table(table) == {
        MONDAY.date(): (12, 1),
        None: (12, 1),
        TUESDAY.date(): (1, 1),
    }
    assert (
        list_data_files(table.location)["day=2025-10-07"]
        == files_before["day=2025-10-07"]
    )
    assert_rows_equal(table.rows(), rows_before)


def test_compaction_splits_large_partition_into_files_near_target_size(spark, table):
    partition_df = spark.range(200_000).selectExpr(
        f"TIMESTAMP_NTZ '{MONDAY}' AS at", "hash(id) AS value"
    )
    table.write_partitions(partition_df, lambda df: df.repartition(16))
    assert compact_table(table, target_bytes=300_000)[MONDAY.date()] == (16, 3)
    assert table.rows([MONDAY.date()]).count() == 200_000


def test_bronze_compaction(spark, snapshot_dir):
    report_df = bronze.bronze_compaction(spark, snapshot_dir)
    assert_tables_equal(
        report_df.drop("files_before", "files_after"),
        run_sql(bronze_sql.ROWS_PER_DAY, snapshot_dir),
    )
    assert report_df.agg(F.max("files_before") > 1, F.max("files_after")).first() == (
        True,
        1,
    )


def test_iceberg_hidden_partitions_are_filtered_by_timestamp(spark, warehouse):
    view_name = f"{warehouse.namespace}_view"
    make_df(spark, SCHEMA, EXISTING_ROWS).createTempView(view_name)
    iceberg_table = IcebergTable(spark, view_name, by_day("day", "at"))
    assert_rows_equal(
        iceberg_table.read([MONDAY.date(), None]).select("value", "day"),
        [(1, MONDAY.date()), (2, MONDAY.date()), (4, None)],
    )
    assert iceberg_table.rows([]).isEmpty()


def test_merge_statement_fails_only_on_unsupported_table_format(spark, table):
    iceberg_table = IcebergTable(spark, table.name, by_day("day"))
    changes_df = make_df(
        spark, f"{SCHEMA}, day date, gone boolean", [(MONDAY, 1, MONDAY.date(), False)]
    )
    with pytest.raises(PySparkException, match="MERGE INTO TABLE"):
        iceberg_table.upsert(
            changes_df, MergeRule(["at"], newer_by=["value"], delete_flag="gone")
        )


def test_scratch_dir_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert scratch.folder.uri.startswith(Folder.at(spark, root).uri)
    assert (
        not Path(scratch.folder.path).exists()
        and Path(scratch.folder.path).parent.exists()
    )


def test_folder_rejects_path_traversal_in_keys(spark, tmp_path):
    with pytest.raises(InputError):
        Folder.at(spark, f"file://{tmp_path}/inner").write("a/../../outside", b"")
