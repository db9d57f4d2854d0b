"""Check query plan properties that determine whether jobs scale to large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_name,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from quayside import trips
from quayside.operators import chunking, dedup
from quayside.operators.keys import join_on
from quayside.operators.merge import MergeRule, merge
from quayside.plans import load, repair
from quayside.queries import chunks, estimates, landed, marts, uploads
from quayside.reports.uploads import profile_columns
from quayside.scratch import Scratch
from quayside.sources.table import by_day
from tests.builders import NOW, list_data_files, make_raw_trip, upload_lines
from tests.builders import landed as landed_records
from tests.compare import assert_rows_equal

ROWS = 300_000
SMALL_PARTITION_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(plan_of, monkeypatch):
    """Like ``plan_of``, but prepend the plan of every materialized intermediate DataFrame."""
    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch, "keep", lambda scratch, df: df.explain() or original_keep(scratch, df)
    )
    return plan_of


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written as Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    return written_dfs


@pytest.fixture
def lopsided(spark, configure) -> DataFrame:
    """Return a skewed DataFrame with a third of its keys null, and scale partition sizes down to the small input."""
    configure(SMALL_PARTITION_CONFIG)
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id", "md5(string(id)) AS text"
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    all_columns_agg = F.max(xxhash64(*df.columns))
    partitions = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), all_columns_agg)
        .collect()
    )
    return max(partition.size for partition in partitions) / sum(
        partition.size for partition in partitions
    )


def test_chunking_distributes_large_upload_across_tasks(lopsided):
    lines_df = lopsided.selectExpr(
        "string(id < 0) AS upload_id", "id AS line_no", "text AS line_text"
    )
    chunked_df = chunking.chunk_by_rows(lines_df, 100)
    assert get_max_partition_fraction(chunked_df) < 0.15
    assert chunked_df.filter("(chunk_id - 1) * 100 + row_no != line_no").isEmpty()


def test_ranking_distributes_hot_key_across_tasks(lopsided):
    ranked_df = dedup.rank_newest_first(
        lopsided, ["key"], ["id"], [shiftright("id", 13)]
    )
    assert get_max_partition_fraction(ranked_df) < 0.1
    assert (
        ranked_df.filter(
            f"key IS NULL AND row_num = copies - id / 3 AND copies = {ROWS // 3}"
        ).count()
        == ROWS // 3
    )


def test_deduplication_partially_aggregates_hot_key_before_shuffle(lopsided, plan_of):
    plan = plan_of(dedup.latest_per_key(lopsided, ["key"], ["id"]))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max_by"
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: merge(df, df.filter("id < 3"), MergeRule(["key"])),
        lambda df: join_on(df, df.groupBy("key").count(), ["key"]),
    ],
    ids=["upsert", "join to own totals"],
)
def test_joins_split_skewed_partitions(lopsided, plan_of, join):
    joined_df = join(lopsided)
    assert joined_df.toArrow().num_rows == ROWS
    assert "skew=true" in plan_of(joined_df)


def test_writes_split_skewed_partition_and_reads_use_partition_pruning(
    lopsided, warehouse, plan_of
):
    table = warehouse.table("days", by_day("day"))
    table.write_partitions(
        lopsided.withColumn(
            "day", expr("IF(id < 10, DATE '2025-01-01', DATE '2025-01-02')")
        )
    )
    files = list_data_files(table.location)
    assert len(files["day=2025-01-01"]) == 1 < len(files["day=2025-01-02"])
    assert re.search(
        r"PartitionFilters: \[.*isnull\(day", plan_of(table.read([None]), "formatted")
    )


def test_upsert_shuffles_once_and_splits_large_partition(
    lopsided, warehouse, written, plan_of
):
    table = warehouse.table("days", by_day("day"))
    df = lopsided.selectExpr("id", "text", "DATE '2025-01-01' AS day")
    table.write_partitions(df.filter("id >= 5"))
    table.upsert(df.filter("id < 10").withColumn("text", lit("new")), MergeRule(["id"]))
    assert plan_of(written[-1]).count("Exchange") == 1
    assert len(list_data_files(table.location)["day=2025-01-01"]) > 10
    assert_rows_equal(
        table.rows().groupBy(col("text") == "new").count(),
        [(True, 10), (False, ROWS - 10)],
    )


def test_upsert_distributes_hot_target_key_across_tasks(lopsided, warehouse):
    table = warehouse.table("days", by_day("day"))
    df = lopsided.withColumn("day", expr("IF(key < 10, NULL, DATE '2025-01-01')"))
    table.write_partitions(df)
    table.upsert(df.filter("id < 3").withColumn("text", lit("new")), MergeRule(["key"]))
    assert_rows_equal(
        table.rows().groupBy(col("text") == "new").count(),
        [(True, 100_002), (False, ROWS - 100_002)],
    )
    assert (
        table.rows().filter("key IS NULL").select(input_file_name()).distinct().count()
        > 1
    )


def test_load_sorts_unskewed_records_only_after_shuffle(
    spark, warehouse, written, plan_of
):
    raw_df = (
        landed_records(
            spark, [make_raw_trip(), make_raw_trip(extra="2"), make_raw_trip(2)]
        )
        .repartition(2)
        .localCheckpoint()
    )
    load.upsert_trips(raw_df, warehouse.trip_table(), NOW)
    after_shuffle, before_shuffle = plan_of(written[0]).split("Exchange")
    assert "max_by" in after_shuffle and "Sort" not in before_shuffle
    assert_rows_equal(warehouse.trip_table().rows().select("extra"), [(2.0,), (1.0,)])


def test_high_cardinality_deduplication_partially_aggregates_hot_key_before_shuffle(
    lopsided, plan_of
):
    args = lopsided.filter("id < 3000"), ["key"], ["id"], count("*").alias("records")
    latest_df = dedup.latest_per_high_cardinality_key(*args, hot_key_rows=100)
    assert len(re.findall(r"Exchange.*\n.*partial_max_by", plan_of(latest_df))) == 1
    assert_rows_equal(latest_df, dedup.latest_per_key(*args).collect())


def test_upload_rollback_shuffles_only_affected_trips(
    spark, warehouse, written, plan_of
):
    good_upload_df = landed_records(spark, [make_raw_trip(), make_raw_trip(2)], "good")
    raw_df = good_upload_df.union(
        landed_records(
            spark, [make_raw_trip(extra="2"), make_raw_trip(3)], "bad", hour=1
        )
    ).localCheckpoint()
    table = warehouse.trip_table()
    load.upsert_trips(raw_df, table, NOW)
    actions_df = repair.roll_back_upload(
        "bad", raw_df, table.rows().limit(0), table, NOW
    )
    (written_actions_df,) = [df for df in written if "remedy" in df.columns]
    assert (
        "BroadcastHashJoin" in plan_of(written_actions_df).split("partial_max_by")[-1]
    )
    assert_rows_equal(
        actions_df.select("remedy", "upload_id"),
        [("restore_raw", "good"), ("delete", None)],
    )
    assert_rows_equal(table.rows().select("extra"), [(1.0,), (1.0,)])


@pytest.mark.parametrize(
    "query",
    [
        uploads.chunk_by_records,
        uploads.csv_column_profile,
        chunks.chunk_sequence_gaps,
        landed.dedup_trips,
        landed.upload_overlap,
        marts.gold_top_routes,
        estimates.zone_demand_forecast,
    ],
)
def test_plans_avoid_python_udfs_cartesian_products_and_single_partitions(
    spark, snapshot_dir, plans_of, query
):
    plans = plans_of(query(spark, snapshot_dir))
    assert not re.search(
        "EvalPython|MapInArrow|CartesianProduct|NestedLoop|SinglePartition", plans
    )


def test_chunk_fetch_shuffles_filenames_not_contents(
    spark, snapshot_dir, plan_of, configure
):
    configure(SMALL_PARTITION_CONFIG)
    exchanges = re.findall(
        r"\) Exchange\nInput.*",
        plan_of(chunks.chunk_fetch(spark, snapshot_dir), "formatted"),
    )
    assert exchanges and not any("csv_text" in exchange for exchange in exchanges)


def test_multiline_values_are_profiled_line_by_line(spark):
    quoted_lines = ['"a', 'b",c', '"x""', 'y",1', '"x""', 'y","1', '"', '"y', 'x""",1']
    lines_df = upload_lines(
        spark,
        step=1000,
        quoted=quoted_lines,
        unclosed=["a,b", 'x,"', *["é,é"] * 50_000],
    )
    expected = [("quoted", 1, "a\nb", 3, 0, 2, 4), ("quoted", 2, "c", 3, 0, 2, 2)]
    expected += [
        ("unclosed", 1, "a", 1, 0, 1, 1),
        ("unclosed", 2, "b", 1, 0, 1, 200_001),
    ]
    assert_rows_equal(profile_columns(lines_df), expected)


def test_unused_columns_are_pruned_from_scan_and_cleaning(spark, snapshot_dir, plan_of):
    assert "fare_amount" not in plan_of(
        landed.rank_duplicates(spark, snapshot_dir), "formatted"
    )


def test_message_json_is_parsed_once_regardless_of_filters(
    spark, snapshot_dir, plan_of
):
    assert (
        plan_of(chunks.chunk_landing_audit(spark, snapshot_dir)).count("from_json(")
        == 1
    )


def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, snapshot_dir, plan_of, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    plan = plan_of(
        trips.cleaned(spark.read.parquet(f"{snapshot_dir}/raw_trips.parquet")),
        "codegen",
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000
