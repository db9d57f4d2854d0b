"""Test that operators that split ordered groups into segments match a sequential scan of the sorted rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayside import trips
from quayside.operators import chunking, dedup, ordered, quantiles
from quayside.queries import landed_sql
from quayside.sources.snapshot import Snapshot
from tests.builders import make_df, upload_lines
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql


@pytest.mark.parametrize("descending", [False, True])
def test_ordered_aggregates_accumulate_across_segments_and_ranges(spark, descending):
    rng = random.Random(1)
    positions = {
        rng.randrange(-scale, scale)
        for scale in (10, 30_000, 2**33, 2**63)
        for _ in range(40)
    }
    rows = [
        (rng.choice("ab"), position, rng.randrange(-9, 9)) for position in positions
    ] + [("alone", 0, 5)]
    value_col = col("value")
    actual_df = ordered.add_ordered_aggregates(
        ordered.add_integer_segments(
            make_df(spark, "key string, position bigint, value int", rows), "position"
        ),
        ["key"],
        ordered.integer_order_columns("position"),
        before={
            agg_fn.__name__: agg_fn(value_col)
            for agg_fn in (ordered.total, ordered.greatest, ordered.first, ordered.last)
        },
        overall={"size": ordered.count(), "final": ordered.last(value_col)},
        descending=descending,
    )
    expected = []
    for key in ("a", "b", "alone"):
        group = sorted((row for row in rows if row[0] == key), reverse=descending)
        for index, row in enumerate(group):
            preceding = [value for _, _, value in group[:index]]
            first_and_last = (
                (preceding[0], preceding[-1]) if preceding else (None, None)
            )
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    *first_and_last,
                    len(group),
                    group[-1][2],
                )
            )
    assert_rows_equal(
        actual_df.select(
            "key",
            "position",
            "value",
            "total",
            "greatest",
            "first",
            "last",
            "size",
            "final",
        ),
        expected,
    )


def test_hot_key_ranking_and_scd2_history_match_sql(spark, awkward_dir):
    cleaned_df = trips.cleaned(Snapshot(spark, awkward_dir).read("raw_trips"))
    common_args = (
        cleaned_df,
        trips.KEY_COLUMNS,
        trips.ARRIVAL_ORDER,
        trips.arrival_bucket_columns(),
    )
    for actual_df, sql in [
        (
            dedup.rank_newest_first(*common_args, ["upload_id"], hot_key_rows=2),
            landed_sql.RANK_DUPLICATES,
        ),
        (
            dedup.build_scd2_history(*common_args, trips.VALUE_COLUMNS, hot_key_rows=2),
            landed_sql.TRIP_VERSION_HISTORY,
        ),
    ]:
        expected = run_sql(sql, awkward_dir)
        assert_tables_equal(actual_df.select(expected.column_names), expected)


def test_scd2_creates_new_version_when_values_revert(spark):
    df = make_df(
        spark,
        "key int, at int, value float",
        [(None, index, value) for index, value in enumerate([0.0, -0.0, None, 0.0])],
    )
    history_df = dedup.build_scd2_history(df, ["key"], ["at"], [], ["value"])
    assert_rows_equal(
        history_df.select("version_no", "valid_from", "valid_to"),
        [(1, 0, 2), (2, 2, 3), (3, 3, None)],
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key int, at int, a int, b int",
        [(None, 1, 1, 1), (None, 2, None, 2), (-1, 0, 3, 3)],
    )
    assert_rows_equal(
        dedup.latest_per_key(df, ["key"], ["at"]), [(None, 2, None, 2), (-1, 0, 3, 3)]
    )


def test_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([0.0, 1.0, rng.uniform(-1e6, 1e6)]) for _ in range(size)]
        for size in (1, 2, 20, 101)
    }
    df = make_df(
        spark,
        "size int, x double",
        [(size, x) for size, values in groups.items() for x in [*values, None]],
    )
    grouped_cdf = quantiles.cumulative_distribution(df, ["size"], col("x")).groupBy(
        "size"
    )
    assert_rows_equal(
        grouped_cdf.agg(quantiles.median(), quantiles.percentile(95)),
        [
            (size, statistics.median(values), sorted(values)[-(-95 * size // 100) - 1])
            for size, values in groups.items()
        ],
    )


def test_chunk_by_rows_fills_all_but_last_chunk(spark):
    lines_df = upload_lines(
        spark,
        step=100,
        ragged=["h", *["r"] * 250],
        even=["h", *[""] * 200],
        header_only=["h"],
    )
    assert_rows_equal(
        chunking.chunk_by_rows(lines_df, 100)
        .groupBy("upload_id", "chunk_id")
        .agg(count("*"), F.max("row_no")),
        [
            ("ragged", 1, 100, 100),
            ("ragged", 2, 100, 100),
            ("ragged", 3, 50, 50),
            ("even", 1, 100, 100),
            ("even", 2, 100, 100),
        ],
    )


def test_chunk_by_size_does_not_split_rows(spark):
    lines_df = upload_lines(
        spark, even=["header", *["x" * 9] * 5], long=["header", "é", "x" * 200, "y"]
    )
    assert_rows_equal(
        chunking.chunk_by_size(lines_df, 25).select(
            "upload_id", "chunk_id", "row_count", "row_bytes"
        ),
        [
            ("even", 1, 2, 20),
            ("even", 2, 3, 30),
            ("long", 1, 1, 3),
            ("long", 2, 2, 203),
        ],
    )
