import csv as stdlib_csv
import io
import math
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from quayside.functions import clock, naming, parsing, text
from quayside.operators import cleaning
from quayside.operators.csv_files import explode_fields
from tests.builders import make_df
from tests.compare import assert_rows_equal

VALUE_COLUMN = "value"


def assert_column_results(
    spark, column, cases: dict, input_type: str = "string"
) -> None:
    df = make_df(
        spark, f"{VALUE_COLUMN} {input_type}", [(input_value,) for input_value in cases]
    ).repartition(2)
    assert_rows_equal(df.select(VALUE_COLUMN, column), list(cases.items()))


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_to_int_truncates_decimals_and_returns_null_for_invalid_input(
    spark, either_ansi_mode
):
    valid_cases = {
        "1": 1,
        "1.0": 1,
        "1.9": 1,
        " 2 ": 2,
        "-1.9": -1,
        "+01.": 1,
        "\t7\r\n": 7,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        None,
        "",
        "x",
        "1e2",
        "1.0e2",
        "3000000000",
        "２",
        "1 .0",
        "1.0.0",
        "1.x",
        "1x",
        "1 1",
        "-",
        "1L",
    ]
    assert_column_results(
        spark, parsing.to_int(VALUE_COLUMN), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_floating_point_parses_numbers_and_rejects_java_literals(
    spark, either_ansi_mode
):
    valid_cases = {
        "12.50": 12.5,
        ".5": 0.5,
        "5.": 5.0,
        " -1.25E1 ": -12.5,
        "nAn": math.nan,
        "-INF": -math.inf,
    }
    invalid_inputs = [
        None,
        "",
        "$9.5",
        "12,50",
        "1f",
        "1.0D ",
        "0x1p3",
        "1e",
        "1.2.3",
        "10 mi",
        "1_000",
        "infinite",
    ]
    assert_column_results(
        spark,
        parsing.to_floating_point(VALUE_COLUMN),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_to_timestamp_ntz_requires_valid_datetime_and_exact_format(
    spark, either_ansi_mode
):
    valid_cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid_inputs = [
        "2025-02-29 00:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.5",
        "2025-1-1 00:00:00",
    ]
    assert_column_results(
        spark,
        parsing.to_timestamp_ntz(VALUE_COLUMN),
        valid_cases
        | dict.fromkeys(
            [*invalid_inputs, "2025-01-01 00:00:60", " 2025-01-01 00:00:00"]
        ),
    )
    assert_column_results(
        spark,
        parsing.to_timestamp_ntz(VALUE_COLUMN, "MM/dd/yyyy HH:mm"),
        {"09/04/2025 08:50": datetime(2025, 9, 4, 8, 50), "x": None},
    )


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (cleaning.code_rule(VALUE_COLUMN, "out"), {None: -1, "x": None, "-3": -3}),
        (
            cleaning.quantity_rule(VALUE_COLUMN, "int"),
            {None: 0, "x": 0, "-3": 0, "2.0": 2},
        ),
        (
            cleaning.quantity_rule(VALUE_COLUMN, "float"),
            {"-0.5": 0.0, "NaN": math.nan, "-inf": 0.0},
        ),
        (cleaning.amount_rule(VALUE_COLUMN), {None: 0.0, "": 0.0, "-2.5": -2.5}),
        (cleaning.amount_rule(VALUE_COLUMN, "double"), {"0.1": 0.1}),
        (
            cleaning.flag_rule(VALUE_COLUMN),
            {None: "N", " y ": "Y", "": "", "ñ\t": "Ñ\t"},
        ),
    ],
)
def test_cleaning_rules(spark, either_ansi_mode, rule, cases):
    assert_column_results(spark, rule.cleaned(), cases)


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 7)
    expected_micros = {
        dst_gap_time: 1741487400000007,
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
    }
    assert_column_results(
        spark, clock.epoch_micros(col(VALUE_COLUMN)), expected_micros, "timestamp_ntz"
    )
    assert_column_results(
        spark,
        clock.hour_start(col(VALUE_COLUMN)),
        {dst_gap_time: datetime(2025, 3, 9, 2)},
        "timestamp_ntz",
    )
    tz_aware_time = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert_rows_equal(
        spark.range(1).select(clock.timestamp_literal(tz_aware_time)),
        [(datetime(2025, 1, 1, 10),)],
    )


def test_counts_data_rows_and_parses_header_names(spark):
    assert_column_results(
        spark,
        text.count_data_rows(col(VALUE_COLUMN)),
        {"": 0, "h": 0, "h\n": 0, "\n": 0, "h\n\n": 1, "h\na\nb": 2},
    )
    assert_column_results(
        spark,
        text.parse_header_names(col(VALUE_COLUMN)),
        {" a, b,\r\nc": ["a", " b", ""], "": [""]},
    )


def test_path_segment_encoding_round_trips_and_prevents_traversal(spark):
    cases = {
        "meter checks": "meter checks",
        "..": "%2E%2E",
        "../a": "..%2Fa",
        "%2F": "%252F",
        "": "%",
        "a\0": "a%00",
    }
    cases |= {"100% sure": "100% sure", "%": "%25", "%/": "%%2F"}
    assert_column_results(spark, naming.encode_path_segment(col(VALUE_COLUMN)), cases)
    assert_column_results(
        spark,
        naming.decode_path_segment(col(VALUE_COLUMN)),
        {segment: name for name, segment in cases.items()},
    )


def test_parses_chunk_filenames_from_the_right(spark):
    dataset_name, chunk_id = naming.parse_chunk_filename(col(VALUE_COLUMN))
    assert_column_results(
        spark,
        dataset_name,
        {"taxi_v2_3_17.csv": "taxi_v2", "_3_17.csv": None, "a_3_17.csv\n": None},
    )
    assert_column_results(
        spark, chunk_id, {"a_007_1.csv": 7, f"a_{'9' * 19}_1.csv": None}
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='ab,"\n\r é', max_size=6), min_size=3, max_size=3),
        min_size=20,
        max_size=40,
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    stdlib_csv.writer(buffer).writerows(records)
    files_df = make_df(
        spark,
        "upload_id string, filename string, csv_text string",
        [("u", "f", buffer.getvalue())],
    )
    assert_rows_equal(
        explode_fields(files_df).select(
            "record_no", "column_no", "column_name", "field_text"
        ),
        [
            (
                record_no,
                column_index + 1,
                records[0][column_index] or None,
                field or None,
            )
            for record_no, record in enumerate(records)
            for column_index, field in enumerate(record)
        ],
    )


def test_parses_large_quoted_field_without_truncation(spark):
    content = 'h,i\n"' + 'x""\n,' * 400_000 + '",y'
    files_df = make_df(
        spark,
        "upload_id string, filename string, csv_text string",
        [("u", "f", content)],
    )
    assert_rows_equal(
        explode_fields(files_df).filter("record_no = 1").select(length("field_text")),
        [(1_600_000,), (1,)],
    )


def test_numbers_with_trailing_control_characters_parse_to_null(spark):
    assert_column_results(
        spark,
        parsing.to_int(VALUE_COLUMN),
        {"1\x00": None, "1\x1a": None, "1\t": 1, "1.0": 1},
    )
    assert_column_results(
        spark,
        parsing.to_floating_point(VALUE_COLUMN),
        {"12.5\x00": None, "12.5\x01 ": None, "12.5 ": 12.5, "12.": 12.0},
    )
