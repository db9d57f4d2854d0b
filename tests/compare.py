"""Compare Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.sources.snapshot import EXPORTS


def run_sql(sql: str, snapshot_dir: str | None, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against an optional snapshot and any additional tables."""
    with duckdb.connect() as connection:
        for name in EXPORTS if snapshot_dir else ():
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows into a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match, including duplicates. NaN equals NaN, and floats allow for rounding error in sums."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_rows_equal(actual_table, to_sorted_rows(expected_table))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
