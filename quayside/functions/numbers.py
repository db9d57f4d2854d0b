"""Numeric helpers for columns that may contain NaN or infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, pmod, when


def is_finite(*columns: str) -> Column:
    """Return whether every column is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return expr(" AND ".join(map(is_finite_sql, columns)))


def is_finite_sql(column: str) -> str:
    """Return the SQL predicate for :func:`is_finite` on a single column."""
    return f"abs(double({column})) < double('inf')"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def sum_or_zero(value: Column) -> Column:
    """Aggregate: sum in double precision, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value.cast("double")), lit(0.0))


def finite_sum(column: str) -> Column:
    """Aggregate: sum a column's finite values."""
    return sum_or_zero(finite_or_null(column))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor using exact integer arithmetic, rounding towards negative infinity."""
    divisor = lit(divisor).cast("bigint")
    return call_function("div", dividend - pmod(dividend, divisor), divisor)
