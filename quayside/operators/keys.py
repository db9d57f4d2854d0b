"""Helpers for joining on nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Join on shared key columns, using null-safe equality unless ``null_safe`` is False. The left keys are kept.

    Also use this join when the left side may have a hot key. AQE only splits a skewed join when both sides come
    directly from a shuffle. A regular join to an aggregate reuses the aggregate's partitioning and so cannot be
    split; the null-safe form always shuffles both sides.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {operator} `{alias}`" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
