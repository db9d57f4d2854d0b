"""Recover readable data from corrupt raw files and report the data loss."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    lit,
    lower,
    size,
    transform,
    when,
)

from quayside import trips
from quayside.plans.load import FULL, LoadReport, add_file_lineage, load_trips
from quayside.scratch import keep
from quayside.sources.damaged_files import read_recoverable_rows
from quayside.sources.raw_zone import RawFiles, RawZone, is_readable
from quayside.sources.table import Table, by_day
from quayside.sources.warehouse import Warehouse

SALVAGED_ROWS_TABLE = "salvaged_rows"


@dataclass(frozen=True)
class SalvageResult:
    """Recovered rows and data loss summary from a salvage run.

    rows: the recovered rows, each with its source file, position, ``column_names``, ``texts`` and ``lost_columns``.
    losses: one row per file, with its ``outcome`` and counts of recovered and lost rows and values.
    """

    rows: DataFrame
    losses: DataFrame

    def load(self, table: Table, loaded_at: datetime) -> LoadReport:
        """Upsert only complete rows into a bronze table, since cleaning would replace lost values with defaults."""
        complete_df = self.rows.filter(size("lost_columns") == 0).withColumn(
            "names", transform("column_names", lower)
        )
        raw_columns = {
            name: get("texts", array_position("names", name) - 1)
            for name in trips.RAW_COLUMNS
        }
        raw_df = complete_df.withColumns(raw_columns)
        return load_trips(add_file_lineage(raw_df), table, loaded_at, FULL)


def salvage_files(
    zone: RawZone, files_df: DataFrame, warehouse: Warehouse
) -> SalvageResult:
    """Recover the listed files into ``SALVAGED_ROWS_TABLE``, reading each column of each row group as far as possible.

    The table is overwritten with the rows that have at least one recovered value, so reruns add no duplicates. A
    truncated file has lost its Parquet footer, which holds the only copy of its schema. It is reported as
    ``unreadable``, with no attempt to infer the schema. Source files are not modified.
    """
    inspected_df = keep(zone.inspect(files_df))
    salvage_table = warehouse.table(
        SALVAGED_ROWS_TABLE, by_day("landing_day", "modified_at")
    )
    recovered_df = read_recoverable_rows(
        zone, RawFiles.of(inspected_df), ["modified_at"]
    )
    salvage_table.replace_all(
        recovered_df.filter(
            size("lost_columns") < greatest(size("column_names"), lit(1))
        )
    )
    return SalvageResult(
        salvage_table.rows(), _summarize_losses(inspected_df, salvage_table.rows())
    )


def _summarize_losses(files_df: DataFrame, recovered_df: DataFrame) -> DataFrame:
    loss_patterns_df = recovered_df.groupBy(
        col("data_source").alias("object_key"), "lost_columns"
    ).agg(count("*").alias("rows"), F.sum(size(array_compact("texts"))).alias("values"))
    count_exprs = {
        "whole_rows": "sum(IF(size(lost_columns) = 0, rows, 0))",
        "partial_rows": "sum(IF(size(lost_columns) > 0, rows, 0))",
        "gaps": "sum(size(lost_columns) * rows)",
        "kept_values": "sum(values)",
    }
    totals_df = loss_patterns_df.groupBy("object_key").agg(
        *[F.expr(expr).alias(name) for name, expr in count_exprs.items()],
        flatten(collect_set("lost_columns")).alias("hit"),
    )
    file_stats_df = files_df.join(totals_df, "object_key", "left")
    file_stats_df = file_stats_df.withColumns(
        {name: when(is_readable(), coalesce(name, lit(0))) for name in count_exprs}
    )
    lost_rows = F.expr("row_count - whole_rows - partial_rows")
    lost_values = col("gaps") + lost_rows * size("fields")
    affected_columns = F.filter(
        "fields.name", lambda name: (lost_rows > 0) | array_contains("hit", name)
    )
    lost_columns = array_join(affected_columns, ",")
    decode_error = when(
        lost_values > 0, concat(lit("pages cannot be decoded in "), lost_columns)
    )
    return file_stats_df.select(
        "object_key",
        when(~is_readable(), "unreadable")
        .when(lost_values > 0, "damaged")
        .otherwise("intact")
        .alias("outcome"),
        "row_count",
        "whole_rows",
        "partial_rows",
        lost_rows.alias("lost_rows"),
        lost_values.alias("lost_values"),
        "kept_values",
        lost_columns.alias("lost_columns"),
        coalesce("error_text", decode_error).alias("error_text"),
    )
