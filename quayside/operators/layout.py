"""Repartition rows to control the number of output files per table partition."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, pmod

from quayside.frames import create_local_dataframe
from quayside.operators.keys import join_on


def spread_over_files(
    rows: DataFrame, partition: str, file_counts: Mapping[object, int], spread: Column
) -> DataFrame:
    """Repartition to one task per output file. The ``spread`` hash assigns each row to a file in its partition."""
    counts = list(file_counts.values())
    file_plan = create_local_dataframe(
        rows.sparkSession,
        zip(file_counts, counts, accumulate(counts, initial=0)),
        f"{partition} {dict(rows.dtypes)[partition]}, _files int, _first_task int",
    )
    task_id = (col("_first_task") + pmod("_spread", "_files")).cast("int")
    joined = join_on(
        rows.withColumn("_spread", spread), broadcast(file_plan), [partition], "left"
    )
    return joined.repartitionById(max(sum(counts), 1), task_id).select(rows.columns)
