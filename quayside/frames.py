"""Helpers for building and writing DataFrames."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count to use when input size is a poor estimate of the work, as with a list of files."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return the schema with the columns of a DDL string appended."""
    return StructType(schema.fields + StructType.fromDDL(columns_ddl).fields)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only this DataFrame's rows.

    Appends to the same path share a staging directory, and each commits everything in it, including output from the
    completed tasks of a killed job. A unique attempt ID gives this write its own staging directory.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
