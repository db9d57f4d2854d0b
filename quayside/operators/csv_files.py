"""Parse chunk files from rows that hold a whole file in ``csv_text``. File contents are never shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnotnull, posexplode_outer, when

from quayside.functions import csv

FILE_KEY = ("upload_id", "filename")


def explode_fields(files: DataFrame) -> DataFrame:
    """Explode files into one row per record and header column, with ``field_text``. The header is record 0."""
    records = files.select(
        *FILE_KEY, csv.split_records(col("csv_text")).alias("records")
    )
    header = csv.parse_record(get("records", 0))
    return (
        records.select(*FILE_KEY, header.alias("header"), "records")
        .select(
            *FILE_KEY,
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .select(
            *FILE_KEY,
            "header",
            "record_no",
            csv.split_fields(col("record")).alias("fields"),
        )
        .select(
            *FILE_KEY,
            "record_no",
            "fields",
            posexplode_outer("header").alias("position", "column_name"),
        )
        .filter(isnotnull("position"))
        .select(
            *FILE_KEY,
            col("record_no").cast("bigint"),
            (col("position") + 1).alias("column_no"),
            "column_name",
            csv.field_value(get("fields", "position")).alias("field_text"),
        )
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Return ``inferred_type`` for each column of each file: the narrowest type that fits all of its values."""
    values = explode_fields(files).withColumn(
        "value", when(col("record_no") > 0, col("field_text"))
    )
    grouped = values.groupBy(*FILE_KEY, "column_no", "column_name")
    return grouped.agg(csv.inferred_type(col("value")).alias("inferred_type"))
