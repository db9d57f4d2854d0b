"""Raw zone reports built from file listings and Parquet footers only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    row_number,
    struct,
    transform,
    when,
)

from quayside.functions.naming import extract_dataset_name
from quayside.scratch import keep
from quayside.sources.listing import Glob
from quayside.sources.raw_zone import RawZone, is_discovered, is_readable


def file_audit(zone: RawZone, glob: Glob) -> DataFrame:
    """Classify each object as ``readable``, ``unreadable`` or ``ignored`` for a load using the given glob."""
    objects = keep(zone.objects())
    discovered = zone.inspect(objects.filter(is_discovered(glob))).select(
        "object_key",
        when(is_readable(), "readable").otherwise("unreadable").alias("outcome"),
        "size_bytes",
        "row_count",
        array_size("fields").alias("column_count"),
        "error_text",
    )
    ignored = objects.filter(~is_discovered(glob)).select(
        "object_key", lit("ignored").alias("outcome"), "size_bytes"
    )
    return discovered.unionByName(ignored, allowMissingColumns=True)


def detect_schema_drift(zone: RawZone, glob: Glob) -> DataFrame:
    """Report each dataset column's types across files, with counts, first and last seen times, and the most common."""
    readable = zone.inspect(zone.discover(glob)).filter(is_readable())
    normalized_fields = transform(
        "fields",
        lambda f: struct(lower(f["name"]).alias("name"), f["type"].alias("type")),
    )
    # Aggregate by schema first, so columns are exploded once per distinct schema rather than once per file.
    schemas = keep(
        readable.groupBy(
            extract_dataset_name(col("object_key")).alias("dataset_name"),
            array_distinct(normalized_fields).alias("fields"),
        ).agg(
            count("*").alias("files"),
            F.sum("row_count").alias("rows"),
            F.min("modified_at").alias("first_seen_at"),
            F.max("modified_at").alias("last_seen_at"),
        )
    )
    column_key = ["dataset_name", "column_name"]
    type_stats = (
        schemas.select("*", inline("fields").alias("column_name", "column_type"))
        .groupBy(*column_key, "column_type")
        .agg(
            F.sum("files").alias("file_count"),
            F.sum("rows").alias("row_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    column_file_counts = (
        schemas.withColumn("column_name", explode(array_distinct("fields.name")))
        .groupBy(column_key)
        .agg(F.sum("files").alias("files_with"))
    )
    dataset_file_counts = schemas.groupBy("dataset_name").agg(
        F.sum("files").alias("all_files")
    )
    rank = row_number().over(
        Window.partitionBy(column_key).orderBy(desc("file_count"), "column_type")
    )
    return (
        type_stats.join(column_file_counts, column_key)
        .join(dataset_file_counts, "dataset_name")
        .select(
            *type_stats.columns,
            (rank == 1).alias("is_prevailing"),
            (col("all_files") - col("files_with")).alias("files_without"),
        )
    )
