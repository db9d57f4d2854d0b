"""Reports on duplicate trips: conflicting records, overlapping uploads and near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    least,
    max_by,
    struct,
    when,
)

from quayside import trips
from quayside.functions.clock import MICROS_PER_SECOND, epoch_micros
from quayside.functions.numbers import finite_or_null
from quayside.operators.keys import has_null, join_on
from quayside.operators.overlap import find_owner_components, count_shared_items
from quayside.operators.proximity import cluster_points
from quayside.scratch import keep


def find_conflicts(raw_trips: DataFrame) -> DataFrame:
    """Count the uploads and distinct versions of each duplicated trip, and flag charge reversals.

    The expensive distinct counts run only on duplicated trips, and no trip's records are collected into a single task.
    """
    cleaned_trips = trips.cleaned(raw_trips)
    total = finite_or_null("total_amount")
    duplicates = keep(
        cleaned_trips.groupBy(*trips.KEY_COLUMNS)
        .agg(
            count("*").alias("copies"),
            max_by("total_amount", struct(*trips.ARRIVAL_ORDER)).alias("kept_total"),
            F.min(total).alias("min_total"),
            F.max(total).alias("max_total"),
        )
        .filter("copies > 1")
    )
    # A reversal appears as two distinct totals with the same absolute value.
    nonzero_total = when(total != 0, total)
    conflict_stats = (
        join_on(cleaned_trips, duplicates.select(*trips.KEY_COLUMNS), trips.KEY_COLUMNS)
        .groupBy(*trips.KEY_COLUMNS)
        .agg(
            count_distinct("upload_id").alias("uploads"),
            count_distinct(struct(*trips.VALUE_COLUMNS)).alias("versions"),
            (
                count_distinct(nonzero_total) > count_distinct(F.abs(nonzero_total))
            ).alias("has_reversal"),
        )
    )
    return join_on(duplicates, conflict_stats, trips.KEY_COLUMNS).select(
        *trips.KEY_COLUMNS,
        "copies",
        "uploads",
        "versions",
        "has_reversal",
        "kept_total",
        "min_total",
        "max_total",
    )


def compute_upload_overlap(raw_trips: DataFrame) -> DataFrame:
    """Return pairs of uploads that share trips, with the overlap as a fraction of the smaller upload."""
    upload_trip_keys = _get_upload_trip_keys(raw_trips)
    trip_counts = upload_trip_keys.groupBy("owner").count()
    pairs = count_shared_items(upload_trip_keys).toDF(
        "upload_a", "upload_b", "shared_trips"
    )
    for side in "ab":
        pairs = join_on(
            pairs,
            trip_counts.toDF(f"upload_{side}", f"trips_{side}"),
            [f"upload_{side}"],
        )
    return pairs.withColumn(
        "containment", col("shared_trips") / least("trips_a", "trips_b")
    )


def find_overlap_groups(raw_trips: DataFrame) -> DataFrame:
    """Group uploads into connected components by shared trips, using the minimum upload ID as the group ID."""
    components = find_owner_components(_get_upload_trip_keys(raw_trips)).toDF(
        "upload_id", "group_id"
    )
    uploads = (
        raw_trips.groupBy("upload_id").count().join(components, "upload_id", "left")
    )
    members = uploads.withColumn("group_id", coalesce("group_id", "upload_id"))
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_uploads"), F.sum("count").alias("group_rows")
    )
    return join_on(members.drop("count"), group_totals, ["group_id"])


def find_near_duplicates(
    bronze_trips: DataFrame, tolerance_seconds: float = 5
) -> DataFrame:
    """Cluster trips with the same vendor and route whose pickup and drop-off times are both within the tolerance."""
    points = (
        bronze_trips.filter(~has_null(trips.KEY_COLUMNS))
        .select(*trips.KEY_COLUMNS)
        .distinct()
        .select(
            "pickup_datetime",
            "dropoff_datetime",
            struct("pu_location_id", "do_location_id", "vendor_id").alias("plane"),
            epoch_micros(col("pickup_datetime")).alias("x"),
            epoch_micros(col("dropoff_datetime")).alias("y"),
        )
    )
    members = cluster_points(points, int(tolerance_seconds * MICROS_PER_SECOND))
    trip_times = struct(
        col("pickup_datetime").alias("first_pickup"),
        col("dropoff_datetime").alias("first_dropoff"),
    )
    clusters = members.groupBy("cluster").agg(
        F.min(trip_times).alias("first"), count("*").alias("cluster_size")
    )
    return join_on(members, clusters.filter("cluster_size > 1"), ["cluster"]).select(
        "pickup_datetime", "dropoff_datetime", "plane.*", "first.*", "cluster_size"
    )


def _get_upload_trip_keys(raw_trips: DataFrame) -> DataFrame:
    """Return distinct trip keys without nulls (``item``) per upload (``owner``), materialized to avoid reparsing."""
    keys = keep(
        trips.cleaned(raw_trips, ["upload_id"], trips.KEY_COLUMNS).distinct()
    ).filter(~has_null(trips.KEY_COLUMNS))
    return keys.select(
        struct(*trips.KEY_COLUMNS).alias("item"), col("upload_id").alias("owner")
    )
