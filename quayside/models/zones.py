"""Rank zones with PageRank and cluster them by hourly pickup profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from quayside import trips
from quayside.errors import QuaysideError
from quayside.operators.pagerank import pagerank
from quayside.scratch import keep

_HOURS = range(24)
_SEEDS = range(20)


def compute_zone_pagerank(trips_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank on the route graph, with edges weighted by trip count.

    The trips are scanned once and aggregated by route. All later steps use the route counts.
    """
    routes = keep(
        trips.filter_known_routes(trips_df)
        .groupBy(*trips.ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    endpoints = routes.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (location_id, leaving, arriving)"
    )
    volumes = endpoints.groupBy("location_id").agg(
        F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in")
    )
    return (
        pagerank(routes, damping)
        .toDF("location_id", "score")
        .join(volumes, "location_id")
    )


def cluster_by_hourly_profile(
    trips_df: DataFrame, num_clusters: int = 4, min_trips: int = 10
) -> DataFrame:
    """Cluster zones by hourly pickup distribution using k-means. Each cluster's ID is its smallest zone ID."""
    hourly_counts = array(*[count_if(col("hour") == hour) for hour in _HOURS])
    profiles = keep(
        trips.filter_known_pickups(trips_df)
        .withColumn("hour", F.hour("pickup_datetime"))
        .groupBy("pu_location_id")
        .agg(count("*").alias("trip_count"), hourly_counts.alias("hourly"))
        .filter(col("trip_count") >= min_trips)
        .withColumn(
            "profile", transform("hourly", lambda pickups: pickups / col("trip_count"))
        )
    )
    assignments = _assign_clusters(
        profiles, min(num_clusters, profiles.select("profile").distinct().count())
    )
    centroids = assignments.groupBy("cluster").agg(
        F.min("pu_location_id").alias("cluster_id"),
        array(*[avg(col("profile")[hour]) for hour in _HOURS]).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return assignments.join(broadcast(centroids), "cluster").select(
        "pu_location_id",
        "trip_count",
        (array_position("hourly", array_max("hourly")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence, retrying with the next seed if any cluster is empty."""
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, maxIter=1000, tol=1e-12, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df)
    raise QuaysideError(f"k-means found no {k} non-empty clusters")
