"""Approximate aggregation and machine learning queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from quayside import trips
from quayside.functions.clock import timestamp_literal
from quayside.models import anomalies, demand, durations, fares, payments, zones
from quayside.reports import sketches
from quayside.sources.snapshot import Snapshot, WorkingCopy
from quayside.sources.table import by_day

# Models train on pickups before this cutoff, so that later ones are held out for evaluation.
TRAINING_END = datetime(2025, 9, 29)


def approx_distinct_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write a trip sketch per landing day and use the sketches to estimate daily and cumulative distinct trips."""
    working_copy = WorkingCopy(spark, snapshot_dir)
    table = working_copy.warehouse.table("daily_trip_sketches", by_day("landing_day"))
    table.write_partitions(
        sketches.build_daily_trip_sketches(working_copy.read("raw_trips"))
    )
    return sketches.estimate_distinct_trips(table.rows())


def approx_column_cardinality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column per landing day."""
    return sketches.estimate_column_cardinality(
        Snapshot(spark, snapshot_dir).read("raw_trips")
    )


def approx_frequent_values(
    spark: SparkSession, snapshot_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the frequent values in each raw column, using ``min_share`` as the frequency threshold."""
    return sketches.find_frequent_values(
        Snapshot(spark, snapshot_dir).read("raw_trips"), min_share
    )


def approx_amount_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate quantiles of the total amount for each pickup zone."""
    return sketches.estimate_amount_quantiles(_stored(spark, snapshot_dir))


def fare_model(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Fit a fare model for each tariff and return its coefficients."""
    return fares.fit_tariffs(_stored(spark, snapshot_dir))


def suspect_fares(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find fare outliers in the raw trips before loading, using tariffs fitted on the bronze table."""
    snapshot = Snapshot(spark, snapshot_dir)
    fare_columns = ["rate_code_id", "trip_distance", "fare_amount"]
    latest_df = trips.get_latest_trips(
        snapshot.read("raw_trips"), [*trips.KEY_COLUMNS, *fare_columns]
    )
    outliers_df = fares.find_fare_outliers(
        latest_df, fares.fit_tariffs(snapshot.read("bronze_trips"))
    )
    return outliers_df.select(*trips.POSITION_COLUMNS, *fare_columns, "expected_fare")


def trip_duration_model(
    spark: SparkSession, snapshot_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict durations for trips that lack a plausible one and for all trips after the training period."""
    candidates_df = _stored(spark, snapshot_dir).filter(
        isnotnull("pickup_datetime") & fares.is_plausible_distance()
    )
    with_duration_df = candidates_df.withColumn(
        "actual_seconds", fares.plausible_seconds()
    )
    predictions_df = durations.predict_durations(
        *_split_train_predict(
            with_duration_df, isnotnull("actual_seconds"), training_end
        )
    )
    return predictions_df.select(
        *trips.KEY_COLUMNS, "trip_distance", "actual_seconds", "predicted_seconds"
    )


def payment_type_imputation(
    spark: SparkSession, snapshot_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict payment types for trips that lack one and for all trips after the training period."""
    train_df, inference_df = _split_train_predict(
        _stored(spark, snapshot_dir), col("payment_type") > 0, training_end
    )
    return payments.predict_payment_types(train_df, inference_df).select(
        *trips.KEY_COLUMNS, "payment_type", "predicted_type"
    )


def zone_demand_forecast(
    spark: SparkSession, snapshot_dir: str, week_start: datetime = TRAINING_END
) -> DataFrame:
    """Return forecast and actual pickups per zone and hour for one week."""
    return demand.forecast_week(_stored(spark, snapshot_dir), week_start)


def zone_profile_clusters(
    spark: SparkSession, snapshot_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by their hourly demand profile."""
    return zones.cluster_by_hourly_profile(_stored(spark, snapshot_dir), clusters)


def zone_flow_rank(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each zone's PageRank over the graph of trips between zones."""
    return zones.compute_zone_pagerank(_stored(spark, snapshot_dir))


def chunk_anomaly_scores(
    spark: SparkSession,
    snapshot_dir: str,
    hold_score: float = anomalies.QUARANTINE_THRESHOLD,
) -> DataFrame:
    """Return each landed chunk's anomaly score, the reason for it, and whether the chunk should be quarantined."""
    snapshot = Snapshot(spark, snapshot_dir)
    return anomalies.score_chunks(
        snapshot.read("raw_trips"), snapshot.read("bronze_trips"), hold_score
    )


def _stored(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return Snapshot(spark, snapshot_dir).read("bronze_trips")


def _split_train_predict(
    rows: DataFrame, is_labelled: Column, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set (labelled, picked up before ``training_end``) and an inference set (the rest)."""
    is_training = (
        is_labelled & (col("pickup_datetime") < timestamp_literal(training_end))
    ).eqNullSafe(True)
    return rows.filter(is_training), rows.filter(~is_training)
