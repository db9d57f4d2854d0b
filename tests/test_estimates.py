"""Tests for sketch error bounds and model accuracy on held-out trips."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from quayside import trips
from quayside.models import anomalies, durations, fares, payments, zones
from quayside.queries import estimates, estimates_sql
from quayside.queries.estimates import TRAINING_END
from tests.builders import NOW, make_df, landed, make_raw_trip
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql

WEEK = timedelta(weeks=1)


@pytest.fixture(params=["sf0.001", "sf0.1"])
def folder(request, data_dir) -> str:
    return str(data_dir / request.param)


def make_stored_trip(minutes: float = 10, hour: int = 0, **overrides: object) -> dict:
    pickup = datetime(2025, 9, 1, hour)
    timestamps = {
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "ingestion_timestamp": NOW,
    }
    return (
        dict.fromkeys(trips.COLUMNS, 1)
        | timestamps
        | {"store_and_fwd_flag": "N"}
        | overrides
    )


@pytest.mark.parametrize(
    ("query", "sql", "exact_columns"),
    [
        (estimates.approx_distinct_trips, estimates_sql.EXACT_DISTINCT_TRIPS, 2),
        (
            estimates.approx_column_cardinality,
            estimates_sql.EXACT_COLUMN_CARDINALITY,
            3,
        ),
    ],
    ids=["trips", "columns"],
)
def test_approx_distinct_counts_are_within_error_bounds(
    spark, data_dir, awkward_dir, query, sql, exact_columns
):
    for snapshot in (str(data_dir / "sf0.1"), awkward_dir):
        for approx_row, exact_row in zip(
            to_sorted_rows(query(spark, snapshot)),
            to_sorted_rows(run_sql(sql, snapshot)),
            strict=True,
        ):
            assert approx_row[:exact_columns] == exact_row[:exact_columns]
            assert approx_row[exact_columns:] == pytest.approx(
                exact_row[exact_columns:], rel=0.04
            )


def test_approx_frequent_values_are_within_error_bounds(spark, folder):
    exact_counts = {
        (name, value): n
        for name, value, n in to_sorted_rows(
            run_sql(estimates_sql.EXACT_VALUE_COUNTS, folder)
        )
    }
    ((row_count,),) = to_sorted_rows(run_sql("SELECT count(*) FROM raw_trips", folder))
    approx_counts = {
        (name, value): n
        for name, value, n in to_sorted_rows(
            estimates.approx_frequent_values(spark, folder)
        )
    }
    assert {
        key for key, n in exact_counts.items() if n >= row_count / 100
    } <= approx_counts.keys()
    assert all(
        exact_counts[key] >= row_count / 200
        and abs(n - exact_counts[key]) <= row_count / 400
        for key, n in approx_counts.items()
    )


def test_approx_amount_quantiles_are_within_rank_error_bounds(spark, folder):
    totals_by_zone = dict(
        to_sorted_rows(run_sql(estimates_sql.SORTED_TOTALS_PER_ZONE, folder))
    )
    for zone, count, *quantiles in to_sorted_rows(
        estimates.approx_amount_quantiles(spark, folder)
    ):
        values = totals_by_zone.pop(zone)
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - probability * count) <= count / 500 + 1
            ]
    assert not totals_by_zone


def test_tariffs_match_least_squares_fit(spark, folder):
    samples = {
        rate_code: sample
        for rate_code, *sample in to_sorted_rows(
            run_sql(estimates_sql.TRIPS_PER_TARIFF, folder)
        )
    }
    for rate_code, count, *coefficients, rmse in to_sorted_rows(
        estimates.fare_model(spark, folder)
    ):
        predictors, actual_fares = map(np.array, samples.pop(rate_code))
        assert count == len(actual_fares) and coefficients == pytest.approx(
            np.linalg.lstsq(predictors, actual_fares)[0], abs=1e-6
        )
        assert rmse == pytest.approx(
            np.sqrt(np.mean((predictors @ coefficients - actual_fares) ** 2)), abs=1e-6
        )
    assert not samples


def test_tariffs_are_finite_when_distance_and_duration_are_collinear(spark):
    collinear_trips = [
        make_stored_trip(3 * n, trip_distance=n, fare_amount=2 + 4 * n)
        for n in range(1, 31)
    ]
    constant_trips = [make_stored_trip(rate_code_id=2, fare_amount=52)] * 30
    tariffs = (
        fares.fit_tariffs(
            make_df(spark, trips.BRONZE_SCHEMA, collinear_trips + constant_trips)
        )
        .orderBy("rate_code_id")
        .collect()
    )
    assert [row[2:] for row in tariffs] == [
        pytest.approx(fit, abs=1e-5) for fit in [(2, 4, 0, 0), (52, 0, 0, 0)]
    ]


def test_flags_fares_with_large_residuals_as_outliers(spark, snapshot_dir):
    tariffs = {
        rate_code: fit
        for rate_code, _, *fit in to_sorted_rows(
            estimates.fare_model(spark, snapshot_dir)
        )
    }
    expected = []
    for *row_key, rate_code, miles, fare, minutes in to_sorted_rows(
        run_sql(estimates_sql.METERED_LANDED_TRIPS, snapshot_dir)
    ):
        if rate_code in tariffs:
            *coefficients, rmse = tariffs[rate_code]
            predicted_fare = float(np.dot(coefficients, [1, miles, minutes]))
            if abs(fare - predicted_fare) > max(6 * rmse, 1):
                expected.append((*row_key, rate_code, miles, fare, predicted_fare))
    assert expected
    assert_rows_equal(estimates.suspect_fares(spark, snapshot_dir), expected)


def test_duration_model_outperforms_median_baseline(spark, folder):
    ((median, target_count),) = to_sorted_rows(
        run_sql(estimates_sql.MEDIAN_DURATION_BASELINE, folder)
    )
    results = [
        row[-2:] for row in to_sorted_rows(estimates.trip_duration_model(spark, folder))
    ]
    assert len(results) == target_count and all(
        0 < predicted < math.inf for _, predicted in results
    )
    actual, predicted = np.array([pair for pair in results if pair[0]]).T
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_payment_type_model_outperforms_majority_class_baseline(spark, folder):
    ((majority_class, known_classes, target_count),) = to_sorted_rows(
        run_sql(estimates_sql.MAJORITY_PAYMENT_BASELINE, folder)
    )
    results = [
        row[-2:]
        for row in to_sorted_rows(estimates.payment_type_imputation(spark, folder))
    ]
    assert len(results) == target_count and {
        predicted for _, predicted in results
    } <= set(known_classes)
    actual, predicted = np.array([pair for pair in results if (pair[0] or 0) > 0]).T
    assert (actual != predicted).sum() <= 0.7 * (actual != majority_class).sum()


def test_models_handle_single_training_row_and_unseen_values(spark):
    train_df = make_df(spark, trips.BRONZE_SCHEMA, [make_stored_trip(payment_type=77)])
    test_df = make_df(
        spark,
        trips.BRONZE_SCHEMA,
        [
            make_stored_trip(
                hour=5, rate_code_id=None, tip_amount=math.nan, extra=math.inf
            )
        ],
    )
    labeled_df = train_df.withColumn("actual_seconds", fares.plausible_seconds())
    assert durations.predict_durations(
        labeled_df, test_df
    ).first().predicted_seconds == pytest.approx(600)
    assert (
        payments.predict_payment_types(train_df, test_df).first().predicted_type == 77
    )


def test_demand_forecast_outperforms_seasonal_naive_baseline(spark, folder):
    pickups = Counter(
        {
            (zone, hour): n
            for zone, hour, n in to_sorted_rows(
                run_sql(estimates_sql.PICKUPS_PER_ZONE_AND_HOUR, folder)
            )
        }
    )
    results = to_sorted_rows(estimates.zone_demand_forecast(spark, folder))
    known_zones = {zone for zone, hour in pickups if hour < TRAINING_END}
    assert sorted(row[:2] for row in results) == [
        (zone, TRAINING_END + timedelta(hours=hour))
        for zone in sorted(known_zones)
        for hour in range(168)
    ]
    assert all(
        actual == pickups[zone, hour] and 0 <= forecast < math.inf
        for zone, hour, actual, forecast in results
    )
    naive_error = sum(
        (actual - pickups[zone, hour - WEEK]) ** 2 for zone, hour, actual, _ in results
    )
    assert (
        sum((actual - forecast) ** 2 for *_, actual, forecast in results)
        <= 0.9 * naive_error
    )
    recent_pickups = sum(
        n
        for (_, hour), n in pickups.items()
        if TRAINING_END - 4 * WEEK <= hour < TRAINING_END
    )
    assert sum(row[-1] for row in results) == pytest.approx(recent_pickups / 4)


def test_each_zone_is_assigned_to_nearest_centroid(spark, folder):
    hourly_pickups = defaultdict(lambda: np.zeros(24))
    for zone, hour, n in to_sorted_rows(
        run_sql(estimates_sql.PICKUPS_PER_ZONE_AND_HOUR, folder)
    ):
        hourly_pickups[zone][hour.hour] += n
    profiles = {
        zone: counts / counts.sum()
        for zone, counts in hourly_pickups.items()
        if counts.sum() >= 10
    }
    results = to_sorted_rows(estimates.zone_profile_clusters(spark, folder))
    zones_by_cluster = defaultdict(list)
    for zone, _, _, cluster, _ in results:
        zones_by_cluster[cluster].append(zone)
    centroids = {
        min(group): np.mean([profiles[zone] for zone in group], axis=0)
        for group in zones_by_cluster.values()
    }
    assert len(centroids) == 4 and len(results) == len(profiles)
    for zone, count, peak_hour, cluster, distance in results:
        assert (count, peak_hour) == (
            hourly_pickups[zone].sum(),
            hourly_pickups[zone].argmax(),
        )
        assert distance == pytest.approx(
            np.linalg.norm(profiles[zone] - centroids[cluster])
        )
        assert (
            distance
            <= min(
                np.linalg.norm(profiles[zone] - centroid)
                for centroid in centroids.values()
            )
            + 1e-9
        )


@pytest.mark.parametrize("rhythms", [1, 3])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, rhythms):
    rows = [
        make_stored_trip(hour=(zone - 1) % rhythms, pu_location_id=zone)
        for zone in range(1, 7)
        for _ in range(9 + zone)
    ]
    result_df = zones.cluster_by_hourly_profile(
        make_df(spark, trips.BRONZE_SCHEMA, rows)
    )
    assert_rows_equal(
        result_df.select("cluster_id", "centre_distance"),
        [(index % rhythms + 1, 0.0) for index in range(6)],
    )


def test_flags_only_anomalous_chunks(spark):
    rng = random.Random(5)

    def make_chunk(
        size: int, fare_multiplier: int = 1, **overrides: str | None
    ) -> list[dict]:
        amounts = (rng.lognormvariate(2.5, 0.6) * fare_multiplier for _ in range(size))
        return [
            make_raw_trip(
                fare_amount=f"{amount:.2f}",
                extra=rng.choice(["1"] * 49 + ["n/a"]),
                **overrides,
            )
            for amount in amounts
        ]

    chunks = [
        make_chunk(80, fare_multiplier=100),
        make_chunk(80, passenger_count=None),
        make_chunk(80, vendorid="?"),
    ]
    chunks += [make_chunk(size) for size in (1, 2, 5, *[80] * 30)]
    raw_df = landed(
        spark,
        [
            record | {"chunk_id": chunk_id}
            for chunk_id, chunk in enumerate(chunks)
            for record in chunk
        ],
    )
    scores_df = anomalies.score_chunks(
        raw_df, trips.cleaned(landed(spark, make_chunk(1000)))
    )
    assert_rows_equal(
        scores_df.filter("is_held").select("chunk_id", "top_signal"),
        [
            (0, "fare_amount magnitude"),
            (1, "passenger_count absent"),
            (2, "vendorid junk"),
        ],
    )


def test_flags_only_chunks_priced_in_cents_in_sample_data(spark, data_dir):
    snapshot = str(data_dir / "sf0.1")
    expected = to_sorted_rows(run_sql(estimates_sql.CHUNKS_PRICED_IN_CENTS, snapshot))
    assert any(in_cents for *_, in_cents in expected)
    assert_rows_equal(
        estimates.chunk_anomaly_scores(spark, snapshot).select(
            "upload_id", "chunk_id", "is_held"
        ),
        expected,
    )
