"""Anomaly detection for landed chunks, based on their deviation from a typical delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    percentile_approx,
    sqrt,
    struct,
)

from quayside import trips
from quayside.functions.numbers import is_finite_sql
from quayside.operators.cleaning import with_parsed_values
from quayside.operators.events import CHUNK_KEY
from quayside.scratch import keep

QUARANTINE_THRESHOLD = 6.0
_MEASURE_RULES = [
    rule for rule in trips.COLUMN_RULES if rule.is_numeric and rule.if_absent == 0
]
# Converts an interquartile range to a standard deviation, assuming a normal distribution.
_IQR_TO_SIGMA = 1 / 1.349


def score_chunks(
    raw_trips: DataFrame,
    stored_trips: DataFrame,
    threshold: float = QUARANTINE_THRESHOLD,
) -> DataFrame:
    """Return each chunk's ``anomaly_score``, its top signal with observed and expected values, and ``is_held``.

    The signals are each column's rates of null and invalid values, and the mean log magnitude of each quantity and
    amount. Baseline magnitudes come from the stored trips, and baseline rates from the median across chunks. The score
    is the largest absolute deviation of any signal, divided by the expected standard deviation for that chunk size.
    """
    signals = [
        *(
            _rate_signal_sql(
                f"{rule.source} absent", f"count(*) - count({rule.source})"
            )
            for rule in trips.COLUMN_RULES
        ),
        *(
            _rate_signal_sql(
                f"{rule.source} junk", f"count({rule.source}) - count({rule.reading})"
            )
            for rule in trips.COLUMN_RULES
        ),
        *(
            _magnitude_signal_sql(f"{rule.source} magnitude", rule.reading)
            for rule in _MEASURE_RULES
        ),
    ]
    chunk_stats = keep(
        _summarise(
            with_parsed_values(raw_trips, trips.COLUMN_RULES), CHUNK_KEY, signals
        )
    )
    history_stats = _summarise(
        stored_trips,
        (),
        [
            _magnitude_signal_sql(f"{rule.source} magnitude", rule.target)
            for rule in _MEASURE_RULES
        ],
    )

    quartiles = percentile_approx("mean", [0.25, 0.5, 0.75])
    peer_stats = chunk_stats.groupBy("signal").agg(
        quartiles[1].alias("peer_mean"),
        avg("variance").alias("peer_variance"),
        ((quartiles[2] - quartiles[0]) * _IQR_TO_SIGMA).alias("spread"),
    )
    baseline = peer_stats.join(history_stats, "signal", "left").select(
        "signal",
        "spread",
        coalesce("mean", "peer_mean").alias("expected"),
        coalesce("variance", "peer_variance").alias("row_variance"),
    )
    # Combine between-chunk variance, sampling variance, and the effect a single row can have on a small chunk.
    num_values = col("values")
    stddev = sqrt(
        col("spread") ** 2 + col("row_variance") / num_values + 1 / num_values**2
    )
    deviation = struct(
        (F.abs(col("mean") - col("expected")) / stddev).alias("anomaly_score"),
        col("signal").alias("top_signal"),
        col("mean").alias("observed"),
        "expected",
    )
    return (
        chunk_stats.filter(num_values > 0)
        .join(broadcast(baseline), "signal")
        .groupBy(*CHUNK_KEY)
        .agg(F.max(num_values).alias("row_count"), F.max(deviation).alias("worst"))
        .select(*CHUNK_KEY, "row_count", "worst.*")
        .withColumn("is_held", col("anomaly_score") >= threshold)
    )


def _rate_signal_sql(signal: str, count_sql: str) -> str:
    rate = f"({count_sql}) / count(*)"
    return f"struct('{signal}' AS signal, count(*) AS `values`, {rate} AS mean, {rate} * (1 - {rate}) AS variance)"


def _magnitude_signal_sql(signal: str, column: str) -> str:
    magnitude = f"IF({is_finite_sql(column)}, ln(1 + abs(double({column}))), NULL)"
    return f"struct('{signal}' AS signal, count({magnitude}) AS `values`, avg({magnitude}) AS mean, var_pop({magnitude}) AS variance)"


def _summarise(df: DataFrame, keys: tuple[str, ...], signals: list[str]) -> DataFrame:
    """Return one row per group and signal, with the count, mean and variance of its values."""
    summaries = expr(f"array({', '.join(signals)})").alias("signals")
    return df.groupBy(*keys).agg(summaries).select(*keys, inline("signals"))
