"""Predict trip durations for trips with an invalid or implausible drop-off time."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    weekday,
    when,
)

_SHORTEST_SECONDS, _LONGEST_SECONDS = 60, 3 * 3600
_ASSUMED_MPH = 12
_NUM_HASHED_FEATURES = 512
_RIDGE_PENALTY = 0.01


def predict_durations(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit a model on ``actual_seconds`` in ``train_df`` and add ``predicted_seconds`` to ``inference_df``.

    Log duration is regressed on distance, hour, weekday and tariff. The model fits in one pass and estimates the
    median, which keeps the absolute error low. Categorical features are hashed, so null and unseen values need no
    special handling. Falls back to a typical city speed if the training set is empty.
    """
    if train_df.isEmpty():
        return inference_df.withColumn(
            "predicted_seconds",
            col("trip_distance").cast("double") * 3600 / _ASSUMED_MPH,
        )

    log_miles = log(greatest(col("trip_distance"), lit(0.01)))
    day = col("pickup_datetime").cast("date")
    numeric = {"_log_miles": log_miles, "_log_miles_squared": log_miles * log_miles}
    categorical = {
        "_hour": hour("pickup_datetime"),
        "_weekday": weekday(day),
        "_weekend_hour": when(weekday(day) >= 5, hour("pickup_datetime")),
        "_tariff": col("rate_code_id"),
    }
    stages = [
        FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=[*categorical],
            categoricalCols=[*categorical],
            outputCol="_hashed",
        ),
        VectorAssembler(inputCols=[*numeric, "_hashed"], outputCol="features"),
        GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumns(numeric | categorical | {"label": log("actual_seconds")})
    )
    clipped = least(
        greatest("prediction", lit(math.log(_SHORTEST_SECONDS))),
        lit(math.log(_LONGEST_SECONDS)),
    )
    predictions = model.transform(inference_df.withColumns(numeric | categorical))
    return predictions.select(
        *inference_df.columns, exp(clipped).alias("predicted_seconds")
    )
