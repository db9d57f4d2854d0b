"""Predict the payment type for trips where it is missing or invalid."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, signum

from quayside import trips
from quayside.functions.numbers import finite_or_null

_FEATURE_COLUMNS = (
    "trip_distance",
    "passenger_count",
    "rate_code_id",
    "vendor_id",
    *trips.AMOUNT_COLUMNS,
)
# Far below any real value, so the tree can isolate missing values with a split.
_MISSING_VALUE_SENTINEL = -1e9


def predict_payment_types(
    train_df: DataFrame, inference_df: DataFrame, max_depth: int = 4
) -> DataFrame:
    """Fit a decision tree on ``payment_type`` in ``train_df`` and add ``predicted_type`` to ``inference_df``.

    Every prediction is a type seen in training. Predictions are null only if the training set is empty.
    """
    if train_df.isEmpty():
        return inference_df.withColumn("predicted_type", lit(None).cast("int"))

    features = _build_features()
    stages = [
        StringIndexer(inputCol="payment_type", outputCol="label"),
        VectorAssembler(inputCols=[*features], outputCol="features"),
        DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=5, seed=0),
    ]
    model = Pipeline(stages=stages).fit(train_df.withColumns(features))
    labels = lit([int(label) for label in model.stages[0].labels])
    predictions = model.stages[2].transform(
        model.stages[1].transform(inference_df.withColumns(features))
    )
    return predictions.select(
        *inference_df.columns,
        get(labels, col("prediction").cast("int")).alias("predicted_type"),
    )


def _build_features() -> dict[str, Column]:
    features = {f"_{name}": finite_or_null(name) for name in _FEATURE_COLUMNS} | {
        "_tip_sign": signum(finite_or_null("tip_amount"))
    }
    return {
        name: coalesce(value.cast("double"), lit(_MISSING_VALUE_SENTINEL))
        for name, value in features.items()
    }
