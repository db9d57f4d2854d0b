"""Size-bounded samples for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    xxhash64,
)


def sample_per_label(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct ``text`` values per ``label``, with the label's distinct text count as ``population``.

    Each label's sample stops at ``max_rows`` texts, or with the text that reaches ``max_bytes``. The random sort key
    ``draw`` is a hash of the text alone, so the sample is deterministic and independent of partitioning. The caller
    must bound the number of labels, since up to ``max_rows`` hashes are broadcast per label.
    """
    hashed = examples.select("label", "text", xxhash64("text").alias("draw"))
    distinct = hashed.groupBy("label", "draw").agg(
        F.max(coalesce(octet_length("text"), lit(0))).alias("bytes")
    )
    counts = distinct.groupBy("label").agg(count("*").alias("population"))
    # Downsample first, with some headroom, to avoid sorting all rows of a frequent label in one task.
    uniform = col("draw") / 2.0**64 + 0.5
    candidates = distinct.join(broadcast(counts), "label").filter(
        uniform * col("population") <= 2 * max_rows + 50
    )
    window = Window.partitionBy("label").orderBy("draw")
    in_budget = (row_number().over(window) <= max_rows) & (
        F.sum("bytes").over(window) - col("bytes") < max_bytes
    )
    sampled_keys = (
        candidates.withColumn("fits", in_budget)
        .filter("fits")
        .select("label", "draw", "population")
    )
    return hashed.join(broadcast(sampled_keys), ["label", "draw"]).distinct()
