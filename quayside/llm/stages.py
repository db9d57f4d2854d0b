"""Materialize intermediate stages of a job and join their results back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quayside.scratch import Scratch

# Defaults applied while a stage is materialized. Values already set on the session take precedence.
_STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Writer options for stages of mostly hashes, which gain little from dictionary encoding, statistics or compression.
PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "compression": "none",
}


class StageStore(Scratch):
    """Scratch space that cleans up a stage's shuffle files once it is materialized, as they are never read again.

    A job therefore needs local disk only for its largest stage, not for all stages combined. Joins use a shuffled hash
    join instead of sorting when runtime statistics show that every partition of one side is small.
    """

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        unset_keys = [
            key for key in _STAGE_SPARK_CONF if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STAGE_SPARK_CONF[key])
        try:
            return super().keep(rows, **options)
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a stage that must outlive an operator call because the returned DataFrame reads from it."""
    return StageStore(rows.sparkSession).keep(rows)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and ``text``, dropping null ids. The digest distinguishes texts sharing an id."""
    keyed = docs.filter(col("doc_id").isNotNull())
    return keyed.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("digest"),
        "text",
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct and left join ``results`` on ``doc_id`` and ``digest``.

    Packing avoids name collisions between the caller's columns and the operator's.
    """
    packed = docs.select(struct("*").alias("doc"), F.hash("text").alias("own_digest"))
    join_condition = (col("doc.doc_id") == col("doc_id")) & (
        col("own_digest") == col("digest")
    )
    return packed.join(results, join_condition, "left")


def unpack_documents(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct. Each result column replaces the field of the same name or is appended."""
    doc = col("doc")
    for name, value in result_cols.items():
        doc = doc.withField(name, value)
    return rows.select(doc.alias("doc")).select("doc.*")
