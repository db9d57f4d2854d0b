"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the other corpus tables, and returns the retained
documents. Nulls, empty texts and duplicate rows are handled as documented by the operators in :mod:`quayside.llm`.
All other columns pass through unchanged, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm.chosen_path import drop_near_duplicates
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.mixing import sample_mix
from quayside.llm.queries import MIX_SETTINGS, train_corpus_quality_model, read_table
from quayside.llm.stages import StageStore, keep


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all if there are no labels."""
    return train_corpus_quality_model(spark, docs, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that lose all their words, and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Return one row per copy, with its epoch."""
    return sample_mix(docs, MIX_SETTINGS)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is materialized as Parquet and read back by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with StageStore(spark) as stage_store:
        for _, stage in STAGES[:-1]:
            docs = stage_store.keep(stage(spark, docs, sf_dir))
        return keep(STAGES[-1][1](spark, docs, sf_dir))
