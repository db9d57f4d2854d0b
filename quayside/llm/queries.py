"""Queries that apply each operator to a whole corpus, as functions of ``(spark, corpus_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each as ``<name>.parquet``. Models
are trained on a fixed split of the documents, and the rest are flagged as ``held_out`` for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from quayside.llm import graph_search
from quayside.llm.chosen_path import cluster_near_duplicates
from quayside.llm.decontamination import find_contamination
from quayside.llm.language_id import fit_language_model
from quayside.llm.lattice_lm import Vocabulary, score_documents
from quayside.llm.license_templates import FAMILY_TEMPLATES, NOTICE_TEMPLATES
from quayside.llm.licenses import find_license_notices
from quayside.llm.line_dedup import dedup_lines
from quayside.llm.lookups import fetch_texts
from quayside.llm.mixing import MixSettings, mix_sources
from quayside.llm.quality import QualityModel, fit_quality_model
from quayside.llm.stages import StageStore
from quayside.llm.substring_dedup import remove_repeated_substrings

MIX_SETTINGS = MixSettings(weights=(5, 2, 1), budget=1.0, max_epochs=3)
# Relative to the directory set in the TOKENIZER_DIR environment variable.
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document belongs to the fold excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> QualityModel:
    """Train a classifier on ``docs`` using the corpus's quality labels, excluding the held-out third."""
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    with StageStore(spark) as stages:
        return fit_quality_model(
            fetch_texts(
                labels.filter(~held_out(3, 1)), docs.select("doc_id", "text"), stages
            )
        )


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license labels and best score. The base columns cover license family phrases only."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    family_indices = [NOTICE_TEMPLATES.index(phrase) for phrase in FAMILY_TEMPLATES]
    family_notices = F.filter(
        "notices", lambda notice: notice["template"].isin(family_indices)
    )
    return find_license_notices(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_notices).cast("long").alias("n_base"),
        array_min(family_notices["first_word"]).alias("first_word"),
        array_max(family_notices["first_word"]).alias("last_word"),
        format_labels(family_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's nearest language, its cosine similarity, and whether it was rejected as too distant."""
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(4, 2)))
    predictions = docs.select("doc_id", model.identify(col("text")).alias("found"))
    return predictions.select(
        "doc_id",
        held_out(4, 2).alias("held_out"),
        col("found.nearest").alias("lang_pred"),
        "found.score",
        (col("found.lang") != col("found.nearest")).alias("rejected"),
    )


def lattice_scores(
    spark: SparkSession, corpus_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, and under an add-one word model."""
    vocabulary_file = vocabulary_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    docs = read_table(spark, corpus_dir, "documents")
    scores = score_documents(
        docs, Vocabulary.from_sentencepiece(vocabulary_file), ~held_out(7, 2)
    )
    return scores.select(
        "doc_id", held_out(7, 2).alias("held_out"), *scores.columns[1:]
    )


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a count and digest of the matching items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    mixed = mix_sources(read_table(spark, corpus_dir, "documents"), MIX_SETTINGS)
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in spans of 13 or more that repeat an earlier document, and hash the rest."""
    single_spaced = regexp_replace(coalesce("text", lit("")), r"[\t-\r]\s*| \s+", " ")
    text_digest = sha2(trim(single_spaced), 256)
    deduplicated = remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, excluding the vector itself."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return graph_search.search(
        graph_search.build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, corpus_dir, "documents")
    score = train_corpus_quality_model(spark, docs, corpus_dir).score(col("text"))
    scored = docs.select(
        "doc_id", held_out(3, 1).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove and count the lines in each document whose similarity to an earlier line is at least 0.8."""
    return dedup_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
