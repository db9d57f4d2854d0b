"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed byte n-grams. Spherical k-means fits several centroids per
language, so that different registers and scripts are not averaged together. A text is assigned the language of the
centroid with the highest cosine similarity, unless that similarity is below the language's rejection threshold, which
is calibrated to accept nearly all of its training texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from quayside.errors import InputError
from quayside.llm import batches
from quayside.llm.sampling import sample_per_label

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
KMEANS_ITERATIONS = 8
# Training texts are closer to their centroids than unseen texts, so the rejection threshold is scaled by this factor.
REJECTION_MARGIN_FACTOR = 0.8
# Caps the size of the broadcast model at 256 MiB.
MAX_CENTROIDS = 2048

# A word is a run of ASCII letters or non-ASCII characters.
_LETTER_MASK = bytes(bytes([byte]).isalpha() or byte >= 128 for byte in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``languages[i]`` is the label of centroid ``i``, and ``weights`` holds the IDF vector and the centroids. A text is
    rejected if its cosine similarity is below the ``least_cosine`` threshold of the nearest language.
    """

    languages: list[str]
    weights: Broadcast
    least_cosine: dict[str, float]

    def identify(self, text: Column) -> Column:
        """Predict the language of each text, as a struct of ``lang``, ``nearest`` and ``score``.

        ``nearest`` is the closest language and ``score`` its cosine similarity. ``lang`` equals ``nearest``, or ``und``
        if the text is rejected. Null texts and texts without letters get ``und`` with a score of 0, as do all texts if
        the model is empty.
        """
        predict_fn = partial(
            _predict_languages, self.languages, self.weights, self.least_cosine
        )
        valid_text = when(_has_letter(text), text)
        return batches.map_texts(
            valid_text,
            predict_fn,
            "struct<lang: string, nearest: string, score: double>",
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    rejection_quantile: float = 0.001,
    sample_rows: int = 3000,
    sample_bytes: int = 6 << 20,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    The IDF and the per-language rejection thresholds, based on the ``rejection_quantile`` of the cosine similarities,
    are computed on the full training set. Centroids are fitted in one task per language, on a sample of distinct texts
    capped by ``sample_rows`` and ``sample_bytes``. Ties between centroids go to the first language in code point order.
    """
    examples = docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
    examples = examples.select(col("lang").cast("string").alias("label"), "text")
    label_counts = examples.groupBy("label").count().limit(MAX_CENTROIDS + 1).collect()
    if len(label_counts) * centroids_per_language > MAX_CENTROIDS:
        raise InputError(
            f"these languages would need more than {MAX_CENTROIDS} centroids"
        )
    doc_freqs = batches.distributed_bincount(
        examples, lambda block: _count_ngrams(block["text"]).features, NUM_FEATURES
    )
    idf = (
        1 + np.log((1 + sum(row["count"] for row in label_counts)) / (1 + doc_freqs))
    ).astype(np.float32)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        centroids = _spherical_k_means(
            sample.sort_by("draw")["text"].combine_chunks(), idf, centroids_per_language
        )
        return pa.table(
            {"label": sample["label"][:1], "centroids": [centroids.tobytes()]}
        )

    sample = sample_per_label(examples, sample_rows, sample_bytes).repartition(
        max(1, len(label_counts)), "label"
    )
    centroid_rows = sorted(
        sample.groupBy("label")
        .applyInArrow(fit_centroids, "label string, centroids binary")
        .collect()
    )
    languages = [
        row.label
        for row in centroid_rows
        for _ in range(len(row.centroids) // idf.nbytes)
    ]
    centroid_matrix = np.frombuffer(
        b"".join(row.centroids for row in centroid_rows), np.float32
    ).reshape(-1, NUM_FEATURES)
    weights = docs.sparkSession.sparkContext.broadcast((idf, centroid_matrix))

    predictions = examples.select(
        "label",
        LanguageModel(languages, weights, {}).identify(col("text")).alias("found"),
    )
    quantiles = predictions.groupBy("label").agg(
        percentile_approx(
            when(col("found.nearest") == col("label"), col("found.score")),
            rejection_quantile,
        )
    )
    return LanguageModel(
        languages,
        weights,
        {
            label: REJECTION_MARGIN_FACTOR * (cosine or 0.0)
            for label, cosine in quantiles.collect()
        },
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


class _SparseVectors(NamedTuple):
    """A batch of ``size`` sparse vectors in coordinate (COO) format, sorted by row."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per vector and one column per centroid."""
        row_offsets = np.searchsorted(self.rows, np.arange(self.size + 1))
        nonempty_rows = np.flatnonzero(np.diff(row_offsets))
        cosines = np.zeros((self.size, len(centroids)))
        for column, centroid in enumerate(centroids):
            cosines[nonempty_rows, column] = np.add.reduceat(
                centroid.take(self.features) * self.values, row_offsets[nonempty_rows]
            )
        return cosines


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count the hashed n-grams in each text. Words are lower-cased, then joined and padded with single spaces."""
    words = batches.TokenizedBlock(pc.utf8_lower(texts), _LETTER_MASK)
    joined_words, word_offsets = words.spelled()
    text_offsets = word_offsets[words.first]
    data = np.frombuffer(
        b" " + joined_words + bytes(max(NGRAM_SIZES)), np.uint8
    ).astype(np.uint32)
    # A block has at most BLOCK_BYTES / ROW_OVERHEAD_BYTES texts, so the row and feature indices pack into 32 bits.
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(text_offsets)
    )
    remaining_bytes = (
        np.repeat(text_offsets[1:].astype(np.int32), np.diff(text_offsets))
        - np.arange(len(rows), dtype=np.int32)
        + 1
    )
    ngram_hashes = np.zeros(len(rows), np.uint32)
    packed_indices = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        ngram_hashes = (
            ngram_hashes + data[size - 1 : size - 1 + len(rows)]
        ) * np.uint32(batches.GOLDEN_RATIO_64 >> 32)
        if size in NGRAM_SIZES:
            packed_indices.append(
                (rows | ngram_hashes >> (32 - FEATURE_BITS))[remaining_bytes >= size]
            )
    packed_indices, counts = batches.value_counts(np.concatenate(packed_indices))
    return _SparseVectors(
        len(texts),
        *np.divmod(packed_indices.astype(np.intp), NUM_FEATURES),
        counts.astype(np.float32),
    )


def _compute_tfidf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    ngram_counts = _count_ngrams(texts)
    values = (1 + np.log(ngram_counts.values)) * idf[ngram_counts.features]
    norms = np.sqrt(np.bincount(ngram_counts.rows, values**2)).astype(np.float32)
    return ngram_counts._replace(values=values / norms[ngram_counts.rows])


def _spherical_k_means(texts: pa.Array, idf: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids. The texts are in random order, so round-robin initialisation is random."""
    vector_blocks = [
        _compute_tfidf(texts[block], idf) for block in batches.iter_block_slices(texts)
    ]
    assignments = [np.arange(vectors.size) % k for vectors in vector_blocks]
    for _ in range(KMEANS_ITERATIONS):
        sums = sum(
            np.bincount(
                cluster_ids[vectors.rows] * NUM_FEATURES + vectors.features,
                vectors.values,
                k * NUM_FEATURES,
            )
            for vectors, cluster_ids in zip(vector_blocks, assignments)
        ).reshape(k, NUM_FEATURES)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = [
            vectors.cosines(centroids).argmax(axis=1) for vectors in vector_blocks
        ]
    return centroids


def _predict_languages(
    languages: list[str],
    weights: Broadcast,
    least_cosine: dict[str, float],
    texts: pa.Array,
) -> pa.Array:
    idf, centroids = weights.value
    labels = np.array([*languages, UNDETERMINED], object)
    # The extra column represents UNDETERMINED. It is selected only if the text is null or there are no centroids.
    cosines = np.pad(_compute_tfidf(texts, idf).cosines(centroids), ((0, 0), (0, 1)))
    nearest = np.where(
        texts.is_null().to_numpy(zero_copy_only=False),
        len(languages),
        cosines.argmax(axis=1),
    )
    scores = cosines.max(axis=1).clip(0, 1)
    is_accepted = (
        scores >= np.array([least_cosine.get(label, 0.0) for label in labels])[nearest]
    )
    predictions = np.where(is_accepted, labels[nearest], UNDETERMINED)
    columns = [
        pa.array(predictions, pa.string()),
        pa.array(labels[nearest], pa.string()),
    ]
    return pa.StructArray.from_arrays(
        [*columns, pa.array(scores)], ["lang", "nearest", "score"]
    )
