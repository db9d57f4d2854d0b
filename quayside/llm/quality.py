"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012): each binary n-gram feature is scaled by its log-count
ratio between good and bad texts, and a linear model with hinge loss is fitted to the resulting vectors.
Training uses dual coordinate descent (Hsieh et al., ICML 2008).

Tokens are words and runs of punctuation. Features include both token n-grams and token shape n-grams, which let the
model detect all-caps text, lists and repeated words even when the words are out of vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quayside.llm import batches
from quayside.llm.sampling import sample_per_label
from quayside.llm.stages import StageStore

TOKEN_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 5, 8)
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_EPOCHS = 40
TOLERANCE = 0.01
# A text on the margin scores about 0.95 or 0.05.
SIGMOID_SCALE = 3.0

_SPACE, _MARK, _DIGIT, _UPPER, _LOWER = range(5)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if char.isspace()
        else (
            _DIGIT
            if char.isdigit()
            else _UPPER if char.isupper() else _LOWER if alnum else _MARK
        )
    )
    for char, alnum in (
        (bytes([byte]), batches.ALNUM_MASK[byte]) for byte in range(256)
    )
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted model. ``parameters`` holds ``NUM_FEATURES`` log-count ratios and as many weights, then the bias."""

    parameters: Broadcast

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1, where 0.5 or more is good. Null and empty texts are scored on the bias alone."""
        return batches.map_texts(text, partial(_score_texts, self.parameters), "double")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose text scores at least 0.5. Rows are scored independently, including duplicates."""
        return docs.filter(self.score(col("text")) >= 0.5)


def fit_quality_model(
    examples: DataFrame,
    cost: float = 1.0,
    sample_rows: int = 5000,
    sample_bytes: int = 16 << 20,
) -> QualityModel:
    """Train on ``text`` and ``label`` (1 for good, 0 for bad). Rows with a null or any other label are ignored.

    Log-count ratios are computed over all rows. The weights are fitted in one task, on at most ``sample_rows`` distinct
    texts or ``sample_bytes`` of text per label, reweighted to preserve the class proportions. ``cost`` is the penalty
    for margin violations. With only one class, every text is assigned to it; with no examples, every score is 0.5.
    """
    examples = examples.filter(col("label").isin(0, 1)).select(
        col("label").cast("int").alias("label"), "text"
    )
    with StageStore(examples.sparkSession) as stages:
        examples = stages.keep(examples)
        neg_counts, pos_counts = 1.0 + batches.distributed_bincount(
            examples, _extract_labelled_features, 2 * NUM_FEATURES
        ).reshape(2, NUM_FEATURES)
        log_ratios = np.log(
            pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
        ).astype(np.float32)

        def fit(sample: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "weights": [
                        _dual_coordinate_descent(
                            sample.sort_by("draw"), log_ratios, cost
                        ).tobytes()
                    ]
                }
            )

        sample = sample_per_label(examples, sample_rows, sample_bytes)
        fitted = sample.groupBy().applyInArrow(fit, "weights binary").collect()
    weights = np.frombuffer(fitted[0].weights) if fitted else np.zeros(NUM_FEATURES + 1)
    return QualityModel(
        examples.sparkSession.sparkContext.broadcast((log_ratios, weights))
    )


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, hashed n-gram) pairs as two arrays."""
    encoded = batches.encode_utf8(texts)
    data = b" ".join([*encoded, b""])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(
        np.diff(np.minimum(byte_classes, _DIGIT), prepend=np.uint8(_SPACE))
    )
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    row_offsets = np.searchsorted(
        starts, batches.counts_to_offsets([len(text) + 1 for text in encoded])
    )
    rows = np.repeat(np.arange(len(encoded)), np.diff(row_offsets))

    tokens = batches.hash_spans(data.lower(), starts, ends)
    is_repeat = np.zeros(len(tokens), bool)
    is_repeat[1:] = (tokens[1:] == tokens[:-1]) & (rows[1:] == rows[:-1])
    word_shapes = (
        byte_classes[starts] * 16 + byte_classes[ends - 1] * 2 + is_repeat
    ).astype(np.uint64)
    shapes = batches.mix64(np.where(byte_classes[starts] == _MARK, tokens, word_shapes))

    # A block has at most BLOCK_BYTES / ROW_OVERHEAD_BYTES texts, so a row index and a feature index pack into 32 bits.
    row_bits = (rows << FEATURE_BITS).astype(np.uint32)
    tokens_left = row_offsets[rows + 1] - np.arange(len(rows))
    packed_pairs = [
        (
            row_bits
            | (batches.hash_ngrams(sequence, rows, n) >> (64 - FEATURE_BITS)).astype(
                np.uint32
            )
        )[tokens_left >= n]
        for sequence, ngram_sizes in (
            (tokens, TOKEN_NGRAM_SIZES),
            (shapes, SHAPE_NGRAM_SIZES),
        )
        for n in ngram_sizes
    ]
    return np.divmod(
        batches.value_counts(np.concatenate(packed_pairs))[0].astype(np.intp),
        NUM_FEATURES,
    )


def _extract_labelled_features(block: pa.RecordBatch) -> np.ndarray:
    rows, features = _extract_binary_features(block["text"])
    return block["label"].to_numpy()[rows] * NUM_FEATURES + features


def _vectorize(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return scaled features in sparse COO format. L2 norms are at most 1, so long texts do not dominate short ones."""
    rows, features = _extract_binary_features(texts)
    values = log_ratios[features]
    return rows, features, values / np.sqrt(1 + np.bincount(rows, values**2))[rows]


def _dual_coordinate_descent(
    sample: pa.Table, log_ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Return the weights (bias last) that minimise half their squared L2 norm plus ``cost`` times the hinge loss."""
    texts = sample["text"].combine_chunks()
    vectors = []
    for block in batches.iter_block_slices(texts):
        rows, features, values = _vectorize(texts[block], log_ratios)
        split_points = np.searchsorted(rows, np.arange(1, block.stop - block.start))
        for indices, data in zip(
            np.split(features, split_points), np.split(values, split_points)
        ):
            vectors.append(
                (
                    np.append(indices, NUM_FEATURES).astype(np.int32),
                    np.append(data, 1).astype(np.float32),
                )
            )

    labels = sample["label"].to_numpy()
    sample_weights = sample["population"].to_numpy() / np.bincount(labels)[labels]
    upper_bounds = cost * sample_weights / sample_weights.mean()
    signs = 2.0 * labels - 1
    duals = np.zeros(len(labels))
    weights = np.zeros(NUM_FEATURES + 1)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            indices, values = vectors[row]
            gradient = signs[row] * (weights.take(indices) @ values) - 1
            step = (
                min(
                    max(duals[row] - gradient / (values @ values), 0.0),
                    upper_bounds[row],
                )
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * signs[row] * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE * cost:
            break
    return weights


def _score_texts(parameters: Broadcast, texts: pa.Array) -> pa.Array:
    log_ratios, weights = parameters.value
    rows, features, values = _vectorize(texts, log_ratios)
    margins = (
        np.bincount(rows, weights[features] * values, len(texts))
        + weights[NUM_FEATURES]
    )
    return pa.array(1 / (1 + np.exp(-SIGMOID_SCALE * margins)))
