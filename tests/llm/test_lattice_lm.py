import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quayside.llm import lattice_lm, queries
from quayside.llm.lattice_lm import PRIOR_PIECE_COUNT, Vocabulary, score_documents
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import make_documents_df, make_documents_df_with_ids

VOCABULARY = Vocabulary.from_scores(
    {"▁": -2, "a": -2, "b": -3, "▁a": -1, "ab": -2.5, "▁ab": -4, "bab": -3, "é": -5}
)
PROBABILITIES = dict(zip(VOCABULARY.pieces, np.exp(VOCABULARY.log_probabilities)))
TEXTS = ["abab ABBA\tab", "bababab é梦a", "ab ab ab", "", None, "zz"]


@pytest.mark.parametrize("frequent_words", [0, 2, 100])
def test_scores_sum_over_all_segmentations(spark, monkeypatch, frequent_words):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent_words)
    scores_df = score_documents(
        make_documents_df(spark, TEXTS), VOCABULARY, lit(False), adapt_steps=0
    )
    expected = [
        (doc_id, brute.compute_log10_probability(text, PROBABILITIES))
        for doc_id, text in enumerate(TEXTS)
    ]
    assert_rows_equal(scores_df.select("doc_id", "score"), expected)


def test_adaptation_step_uses_expected_piece_counts_from_training_texts_only(spark):
    piece_counts = Counter(
        {
            piece: PRIOR_PIECE_COUNT * probability
            for piece, probability in PROBABILITIES.items()
        }
    )
    for text in TEXTS[:3]:
        piece_counts[b""] += 1
        for word in brute.spaced_words(brute.ascii_lower(text)):
            paths = brute.enumerate_segmentations(b" " + word.encode(), PROBABILITIES)
            weights = [math.prod(map(PROBABILITIES.get, path)) for path in paths]
            for path, weight in zip(paths, weights):
                for piece in path:
                    piece_counts[piece] += weight / sum(weights)
    adapted_probabilities = {
        piece: count / piece_counts.total() for piece, count in piece_counts.items()
    }
    scores_df = score_documents(
        make_documents_df(spark, TEXTS), VOCABULARY, col("doc_id") < 3, adapt_steps=1
    )
    assert_rows_equal(
        scores_df.select("doc_id", "score"),
        [
            (doc_id, brute.compute_log10_probability(text, adapted_probabilities))
            for doc_id, text in enumerate(TEXTS)
        ],
    )


def test_very_long_word_does_not_underflow(spark):
    vocabulary = Vocabulary.from_scores({"▁": -1, "a": -1, "aa": -1})
    end_prob, piece_prob = np.exp(vocabulary.log_probabilities[[0, -1]])
    # The total path probability for n letters follows f(n) = p f(n - 1) + p f(n - 2); the larger root soon dominates.
    smaller_root, larger_root = sorted(np.roots([1, -piece_prob, -piece_prob]))
    expected = math.log10(
        end_prob * piece_prob / (larger_root - smaller_root)
    ) + 20_001 * math.log10(larger_root)
    scores_df = score_documents(
        make_documents_df(spark, ["a" * 20_000]), vocabulary, lit(True), adapt_steps=0
    )
    assert scores_df.first().score == pytest.approx(expected)


def test_duplicate_rows_count_in_training_but_are_deduplicated_in_output(spark):
    docs_df = make_documents_df_with_ids(
        spark, [(1, "a b"), (1, "a b"), (None, "a c"), (None, None)]
    )
    actual_df = score_documents(
        docs_df, VOCABULARY, col("doc_id") == 1, adapt_steps=0
    ).drop("score")
    seen_log_prob = math.log10(3 / 10)
    unseen_log_prob = math.log10(1 / 10)
    assert_rows_equal(
        actual_df,
        [
            (1, 3, 3, 6, 3 * seen_log_prob),
            (None, 3, 2, 6, 2 * seen_log_prob + unseen_log_prob),
            (None, 1, 1, 6, seen_log_prob),
        ],
    )


def test_ranked_vocabulary_is_converted_to_probability_distribution():
    vocabulary = Vocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    probabilities = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probabilities)))
    assert sum(probabilities.values()) == pytest.approx(1)
    assert probabilities[b" the"] > probabilities[b" Harbor"] > probabilities[b"\xff"]
