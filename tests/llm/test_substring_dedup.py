import random

import pytest

from quayside.llm.substring_dedup import remove_repeated_substrings
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_words,
    make_documents_df_with_ids,
)


@pytest.mark.parametrize(("window", "sweeps"), [(13, 3), (6, 2), (1, 1)])
def test_retained_words_match_brute_force(spark, window, sweeps):
    rng = random.Random(window)
    source_words = make_random_words("source", 200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(make_random_words(seed, 150, vocabulary=2)) for seed in range(15)),
    ]
    for seed in range(120):
        start = rng.randrange(180)
        length = rng.randint(window - 1, window + 2)
        prefix = make_random_words(seed, rng.randrange(9))
        suffix = make_random_words(-seed - 1, rng.randrange(9))
        texts.append(
            " ".join([*prefix, *source_words[start : start + length], *suffix])
        )
    results = sorted(
        remove_repeated_substrings(
            make_documents_df(spark, texts), window, sweeps
        ).collect()
    )
    expected = brute.remove_duplicate_spans(texts, window)
    assert [brute.spaced_words(row.text) for row in results] == expected
    assert [row.n_words - row.n_removed for row in results] == [
        len(words) for words in expected
    ]
    assert all(
        row.n_removed == sum(span.n_words for span in row.repeats) for row in results
    )


def test_removes_maximal_spans_and_preserves_other_characters(spark):
    texts = ["a b c d e f g", " é\ta b c d e f\n\nü  x c d e", "p q r p q r", None]
    spans = [{"first_word": 1, "n_words": 6}, {"first_word": 9, "n_words": 3}]
    expected = [
        (0, texts[0], 7, 0, []),
        (1, " é\tü  x ", 12, 9, spans),
        (2, texts[2], 6, 0, []),
        (3, None, 0, 0, []),
    ]
    assert_rows_equal(
        remove_repeated_substrings(make_documents_df(spark, texts), window=3, sweeps=1),
        expected,
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c d"),
        (2, "a b c d"),
        (2, "w x y z"),
        (None, "a b c"),
    ]
    result_df = remove_repeated_substrings(
        make_documents_df_with_ids(spark, rows), window=3, sweeps=1
    ).select("doc_id", "text")
    assert_rows_equal(
        result_df,
        [
            (1, "a b c"),
            (1, "a b c"),
            (2, "d"),
            (2, "d"),
            (2, "w x y z"),
            (None, "a b c"),
        ],
    )
