import random

import pytest

from quayside.llm.line_dedup import dedup_lines, drop_repeated_lines
from quayside.llm.queries import line_dedup
from quayside.scratch import Scratch
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_words,
    read,
    make_documents_df_with_ids,
)


def make_borderline_texts() -> list[str | None]:
    """Build texts from short, small-vocabulary lines and groups of longer near-duplicates above and below any threshold."""
    rng = random.Random(1)
    lines = [
        " ".join(make_random_words(seed, rng.randint(1, 9), vocabulary=12))
        for seed in range(300)
    ]
    for length in (10, 30, 70, 140, 400):
        base_words = make_random_words(length, length)
        for variant_seed in range(50):
            variant_words = replace_random_words(
                base_words, variant_seed, rng.randint(0, length // 6)
            )
            lines.append(" ".join(variant_words[rng.randint(0, length // 5) :]))
    rng.shuffle(lines)
    return [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]


@pytest.mark.parametrize(
    ("threshold", "rarity_bits"), [("0.8", 20), ("0.55", 3), ("1", 10)]
)
def test_removed_lines_match_brute_force(spark, threshold, rarity_bits):
    texts = make_borderline_texts()
    result_df = dedup_lines(
        make_documents_df(spark, texts), float(threshold), rarity_bits
    )
    assert_rows_equal(result_df, brute.dedup_lines(texts, threshold))


def test_finds_pairs_at_threshold_for_all_line_lengths(spark):
    """Cover lengths that cross the boundaries for bands, the wide bitmap and the shared prefix word count."""
    texts = []
    for length in range(2, 170):
        for n_removed, n_added in (
            (length // 5, 0),
            (length // 5 + 1, 0),
            (length // 9, length // 9),
        ):
            words = [f"p{len(texts)}w{i}" for i in range(length + n_added)]
            pair = [" ".join(words[:length]), " ".join(words[n_removed:])]
            texts.append("\n".join(pair if length % 2 else reversed(pair)))
    expected = [
        (doc_id, *brute.dedup_lines([text])[0][1:]) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in expected] == [1, 0, 1] * 168
    assert_rows_equal(dedup_lines(make_documents_df(spark, texts)), expected)


def test_matches_brute_force_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    texts = read(corpus_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert_rows_equal(line_dedup(spark, corpus_dir), brute.dedup_lines(texts))


def test_frequency_table_is_not_copied_into_each_row(spark, monkeypatch, capsys):
    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df, **kwargs: df.explain() or original_keep(self, df, **kwargs),
    )
    dedup_lines(make_documents_df(spark, ["a b", "a b c"]))
    assert "AS levels" not in capsys.readouterr().out


def test_handles_ordering_blank_lines_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df_with_ids(
        spark,
        [
            (-4, "a b c d e\n\n---\nE, d; C b a!\r\nend"),
            (-4, "a b c d e\n\n---\nE, d; C b a!\r\nend"),
            (2, "a b c d\n---\na b c"),
            (3, "a b c d f\n"),
            (None, "end\nend"),
            (6, None),
        ],
    )
    # The only match for document 3's line is itself removed as a duplicate.
    expected = [(-4, "a b c d e\n\n---\nend")] * 2 + [
        (2, "---\na b c"),
        (None, "end\nend"),
        (6, None),
    ]
    assert_rows_equal(drop_repeated_lines(docs), expected)
