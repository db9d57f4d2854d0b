import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayside.llm import batches
from quayside.llm.words import (
    ALNUM_WORD_PATTERN,
    NON_WHITESPACE_PATTERN,
    ascii_lower,
    tokenize,
)
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abB \n.é梦\x00", max_size=40), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_block_tokenization_matches_regex_reference(texts):
    for mask, lowercase, reference_tokenizer in (
        (batches.NON_WHITESPACE_MASK, False, brute.spaced_words),
        (batches.ALNUM_MASK, True, brute.bare_words),
    ):
        block = batches.TokenizedBlock(pa.array(texts, pa.string()), mask, lowercase)
        actual = [
            (row, block.data[start:end].decode())
            for row, start, end in zip(block.rows, block.starts, block.ends)
        ]
        assert actual == [
            (row, word)
            for row, text in enumerate(texts)
            for word in reference_tokenizer(text)
        ]


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    block = batches.TokenizedBlock(
        pa.array(texts, pa.string()), batches.NON_WHITESPACE_MASK
    )
    hashes = batches.hash_ngrams(block.hashes(), block.rows, ngram_size).tolist()
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in map(brute.spaced_words, texts)
        for i in range(len(words))
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_block_slices_cover_each_row_once_within_size_limit():
    texts = pa.array(
        [""] * 40_000 + ["x" * 3_000_000, None, "y" * 600_000, "y" * 600_000]
    )
    blocks = list(batches.iter_block_slices(texts))
    assert np.concatenate(
        [np.arange(len(texts))[block] for block in blocks]
    ).tolist() == list(range(len(texts)))
    assert (
        max(block.stop - block.start for block in blocks)
        <= batches.BLOCK_BYTES // batches.ROW_OVERHEAD_BYTES
    )


def test_column_tokenization_matches_regex_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(f"a{chr(code_point)}B" for code_point in range(0x250)),
    ]
    text_col = col("text")
    token_columns = tokenize(text_col, NON_WHITESPACE_PATTERN), tokenize(
        ascii_lower(text_col), ALNUM_WORD_PATTERN
    )
    actual_df = make_documents_df(spark, texts).select("doc_id", *token_columns)
    assert_rows_equal(
        actual_df,
        [
            (doc_id, brute.spaced_words(text), brute.bare_words(text))
            for doc_id, text in enumerate(texts)
        ],
    )
