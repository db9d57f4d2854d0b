import pytest

from quayside.errors import ConfigurationError
from quayside.llm.chosen_path import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from quayside.llm.queries import jaccard_join
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_words,
    read,
    make_documents_df_with_ids,
    make_random_text,
)


def make_duplicate_heavy_corpus() -> list[str | None]:
    """Build exact duplicates, borderline near-duplicates, a transitive chain, and dissimilar texts sharing a long passage."""
    base_words = make_random_words("base", 150)
    chain_words = make_random_words("chain", 400)
    return [
        *EDGE_CASE_TEXTS * 2,
        *[make_random_text("copy", 40)] * 30,
        make_random_text("copy", 40).upper().replace(" ", "\n "),
        *(" ".join(replace_random_words(base_words, i % 55, i % 5)) for i in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(160, 0, -8)),
        *(
            f"{make_random_text('passage', 60)} {make_random_text(seed, 40)}"
            for seed in range(60)
        ),
        "two words",
        "Two  words",
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SimilarityJoinSettings(bucket_size=8, tile_sets=12),
        SimilarityJoinSettings(threshold=0.5, shingle_words=2, tile_words=2000),
    ],
)
def test_clusters_and_link_counts_match_brute_force_with_split_and_tiled_buckets(
    spark, settings
):
    texts = make_duplicate_heavy_corpus()
    expected = brute.find_similarity_clusters(
        texts, settings.threshold, settings.shingle_words
    )
    assert_rows_equal(
        cluster_near_duplicates(make_documents_df(spark, texts), settings), expected
    )


def test_jaccard_join_matches_brute_force_on_sample_corpus(spark, snapshot_dir):
    texts = read(snapshot_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert_rows_equal(
        jaccard_join(spark, snapshot_dir), brute.find_similarity_clusters(texts)
    )


def test_links_pairs_at_threshold_but_not_just_below(spark):
    texts = [
        " ".join(make_random_words(pair_id, 54)[:length])
        for pair_id in range(300)
        for length in (54, 44 - pair_id % 2)
    ]
    link_counts = dict(
        cluster_near_duplicates(make_documents_df(spark, texts))
        .select("doc_id", "n_links")
        .collect()
    )
    assert [link_counts[2 * pair_id] for pair_id in range(300)] == [1, 0] * 150


def test_higher_recall_and_deeper_splits_require_more_runs():
    default_runs = SimilarityJoinSettings().runs_to_add([])
    assert SimilarityJoinSettings(recall=0.9).runs_to_add([]) < default_runs
    assert (
        SimilarityJoinSettings().runs_to_add([3] * default_runs)
        == 0
        < SimilarityJoinSettings().runs_to_add([12] * default_runs)
    )
    with pytest.raises(ConfigurationError):
        SimilarityJoinSettings(threshold=0.01)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = make_random_text(1, 30)
    text_b = make_random_text(2, 30)
    docs_df = make_documents_df_with_ids(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (7, text_a),
            (7, "lone"),
            (None, text_a),
            (9, text_b),
            (9, text_b),
        ],
    )
    expected_clusters = [
        (5, 5, 1),
        (5, 5, 1),
        (7, 5, 1),
        (7, 7, 0),
        (None, None, 0),
        (9, 9, 0),
        (9, 9, 0),
    ]
    assert_rows_equal(cluster_near_duplicates(docs_df), expected_clusters)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(5, text_a), (7, "lone"), (None, text_a), (9, text_b)],
    )
