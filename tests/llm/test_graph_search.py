import numpy as np
import pytest

from quayside.frames import create_local_dataframe
from quayside.llm.graph_search import GraphSettings, build_index, search
from quayside.llm.queries import nearest_neighbours
from tests.compare import assert_rows_equal
from tests.llm.corpus import read


def make_vectors_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def recall(results_df, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k against exact search, asserting that the results are correctly scored and ranked."""
    rows, recalls = sorted(results_df.collect()), []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        query_rows = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            scores[[row.vec_id for row in query_rows]], rel=1e-12
        )
        recalls.append(len({row.vec_id for row in query_rows} & set(exact_ids)) / k)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    vectors = np.array(
        read(corpus_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    assert recall(nearest_neighbours(spark, corpus_dir), vectors, 20) >= 0.95


def test_recall_across_shards_with_clusters_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12, 32))[rng.integers(12, size=4000)] + 0.3 * rng.normal(
        size=(4000, 32)
    )
    vectors *= rng.lognormal(sigma=0.5, size=(4000, 1))
    vectors[::3] = 2 * vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    index_df = build_index(vectors_df, GraphSettings(shard_rows=1500))
    assert index_df.selectExpr(
        "sum(size(vec_ids))", "count(DISTINCT shard)"
    ).first() == (4000, 3)
    assert (
        recall(
            search(index_df, vectors_df.filter("vec_id % 20 = 0"), k=20, block_rows=80),
            vectors,
            20,
        )
        >= 0.95
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (4, [2.0, -1.0]),
        (6, [-1e30, 0.0]),
        (7, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    )
    results_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (4, 5, 6)"), k=20
    )
    assert_rows_equal(results_df, [(0, 1, 4, 2.0), (0, 2, 5, 2.0), (0, 3, 6, -1e30)])
