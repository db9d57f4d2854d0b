"""Test the scalable graph operators against brute-force, all-pairs reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quayside.operators import overlap
from quayside.operators.components import connected_components
from quayside.operators.pagerank import pagerank
from quayside.operators.proximity import cluster_points
from quayside.queries import estimates, estimates_sql
from tests.builders import make_df
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql


def find_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def compute_pagerank(edges: list[tuple], damping: float) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(600, n) for n in range(500, 550)],
        (7, 7),
    ]
    expected = [
        (node, min(component))
        for component in find_connected_components(edges)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges + edges[:5])),
        expected,
    )
    assert connected_components(make_df(spark, "a int, b int", [(1, 1)])).isEmpty()


@pytest.mark.parametrize(("tolerance", "extent"), [(5, 70), (2, 25), (3, 400)])
def test_clusters_points_within_tolerance(spark, tolerance, extent):
    rng = random.Random(tolerance)
    points = {
        (rng.randrange(2), rng.randrange(-extent, extent), rng.randrange(-40, 40))
        for _ in range(400)
    }
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if a[0] == b[0] and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= tolerance
    ]
    clusters = {}
    for row in cluster_points(
        make_df(spark, "plane int, x bigint, y bigint", list(points)), tolerance
    ).collect():
        clusters.setdefault(row.cluster, set()).add(row[:3])
    assert (
        {frozenset(cluster) for cluster in clusters.values() if len(cluster) > 1}
        == find_connected_components(edges)
        != set()
    )


def test_count_shared_items_handles_hot_key(spark):
    rng = random.Random(4)
    owners_by_item = {0: range(300)} | {
        item: rng.sample(range(6), rng.randrange(1, 4)) for item in range(1, 200)
    }
    item_owners_df = make_df(
        spark,
        "item int, owner int",
        [(item, owner) for item, owners in owners_by_item.items() for owner in owners],
    )
    pair_counts = Counter(
        pair
        for owners in owners_by_item.values()
        for pair in combinations(sorted(owners), 2)
    )
    assert_rows_equal(
        overlap.count_shared_items(item_owners_df),
        [(*pair, count) for pair, count in pair_counts.items()],
    )


def test_pagerank_handles_dangling_node_and_self_loop(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (2, 2, 2), (4, 1, 5)]
    scores_df = pagerank(
        make_df(spark, "source int, target int, weight bigint", edges), 0.5, 1e-6
    )
    assert dict(scores_df.collect()) == pytest.approx(
        compute_pagerank(edges, 0.5), abs=1e-6
    )


def test_zone_flow_rank(spark, snapshot_dir):
    edges = to_sorted_rows(run_sql(estimates_sql.TRIPS_PER_ROUTE, snapshot_dir))
    expected = [
        (
            zone,
            score,
            sum(n for source, _, n in edges if source == zone),
            sum(n for _, target, n in edges if target == zone),
        )
        for zone, score in compute_pagerank(edges, 0.85).items()
    ]
    assert_rows_equal(estimates.zone_flow_rank(spark, snapshot_dir), expected)
