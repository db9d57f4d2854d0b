"""Approximate nearest neighbour search by inner product over sharded proximity graphs.

Each shard is a directed graph as in Subramanya et al., "DiskANN" (NeurIPS 2019): a greedy search finds candidate
neighbours for a vector, and robust pruning drops those already covered by a selected neighbour. Queries run a beam
search in every shard, and the top results from all shards are merged. Rows are hash-partitioned into shards by id, so
neither dense regions nor heavily duplicated vectors skew the shard sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from quayside.frames import get_parallelism
from quayside.llm import batches
from quayside.llm.stages import keep

NODE_SCHEMA = """
    shard int, dimension int, node int, vec_ids array<long>, vector array<double>, edges array<int>, is_entry boolean
"""
# Number of searches vectorized together as the rows of one matrix.
SEARCH_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings. Each shard has about ``shard_rows`` vectors, and each node at most ``degree`` edges.

    Candidate neighbours come from a beam search of width ``build_beam``. A candidate is pruned if it is ``relaxation``
    times closer to a selected neighbour than to the node.
    """

    shard_rows: int = 8192
    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build an index from ``vec_id`` and ``embedding``. It has one row per node and can be saved like any table.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or that contain a null or non-finite
    component. Rows are deduplicated. Identical vectors within a shard share a node, which lists all their ids.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_shards = max(1, math.ceil(valid_df.count() / settings.shard_rows))
    sharded_df = _repartition_and_deduplicate(
        valid_df.withColumn("shard", _hash_partition_id("vec_id", n_shards)),
        n_shards,
        "shard",
        "dimension",
    )
    by_shard = sharded_df.groupBy("shard", "dimension")
    return keep(
        by_shard.applyInArrow(lambda shard: _index_shard(shard, settings), NODE_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 96, block_rows: int = 4096
) -> DataFrame:
    """Return the top ``k`` results per query: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

    ``queries`` has the same columns and validation rules as the indexed table. A query is compared only with vectors of
    the same dimension, excluding its own id. Scores are exact in double precision; ties go to the smaller id. A wider
    ``beam`` improves recall but takes longer. Each task searches one shard for about ``block_rows`` queries.
    """
    valid_df = _filter_valid_vectors(queries)
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    n_blocks = max(1, math.ceil(valid_df.count() / block_rows))
    shard_queries = valid_df.withColumn(
        "block", _hash_partition_id("vec_id", n_blocks)
    ).withColumn("shard", _explode_partition_ids(n_shards))
    keys = ["shard", "dimension", "block"]
    nodes = _repartition_and_deduplicate(
        index.withColumn("block", _explode_partition_ids(n_blocks)),
        n_shards * n_blocks,
        *keys,
    )
    cogrouped = nodes.groupBy(*keys).cogroup(
        _repartition_and_deduplicate(shard_queries, n_shards * n_blocks, *keys).groupBy(
            *keys
        )
    )
    beam_width = max(beam, k + 1)
    schema = "query_id long, vec_id long, score double"
    results = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, beam_width), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_valid)
    vec_id = col("vec_id").cast("long")
    return valid_df.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )


def _hash_partition_id(column: str, n_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _repartition_and_deduplicate(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Spread groups across separate tasks and deduplicate rows. Byte size is a poor proxy for their compute cost."""
    return df.repartition(
        max(get_parallelism(df.sparkSession), min(4 * n_groups, 100_000)), *keys
    ).distinct()


def _index_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, nodes = np.unique(
        batches.to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    edges, is_entry = _build_graph(_project_to_unit_sphere(vectors), settings)
    columns = {
        name: pa.repeat(shard[name][0], len(vectors)) for name in ("shard", "dimension")
    }
    return pa.table(
        columns
        | {
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": batches.to_list_array(
                shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
                np.bincount(nodes),
            ),
            "vector": batches.to_list_array(
                vectors.ravel(), np.full(len(vectors), vectors.shape[1])
            ),
            "edges": batches.to_list_array(
                edges.ravel(), np.full(len(vectors), settings.degree)
            ),
            "is_entry": is_entry,
        }
    )


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor and append a component that gives each unit norm.

    For a query that is 0 in that component, the nearest neighbour is the vector with the largest inner product.
    """
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))]
    ).astype(np.float32)


def _build_graph(
    points: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build the proximity graph and return its adjacency lists, padded with -1, and a mask of its entry points.

    Points are inserted in batches that grow with the graph, then reinserted in a second pass over the full graph.
    """
    size, rng = len(points), np.random.default_rng(0)
    edges = np.full((size, settings.degree), -1, np.int32)
    medoid = np.array([np.argmax(points @ points.mean(axis=0))])
    order = np.concatenate([rng.permutation(size), rng.permutation(size)])
    offset = 0
    while offset < len(order):
        nodes = np.unique(
            order[offset : (offset := offset + min(SEARCH_BATCH_SIZE, 1 + offset // 8))]
        )
        candidates = _beam_search(
            points, edges, medoid, points[nodes], settings.build_beam
        )[1]
        edges[nodes] = _prune_edges(
            points, nodes, np.hstack([candidates, edges[nodes]]), settings
        )
        _add_reverse_edges(points, edges, nodes, settings)

    # Pruning can leave points unreachable. Add them as entry points until every point can be reached.
    is_entry = np.zeros(size, bool)
    reached = np.append(np.zeros(size, bool), True)
    while not reached.all():
        frontier = np.array([np.argmin(reached)]) if is_entry.any() else medoid
        is_entry[frontier] = True
        while len(frontier):
            reached[frontier] = True
            frontier = np.unique(edges[frontier][~reached[edges[frontier]]])
    return edges, is_entry


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add edges back to ``nodes`` from their neighbours, pruning adjacency lists that exceed the maximum degree."""
    rows, columns = np.nonzero(edges[nodes] >= 0)
    sources = nodes[rows]
    targets = edges[nodes][rows, columns]
    is_new = (edges[targets] != sources[:, None]).all(axis=1)
    order = np.argsort(targets[is_new], kind="stable")
    targets, counts = batches.value_counts(targets[is_new])
    reverse_edges = np.full((len(targets), counts.max(initial=0)), -1, np.int32)
    reverse_edges[np.arange(reverse_edges.shape[1]) < counts[:, None]] = sources[
        is_new
    ][order]
    merged = -np.sort(-np.hstack([edges[targets], reverse_edges]), axis=1)
    edges[targets] = merged[:, : settings.degree]
    degrees = (merged >= 0).sum(axis=1)
    overflow_rows = np.argsort(degrees, kind="stable")[
        np.count_nonzero(degrees <= settings.degree) :
    ]
    for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
        batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
        edges[targets[batch]] = _prune_edges(
            points, targets[batch], merged[batch, : degrees[batch[-1]]], settings
        )


def _prune_edges(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Apply robust pruning: repeatedly select each node's nearest candidate and drop the candidates it covers."""
    rows = np.arange(len(nodes))
    vectors = points[candidates]
    # Half the squared distances, since the points have unit norm.
    distances = 1 - np.einsum("ijk,ik->ij", vectors, points[nodes])
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    pairwise_distances = settings.relaxation**2 * (
        1 - vectors @ vectors.transpose(0, 2, 1)
    )
    selected = np.full((len(nodes), settings.degree), -1, np.int32)
    for slot in range(settings.degree):
        nearest = distances.argmin(axis=1)
        selected[:, slot] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        distances[
            (pairwise_distances[rows, nearest] <= distances)
            | (candidates == selected[:, slot, None])
        ] = np.inf
    return selected


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``width`` nodes found and the nodes expanded for each query, both padded with -1."""
    rows = np.arange(len(queries))[:, None]
    # The last column is a sentinel for the -1 padding and is always marked as seen.
    seen = np.pad(
        np.zeros((len(queries), len(points)), bool),
        ((0, 0), (0, 1)),
        constant_values=True,
    )
    is_expanded = seen.copy()
    beam = np.full((len(queries), width), -1, np.int32)
    scores = np.full((len(queries), width), -np.inf, np.float32)
    frontier = np.tile(entry_points.astype(np.int32), (len(queries), 1))
    expanded = []
    while True:
        idx = np.nonzero(~seen[rows, frontier])
        seen[idx[0], frontier[idx]] = True
        new_nodes = np.full(frontier.shape, -1, np.int32)
        new_scores = np.full(frontier.shape, -np.inf, np.float32)
        new_nodes[idx], new_scores[idx] = frontier[idx], np.einsum(
            "ij,ij->i", points[frontier[idx]], queries[idx[0]]
        )
        beam = np.hstack([beam, new_nodes])
        scores = np.hstack([scores, new_scores])
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        beam = beam[rows, top_indices]
        scores = scores[rows, top_indices]

        pending = ~is_expanded[rows, beam]
        if not pending.any():
            return beam, np.hstack(expanded)
        nodes = np.where(
            pending.any(axis=1, keepdims=True),
            beam[rows, pending.argmax(axis=1, keepdims=True)],
            -1,
        )
        is_expanded[rows, nodes] = True
        expanded.append(nodes)
        frontier = np.where(nodes >= 0, edges[nodes[:, 0]], -1)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not len(shard) or not len(query_block):
        return results[0]
    shard = shard.sort_by("node")
    vectors = batches.to_matrix(shard["vector"])
    edges = batches.to_matrix(shard["edges"])
    points = _project_to_unit_sphere(vectors)[:, :-1].copy()
    entry_points = np.flatnonzero(shard["is_entry"])
    ids = pc.list_flatten(shard["vec_ids"]).to_numpy()
    counts = pc.list_value_length(shard["vec_ids"]).to_numpy()
    for start in range(0, len(query_block), SEARCH_BATCH_SIZE):
        query_batch = query_block.slice(start, SEARCH_BATCH_SIZE)
        queries, query_ids = (
            batches.to_matrix(query_batch["vector"]),
            query_batch["vec_id"].to_numpy(),
        )
        scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        beam = _beam_search(points, edges, entry_points, scaled_queries, beam_width)[0]
        rows, nodes = np.nonzero(beam >= 0)[0], beam[beam >= 0]
        scores = sum(
            queries[rows, axis] * vectors[nodes, axis]
            for axis in range(vectors.shape[1])
        )

        # A node's ids are sorted and share a score, so only the first k + 1 are needed (one may be the query's own id).
        n_ids = np.minimum(counts[nodes], k + 1)
        rows, scores = np.repeat(rows, n_ids), np.repeat(scores, n_ids)
        vec_ids = ids[
            batches.concat_ranges(batches.counts_to_offsets(counts)[nodes], n_ids)
        ]
        order = np.lexsort((vec_ids, -scores, rows))
        order = order[vec_ids[order] != query_ids[rows[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top_k]],
                    "vec_id": vec_ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)
