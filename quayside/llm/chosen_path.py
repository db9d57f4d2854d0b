"""Jaccard similarity self-join of documents over their word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each set is embedded as
``SKETCH_SIZE`` MinHash tokens. A run starts with all sets in one bucket. Each bucket samples ``1 / threshold`` token
positions on average and assigns its sets to one child bucket per sampled token, so similar sets tend to collide.
Buckets that are small or have high average similarity are compared by brute force; the others are split recursively.
Runs are added until a pair at the threshold is found with the target probability.

Candidate pairs are never materialized as rows. Each bucket is compared in tiles of bounded size, a pair is counted
only in the first bucket that contains it, and a tile emits only link counts and a spanning star per component. This
spreads a very large cluster of near-duplicates across many tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    signum,
    sort_array,
    struct,
    var_pop,
    xxhash64,
)

from quayside.errors import ConfigurationError
from quayside.llm import batches
from quayside.llm.lookups import fetch_texts
from quayside.llm.stages import StageStore, select_keyed_texts, keep, join_results
from quayside.operators.components import connected_components
from quayside.operators.keys import join_on

SKETCH_SIZE = 64
# Split depth assumed when planning the initial runs; deeper splits require additional runs.
PLANNED_DEPTH = 4
# Maximum number of cells in the matrices used to count shared shingles.
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Two documents are linked if the Jaccard similarity of their ``shingle_words``-grams is at least ``threshold``.

    A link at the threshold is found with probability ``recall``, and more similar pairs with higher probability. There
    are no false positives. Buckets of up to ``bucket_size`` sets are not split. Each side of a tile is limited to
    about ``tile_sets`` sets and ``tile_words`` words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_size: int = 250
    tile_sets: int = 1000
    tile_words: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not (0 < self.threshold <= 1 and 0 < self.recall < 1)
            or self.least_agreement < 1
        ):
            raise ConfigurationError(
                f"a recall of {self.recall} cannot be reached at a threshold of {self.threshold}"
            )

    @property
    def _agreement_odds(self) -> list[float]:
        """Binomial distribution of the number of matching sketch tokens for a pair at the threshold."""
        t = self.threshold
        return [
            math.comb(SKETCH_SIZE, n) * t**n * (1 - t) ** (SKETCH_SIZE - n)
            for n in range(SKETCH_SIZE + 1)
        ]

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch tokens for a pair to be verified. Uses up to half of the false-negative budget."""
        return sum(
            probability <= (1 - self.recall) / 2
            for probability in accumulate(self._agreement_odds)
        )

    def runs_to_add(self, depths: Sequence[int]) -> int:
        """Return how many more runs the target recall requires, given the split ``depths`` of the completed runs."""
        planned_depth = max([PLANNED_DEPTH, *depths])
        return next(
            n_runs
            for n_runs in count()
            if self._recall([*depths, *[planned_depth] * n_runs]) >= self.recall
        )

    def _recall(self, depths: Sequence[int]) -> float:
        n_draws, p_extra_draw = divmod(1 / self.threshold, 1)
        agreement = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        p_miss = np.ones(SKETCH_SIZE + 1)
        for depth in depths:
            p_collision = 1.0
            for _ in range(depth):
                p_draw_miss = 1 - agreement * p_collision
                p_collision = 1 - p_draw_miss**n_draws * (
                    1 - p_extra_draw + p_extra_draw * p_draw_miss
                )
            p_miss *= 1 - p_collision
        return ((1 - p_miss) * self._agreement_odds)[self.least_agreement :].sum()


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (minimum id in its cluster) and ``n_links`` (linked document count).

    Texts are split on whitespace and ASCII-lowercased. A text shorter than a shingle forms a single shingle. Null texts
    and texts without words have no links. Duplicate rows count as one document and all receive its result.
    Different texts with the same id are separate documents, but their links attach to the same id. Rows with a null id
    have no cluster and no links.
    """
    joined = join_results(
        docs.select("doc_id", "text"), _find_linked_documents(docs, settings)
    )
    class_id = coalesce("class_id", "doc.doc_id").cast("long")
    return joined.select(
        "doc.doc_id",
        class_id.alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep one copy of each document with the minimum id in its cluster, plus all rows with a null id.

    See :func:`cluster_near_duplicates` for how clusters are formed.
    """
    duplicates = _find_linked_documents(docs, settings).filter("class_id < doc_id")
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    packed = docs_with_id.select(
        "doc_id", F.hash("text").alias("digest"), struct("*").alias("doc")
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy("digest")
    )
    deduped = (
        packed.join(duplicates, ["doc_id", "digest"], "left_anti")
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return deduped.select("doc.*").union(docs.filter(col("doc_id").isNull()))


def _find_linked_documents(
    docs: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``class_id`` and ``n_links`` for documents with at least one link."""
    texts = select_keyed_texts(docs)
    with StageStore(docs.sparkSession) as stages:
        schema = "doc_id long, digest int, content binary, words long, sketch array<int>, projection double"
        sketches = stages.keep(
            batches.map_blocks(
                texts, partial(_compute_sketches, settings.shingle_words), schema
            )
        )
        sets = stages.keep(_deduplicate_sets(sketches))
        tiles = _build_tiles(_assign_leaf_buckets(sets, settings, stages), sets)

        schema = "tile long, side int, earlier array<long>, doc_id long, digest int, copies long"
        filtered = batches.map_groups(
            tiles,
            "tile",
            partial(_filter_by_sketch_similarity, settings.least_agreement),
            schema,
        )
        candidates = fetch_texts(stages.keep(filtered), texts, stages)
        schema = "doc_id long, digest int, links long, root long"
        links = stages.keep(
            batches.map_groups(
                candidates, "tile", partial(_verify_links, settings), schema
            )
        )

        degrees = links.groupBy("doc_id", "digest").agg(F.sum("links").alias("links"))
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        linked = sets.join(degrees, ["doc_id", "digest"], "left")
        linked = linked.select("content", col("doc_id").alias("node"), n_links)
        clusters = linked.filter("n_links > 0").join(
            connected_components(links.select("doc_id", "root")), "node", "left"
        )
        members = join_on(
            sketches.select("doc_id", "digest", "content").distinct(),
            clusters,
            ["content"],
        )
        return keep(
            members.select(
                "doc_id",
                "digest",
                coalesce("component", "node").alias("class_id"),
                "n_links",
            )
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Keep the first document for each distinct word sequence, with the document count in ``copies``."""
    copy_counts = sketches.groupBy("content").agg(
        count_distinct("doc_id", "digest").alias("copies"),
        F.min(struct("doc_id", "digest")).alias("first"),
    )
    representatives = sketches.join(
        copy_counts.select("first.*", "copies"), ["doc_id", "digest"]
    )
    return representatives.distinct()


def _assign_leaf_buckets(
    sets: DataFrame, settings: SimilarityJoinSettings, stages: StageStore
) -> DataFrame:
    """Assign sets to leaf buckets for comparison, adding runs until the target recall is reached."""
    leaves, depths = [], {}
    while n_new_runs := settings.runs_to_add(list(depths.values())):
        runs = list(range(len(depths), len(depths) + n_new_runs))
        frontier = sets.withColumn("run", explode(lit(runs))).withColumn(
            "path", col("run").cast("long")
        )
        for level in count(1):
            depths |= dict.fromkeys(runs, level)
            bucketed = stages.keep(
                _bucket_by_path(_extend_paths(frontier, settings.threshold), settings)
            )
            leaves.append(bucketed.filter("is_leaf"))
            non_leaves = bucketed.filter("NOT is_leaf").select(
                "doc_id", "digest", "run", "path"
            )
            runs = non_leaves.agg(collect_set("run")).first()[0]
            if not runs:
                break
            if level == 1:
                active_sets = stages.keep(
                    sets.join(non_leaves, ["doc_id", "digest"], "left_semi")
                )
            frontier = non_leaves.join(active_sets, ["doc_id", "digest"])
    return reduce(DataFrame.union, leaves)


def _extend_paths(frontier: DataFrame, threshold: float) -> DataFrame:
    """Extend each path with the set's tokens at the sketch positions sampled for that path."""
    n_draws = floor(1 / threshold + xxhash64("path") / 2.0**64 + 0.5).cast("int")
    exploded = frontier.withColumn("draw", explode(sequence(lit(1), n_draws)))
    token = get("sketch", pmod(xxhash64("path", "draw"), lit(SKETCH_SIZE)).cast("int"))
    path = xxhash64("path", "draw", token)
    return exploded.select(
        "doc_id", "digest", "words", "projection", "run", path.alias("path")
    )


def _bucket_by_path(df: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Bucket rows by path, drop singleton buckets, and add each bucket's ``blocks`` count and ``is_leaf`` flag.

    The variance of a random projection estimates one minus the mean similarity within a bucket. When that
    similarity is near the threshold, splitting would replicate the bucket instead of partitioning it.
    """
    size = F.count("*")
    is_leaf = (size <= settings.bucket_size) | (
        1 - var_pop("projection") >= 0.75 * settings.threshold
    )
    blocks = least(
        size,
        ceil(greatest(size / settings.tile_sets, F.sum("words") / settings.tile_words)),
    )
    buckets = df.groupBy("path").agg(
        size.alias("size"), is_leaf.alias("is_leaf"), blocks.cast("int").alias("blocks")
    )
    return join_on(
        df.drop("words", "projection"),
        buckets.filter("size > 1").drop("size"),
        ["path"],
    )


def _build_tiles(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per set and tile (a pair of blocks in a bucket), with its ``earlier`` buckets and its ``side``."""
    sorted_buckets = sort_array(collect_list(struct("path", "blocks")))
    assignments = leaves.groupBy("doc_id", "digest").agg(sorted_buckets.alias("all"))
    exploded = assignments.join(sets, ["doc_id", "digest"]).select(
        "*", posexplode("all").alias("index", "leaf")
    )
    exploded = exploded.withColumn(
        "other", explode(sequence(lit(0), col("leaf.blocks") - 1))
    )
    own_block = pmod(F.hash("doc_id", "digest"), col("leaf.blocks"))
    other_block = col("other")
    return exploded.select(
        xxhash64(
            "leaf.path", least(own_block, other_block), greatest(own_block, other_block)
        ).alias("tile"),
        signum(own_block - other_block).cast("int").alias("side"),
        F.slice("all.path", 1, col("index")).alias("earlier"),
        *("doc_id", "digest", "copies", "sketch"),
    )


def _hash_shingles(
    words: batches.TokenizedBlock, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the row index of its text."""
    is_shingle_start = words.opens_window(size) | (words.positions == 0)
    return (
        batches.hash_ngrams(words.hashes(), words.rows, size)[is_shingle_start],
        words.rows[is_shingle_start],
    )


def _compute_sketches(size: int, block: pa.RecordBatch) -> list:
    words = batches.TokenizedBlock(
        block["text"], batches.NON_WHITESPACE_MASK, lower=True
    )
    shingles, rows = _hash_shingles(words, size)
    nonempty_rows = np.flatnonzero(words.counts)
    starts = np.searchsorted(rows, nonempty_rows)
    permutations = batches.mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | 1
    minhashes = batches.mix64(
        np.stack(
            [np.minimum.reduceat(shingles * factor, starts) for factor in permutations],
            axis=1,
        )
    )
    tokens = minhashes.astype(np.int32)
    content = [
        hashlib.blake2b(shingles[a:b], digest_size=16).digest()
        for a, b in pairwise([*starts, len(rows)])
    ]
    # The tokens are uniform over all 32-bit integers, so the scaled sum has variance 1.
    projection = tokens.sum(axis=1) / 2**31 * math.sqrt(3 / SKETCH_SIZE)
    sketch = batches.to_list_array(
        tokens.ravel(), np.full(len(nonempty_rows), SKETCH_SIZE)
    )
    doc_keys = block.select(["doc_id", "digest"]).take(nonempty_rows)
    return [*doc_keys.columns, content, words.counts[nonempty_rows], sketch, projection]


def _count_intersections(items: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for ``size`` sets; the diagonal holds the set sizes."""
    entries, _ = batches.value_counts(
        np.unique(items, return_inverse=True)[1] * size + rows
    )
    items, rows = np.divmod(entries, size)
    sizes = np.bincount(rows, minlength=size)
    is_shared = np.bincount(items) > 1
    rows = rows[is_shared[items]]
    items = (np.cumsum(is_shared) - 1)[items[is_shared[items]]]
    counts = np.zeros((size, size), np.int32)
    width = max(1, MAX_MATRIX_CELLS // size)
    for start in range(0, is_shared.sum(), width):
        chunk = slice(*np.searchsorted(items, [start, start + width]))
        incidence = np.zeros((size, items[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], items[chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(counts, sizes)
    return counts


def _tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs assigned to this tile: those that span its two blocks and share no earlier bucket."""
    side = tile["side"].to_numpy()
    earlier = tile["earlier"]
    rows = np.repeat(np.arange(len(side)), earlier.value_lengths())
    mask = (side[:, None] == -side) & (
        _count_intersections(earlier.flatten().to_numpy(), rows, len(side)) == 0
    )
    np.fill_diagonal(mask, False)
    return mask


def _filter_by_sketch_similarity(least_agreement: int, tile: pa.RecordBatch) -> list:
    """Keep the rows of a tile with a sufficiently similar sketch match, so text is fetched only for candidates."""
    agreement = np.zeros((len(tile), len(tile)), np.uint8)
    tokens = np.ascontiguousarray(batches.to_matrix(tile["sketch"]).T)
    for chunk in np.array_split(
        tokens,
        min(SKETCH_SIZE, math.ceil(agreement.size * SKETCH_SIZE / MAX_MATRIX_CELLS)),
    ):
        agreement += (chunk[:, :, None] == chunk[:, None, :]).sum(
            axis=0, dtype=np.uint8
        )
    is_candidate = agreement >= least_agreement
    np.fill_diagonal(is_candidate, False)
    if not is_candidate.any():
        return [[]]
    return (
        tile.drop_columns("sketch")
        .filter((is_candidate & _tile_pair_mask(tile)).any(axis=1))
        .columns
    )


def _verify_links(settings: SimilarityJoinSettings, tile: pa.RecordBatch) -> list:
    """Verify a tile's candidate pairs using exact Jaccard similarity.

    For each linked set, return the number of linked documents and the minimum id in its component within the tile.
    """
    tile = tile.sort_by("doc_id")
    hashes = []
    rows = []
    for block in batches.iter_block_slices(tile["text"]):
        shingles = _hash_shingles(
            batches.TokenizedBlock(
                tile["text"][block], batches.NON_WHITESPACE_MASK, lower=True
            ),
            settings.shingle_words,
        )
        hashes.append(shingles[0])
        rows.append(shingles[1] + block.start)
    intersections = _count_intersections(
        np.concatenate(hashes), np.concatenate(rows), len(tile)
    )
    sizes = intersections.diagonal()
    is_similar = (
        intersections / (sizes[:, None] + sizes - intersections) >= settings.threshold
    )
    link_counts = np.einsum(
        "ij,j->i", is_similar & _tile_pair_mask(tile), tile["copies"].to_numpy()
    )
    linked_rows = np.flatnonzero(link_counts)
    roots = tile["doc_id"].take(_label_components(is_similar)[linked_rows])
    return [
        tile["doc_id"].take(linked_rows),
        tile["digest"].take(linked_rows),
        link_counts[linked_rows],
        roots,
    ]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the minimum node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
