"""Substring deduplication: remove spans that repeat an earlier document, using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so any repeat of a full window contains one of the
earlier text's blocks. Only those fixed blocks are indexed, and every rolling block of every text probes the index.
Each hit and each block it matched is then extended left and right to every window that contains it. Matching windows
are merged into maximal repeated spans.

Hits are never joined pairwise with blocks. Both the index and the extensions are first aggregated to the earliest
document per hash, so a span found in a third of the corpus costs no more per occurrence than any other.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
)

from quayside.errors import ConfigurationError
from quayside.llm import batches
from quayside.llm.lookups import bit_mask
from quayside.llm.stages import StageStore, select_keyed_texts, keep, join_results

RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long, repeats array<struct<first_word: long, n_words: long>>
"""


def remove_repeated_substrings(
    docs: DataFrame, window: int = 13, sweeps: int = 3
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words``, ``n_removed`` and the removed ``repeats`` per row.

    Words are split on whitespace and compared verbatim using 128-bit fingerprints. A word is removed if it is part of
    ``window`` consecutive words that also occur in a document with a smaller id. All windows are matched against the
    original input. A span is removed along with its trailing whitespace; all other characters are preserved.

    The probes are shuffled in ``sweeps`` sequential passes. More passes use less local disk but scan the texts more
    often; the result is the same.

    A null text stays null and has no words. Rows with a null id are excluded from matching and keep their text. Rows
    with the same id are not deduplicated against each other, so duplicate rows get the same result.
    """
    if window < 1 or sweeps < 1:
        raise ConfigurationError(
            "the window and the number of sweeps must be at least 1"
        )
    texts = select_keyed_texts(docs)
    block = (window + 1) // 2
    with StageStore(docs.sparkSession) as stages:
        anchored = texts.join(_find_anchors(texts, block, sweeps, stages), "doc_id")
        schema = "doc_id long, digest int, start int, high long, low long, from_hit boolean, from_block boolean"
        extensions = stages.keep(
            batches.map_blocks(
                anchored, partial(_extend_anchors, block, window), schema
            )
        )
        shards = [
            extensions.filter(pmod("high", lit(sweeps)) == sweep)
            for sweep in range(sweeps)
        ]
        duplicates = reduce(
            DataFrame.union,
            [stages.keep(_filter_matching_extensions(shard)) for shard in shards],
        )
        start_bitmaps = keep(_pack_bitmaps(duplicates, "doc_id", "digest"))
    joined = join_results(docs.select("doc_id", "text"), start_bitmaps).select(
        "doc.*", "starts"
    )
    return batches.map_blocks(
        joined, partial(_remove_repeated_spans, window), RESULT_SCHEMA
    )


def _find_anchors(
    texts: DataFrame, block: int, sweeps: int, output_store: StageStore
) -> DataFrame:
    """Return anchor bitmaps by ``doc_id``: bit ``2 * start`` for a probe hit, ``2 * start + 1`` for a matched block."""
    texts = texts.drop("digest")
    schema = "doc_id long, start int, anchor long"
    with StageStore(texts.sparkSession) as stages:
        blocks = stages.keep(
            batches.map_blocks(texts, partial(_hash_fixed_blocks, block), schema)
        )
        index = stages.keep(
            blocks.groupBy(col("anchor").alias("indexed")).agg(
                F.min("doc_id").alias("earliest")
            )
        )
        is_hit = (col("anchor") == col("indexed")) & (col("earliest") < col("doc_id"))
        hits_by_sweep = []
        for sweep in range(sweeps):
            probes = batches.map_blocks(
                texts, partial(_hash_rolling_blocks, block, sweep, sweeps), schema
            )
            index_shard = index.filter(pmod("indexed", lit(sweeps)) == sweep)
            hits_by_sweep.append(
                stages.keep(probes.join(index_shard, is_hit, "left_semi"))
            )
        hits = reduce(DataFrame.union, hits_by_sweep)
        latest_hits = hits.groupBy(col("anchor").alias("hit")).agg(
            F.max("doc_id").alias("latest")
        )
        has_later_hit = col("anchor").eqNullSafe(col("hit")) & (
            col("doc_id") < col("latest")
        )
        matched_blocks = blocks.join(
            latest_hits, has_later_hit, "left_semi"
        ).selectExpr("doc_id", "2 * start + 1")
        return output_store.keep(
            _pack_bitmaps(
                hits.selectExpr("doc_id", "2 * start AS start").union(matched_blocks),
                "doc_id",
            )
        )


def _pack_bitmaps(rows: DataFrame, *keys: str) -> DataFrame:
    """Pack each document's start positions into ``starts``, a sparse bitmap of 64-bit pages.

    A document's rows are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    """
    pages = rows.repartition(*keys).groupBy(*keys, shiftright("start", 6).alias("page"))
    pages = pages.agg(bit_or(bit_mask(col("start"))).alias("bits"))
    return pages.groupBy(*keys).agg(
        collect_list(struct("page", "bits")).alias("starts")
    )


def _unpack_bitmaps(bitmaps: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position of every set bit."""
    pages, bits = (column.to_numpy() for column in bitmaps.flatten().flatten())
    page, bit = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    return (
        np.repeat(np.arange(len(bitmaps)), bitmaps.value_lengths().fill_null(0))[page],
        64 * pages[page] + bit,
    )


def _filter_matching_extensions(extensions: DataFrame) -> DataFrame:
    """Return the hit extensions whose fingerprint matches a block extension in an earlier document."""
    sources = (
        extensions.filter("from_block")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("earliest"))
    )
    join_condition = expr(
        "hit.high <=> source.high AND hit.low <=> source.low AND earliest < doc_id"
    )
    hits = (
        extensions.filter("from_hit")
        .alias("hit")
        .join(sources.alias("source"), join_condition, "left_semi")
    )
    return hits.select("doc_id", "digest", "start")


def _hash_fixed_blocks(block: int, rows: pa.RecordBatch) -> list:
    words = batches.TokenizedBlock(rows["text"], batches.NON_WHITESPACE_MASK)
    anchors = batches.hash_ngrams(words.hashes(), words.rows, block).view(np.int64)
    indices = np.flatnonzero(words.opens_window(block) & (words.positions % block == 0))
    return [
        rows["doc_id"].to_numpy()[words.rows[indices]],
        words.positions[indices],
        anchors[indices],
    ]


def _hash_rolling_blocks(
    block: int, sweep: int, sweeps: int, rows: pa.RecordBatch
) -> list:
    words = batches.TokenizedBlock(rows["text"], batches.NON_WHITESPACE_MASK)
    anchors = batches.hash_ngrams(words.hashes(), words.rows, block).view(np.int64)
    indices = np.flatnonzero(words.opens_window(block) & (anchors % sweeps == sweep))
    return [
        rows["doc_id"].to_numpy()[words.rows[indices]],
        words.positions[indices],
        anchors[indices],
    ]


def _extend_anchors(block: int, window: int, rows: pa.RecordBatch) -> list:
    """Fingerprint every window that contains one of its text's anchors."""
    words = batches.TokenizedBlock(rows["text"], batches.NON_WHITESPACE_MASK)
    hashes, (anchor_rows, bit_positions) = words.hashes(), _unpack_bitmaps(
        rows["starts"]
    )
    starts, is_block = np.divmod(bit_positions, 2)

    def mark_window_starts(anchor_mask: np.ndarray) -> np.ndarray:
        # Texts with the same id share anchors, so some anchors may be out of bounds for this text.
        anchor_mask &= starts < words.counts[anchor_rows]
        indices = words.first[anchor_rows[anchor_mask]] + starts[anchor_mask]
        leftmost = indices - np.minimum(starts[anchor_mask], window - block)
        return batches.interval_mask(
            leftmost, indices + 1, len(words)
        ) & words.opens_window(window)

    from_hit = mark_window_starts(is_block == 0)
    from_block = mark_window_starts(is_block == 1)
    indices = np.flatnonzero(from_hit | from_block)
    hash_halves = [
        batches.hash_ngrams(hashes, words.rows, window, base)[indices].view(np.int64)
        for base in batches.MIX_MULTIPLIERS
    ]
    doc_keys = [
        rows[name].to_numpy()[words.rows[indices]] for name in ("doc_id", "digest")
    ]
    return [
        *doc_keys,
        words.positions[indices],
        *hash_halves,
        from_hit[indices],
        from_block[indices],
    ]


def _remove_repeated_spans(window: int, rows: pa.RecordBatch) -> list:
    words, (window_rows, starts) = batches.TokenizedBlock(
        rows["text"], batches.NON_WHITESPACE_MASK
    ), _unpack_bitmaps(rows["starts"])
    indices = words.first[window_rows] + starts
    is_removed = batches.interval_mask(indices, indices + window, len(words))
    first, last = words.runs(is_removed)
    span_rows = words.rows[first]
    span_counts = np.bincount(span_rows, minlength=len(rows))

    # Each retained segment runs from the start of a text or end of a removed span to the next span or end of the text.
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[last + 1],
        words.origins[span_rows + 1] - 1,
    )
    segment_starts = np.sort(np.append(words.origins[:-1], span_ends))
    segment_ends = np.sort(np.append(words.origins[1:] - 1, words.starts[first]))
    segments = [
        words.data[start:end] for start, end in zip(segment_starts, segment_ends)
    ]
    cleaned = [
        b"".join(segments[start:end])
        for start, end in pairwise(batches.counts_to_offsets(span_counts + 1))
    ]
    texts = pa.array(cleaned, pa.string(), mask=rows["text"].is_null())

    repeats = pa.StructArray.from_arrays(
        [words.positions[first], last - first + 1], ["first_word", "n_words"]
    )
    n_removed = np.bincount(words.rows[is_removed], minlength=len(rows))
    return [
        rows["doc_id"],
        texts,
        words.counts,
        n_removed,
        batches.to_list_array(repeats, span_counts),
    ]
