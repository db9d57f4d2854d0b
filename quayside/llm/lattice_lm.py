"""Score texts with a subword unigram language model, marginalising over all segmentations.

Based on Kudo, "Subword Regularization" (ACL 2018). The pieces of an existing vocabulary that match a word form a
lattice, and the forward algorithm sums the probabilities of all its paths in log space. Pieces never span whitespace,
so a text's probability is the product over its words and one end-of-text token, and each distinct word only needs to
be scored once.

The set of pieces is fixed. Their probabilities are initialised from the vocabulary's scores and can be adapted to the
training texts by expectation-maximisation (EM) over the same lattices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, compress, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from quayside.frames import get_parallelism
from quayside.llm import batches
from quayside.llm.stages import StageStore, keep
from quayside.llm.words import NON_WHITESPACE_PATTERN, ascii_lower, tokenize

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
# Weight of the vocabulary's original scores during adaptation, as a total pseudo-count of pieces.
PRIOR_PIECE_COUNT = 10_000
# Maximum number and byte length of the most frequent words to broadcast. These hot keys would skew the join.
FREQUENT_WORDS = 100_000
FREQUENT_WORD_BYTES = 64

# Per-token columns that are summed for each document.
_SCORE_TERMS = ("known", "base", "likelihood")
_PARTIAL_SUMS_TYPE = pa.struct(
    {
        "tokens": pa.int64(),
        **dict.fromkeys(_SCORE_TERMS, pa.float64()),
        "others": pa.list_(pa.string()),
    }
)


class Vocabulary(NamedTuple):
    """Subword pieces as bytes, with their natural log probabilities. A space marks the start of a word.

    The first piece is empty and represents the end-of-text token.
    """

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(
        cls, scores: dict[str, float], end_probability: float = 0.001
    ) -> Vocabulary:
        """Normalise log scores. Missing single bytes get the minimum score so that every word can be segmented."""
        encoded_scores = {
            piece.replace("▁", " ").encode(): score for piece, score in scores.items()
        }
        piece_scores = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)), min(encoded_scores.values())
            )
            | encoded_scores
        )
        logs = np.array(list(piece_scores.values()), float)
        logs += math.log1p(-end_probability) - np.logaddexp.reduce(logs)
        return cls([b"", *piece_scores], np.append(math.log(end_probability), logs))

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load a SentencePiece model. Unigram scores are already log probabilities and are used directly.

        The integer scores of a BPE model are only ranks, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank)
                for rank, piece in enumerate(ranked_pieces, start=1)
            }
        return cls.from_scores(scores)


def score_documents(
    docs: DataFrame, vocabulary: Vocabulary, is_training: Column, adapt_steps: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per document.

    Tokens are the ASCII-lowercased, whitespace-delimited words plus the end-of-text token. ``score`` is the text's
    log10 probability after ``adapt_steps`` EM steps on all rows matching ``is_training``; with zero steps, the
    vocabulary is used unchanged. ``base_score`` is a baseline from a whole-token model with add-one smoothing.
    ``n_known`` counts the document's tokens that occur in the training rows, and ``train_tokens`` is the total number
    of tokens in those rows.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows all count in training but produce
    one output row. Rows with a null or shared id are distinguished by their text.
    """
    spark = docs.sparkSession
    words = tokenize(ascii_lower(col("text")), NON_WHITESPACE_PATTERN)
    tokenized_df = docs.select(
        is_training.alias("training"), concat(words, array(lit(END))).alias("tokens")
    )
    tokens_df = tokenized_df.select("training", explode_outer("tokens").alias("token"))
    with StageStore(spark) as stages:
        counts_df = tokens_df.groupBy("token").agg(
            count("*").alias("seen"), count_if("training").alias("count")
        )
        counts_df = stages.keep(counts_df).repartition(get_parallelism(spark))
        trie, logs = (
            spark.sparkContext.broadcast(_build_trie(vocabulary.pieces)),
            vocabulary.log_probabilities,
        )
        for _ in range(adapt_steps):
            logs = _run_em_step(
                counts_df.where("count > 0"), trie, logs, vocabulary.log_probabilities
            )
        likelihood = batches.map_texts(
            col("token"), partial(_log10_likelihoods, trie, logs), "double"
        )
        lexicon_df = stages.keep(counts_df.withColumn("likelihood", likelihood))
        return keep(_sum_by_document(docs, lexicon_df, stages))


def _sum_by_document(
    docs: DataFrame, lexicon_df: DataFrame, stages: StageStore
) -> DataFrame:
    """Sum token scores per document. Frequent tokens are summed map-side; only the rest are joined to the lexicon."""
    train_tokens, distinct_tokens = lexicon_df.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    base_score = log10((col("count") + 1) / (train_tokens + distinct_tokens + 1))
    lexicon_df = lexicon_df.withColumns(
        {"known": (col("count") > 0).cast("double"), "base": base_score}
    )
    frequent_table = (
        _select_frequent_tokens(lexicon_df)
        .select(col("token").cast("binary"), *_SCORE_TERMS)
        .toArrow()
    )
    token_to_index = {
        token: index for index, token in enumerate(frequent_table["token"].to_pylist())
    }
    frequent = docs.sparkSession.sparkContext.broadcast(
        (token_to_index, np.array([frequent_table[name] for name in _SCORE_TERMS]))
    )

    partial_sums = batches.map_texts(
        col("text"),
        partial(_sum_frequent_tokens, frequent),
        from_arrow_type(_PARTIAL_SUMS_TYPE),
    )
    partial_sums_df = docs.select(
        "doc_id", xxhash64("text").alias("digest"), partial_sums.alias("part")
    )
    partial_sums_df = stages.keep(partial_sums_df.select("doc_id", "digest", "part.*"))
    remaining_df = partial_sums_df.select(
        "doc_id", "digest", explode("others").alias("token")
    ).join(lexicon_df, "token")
    n_copies = count("tokens")
    return (
        partial_sums_df.unionByName(remaining_df, allowMissingColumns=True)
        .groupBy("doc_id", "digest")
        .agg(
            F.max("tokens").alias("n_tokens"),
            (F.sum("known") / n_copies).cast("long").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (F.sum("base") / n_copies).alias("base_score"),
            (F.sum("likelihood") / n_copies).alias("score"),
        )
        .drop("digest")
    )


def _sum_frequent_tokens(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's token count, the summed score terms of its frequent tokens, and its remaining tokens."""
    (token_to_index, score_terms), partial_sums = frequent.value, []
    for text in batches.encode_utf8(texts):
        tokens = [*text.lower().split(), END.encode()]
        indices = np.fromiter(
            map(token_to_index.get, tokens, repeat(-1)), np.intp, len(tokens)
        )
        remaining_tokens = list(compress(tokens, (indices < 0).tolist()))
        partial_sums.append(
            (
                len(tokens),
                *score_terms.take(indices[indices >= 0], axis=1).sum(axis=1),
                remaining_tokens,
            )
        )
    return pa.array(partial_sums, _PARTIAL_SUMS_TYPE)


def _select_frequent_tokens(lexicon_df: DataFrame) -> DataFrame:
    """Select the tokens to broadcast, using a histogram of a few hundred buckets to avoid ranking the words."""
    short_df = lexicon_df.where(octet_length("token") <= FREQUENT_WORD_BYTES)
    bucket = floor(log2("seen") * 4)
    histogram = sorted(short_df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(word_count for _, word_count in histogram)
    return short_df.where(
        bucket.isin(
            [
                value
                for (value, _), total in zip(histogram, running_totals)
                if total <= FREQUENT_WORDS
            ]
        )
    )


def _run_em_step(
    counts_df: DataFrame, trie: Broadcast, logs: np.ndarray, log_prior: np.ndarray
) -> np.ndarray:
    """Run one EM step and return the new log probabilities. Only one count per piece is collected to the driver."""

    def compute_expected_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(logs))
        for batch in record_batches:
            for block in batches.iter_block_slices(batch["token"]):
                piece_counts += _Lattice(batch["token"][block], trie.value, logs).uses(
                    batch["count"][block].to_numpy()
                )
        piece_ids = np.flatnonzero(piece_counts)
        yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})

    expected_counts = (
        counts_df.mapInArrow(compute_expected_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    piece_counts = PRIOR_PIECE_COUNT * np.exp(log_prior)
    piece_counts[expected_counts[0].to_numpy()] += expected_counts[1].to_numpy()
    return np.log(piece_counts / piece_counts.sum())


def _log10_likelihoods(trie: Broadcast, logs: np.ndarray, tokens: pa.Array) -> pa.Array:
    return pa.array(_Lattice(tokens, trie.value, logs).likelihoods() / math.log(10))


def _build_trie(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie as sorted transition keys and the id of the piece each one completes, or -1 if none.

    Keys are encoded as ``256 * node + byte``, and transition ``i`` leads to node ``i + 1``.
    """
    prefixes = {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    node_ids, piece_ids = (
        {item: index for index, item in enumerate(items)}
        for items in (prefixes, pieces)
    )
    transitions = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
    return np.array(transitions), np.array(
        [piece_ids.get(prefix, -1) for prefix in prefixes[1:]]
    )


class _Lattice:
    """Concatenated segmentation lattices for a block of tokens. Each edge is a piece between two byte offsets.

    The lattices are split into segments at every offset that no piece spans. Segments are independent, so the
    recursion is vectorised across them and takes one step per byte of the longest segment.
    """

    def __init__(
        self, tokens: pa.Array, trie: tuple[np.ndarray, np.ndarray], logs: np.ndarray
    ):
        words = [word and b" " + word for word in batches.encode_utf8(tokens)]
        lengths = np.array([len(word) for word in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        token_indices = np.repeat(np.arange(len(words)), lengths)
        self.starts, self.ends, self.pieces = _find_trie_matches(
            data, np.cumsum(lengths)[token_indices], *trie
        )
        self.logs, self.is_end = logs, lengths == 0
        self.is_cut = ~batches.interval_mask(self.starts + 1, self.ends, len(data) + 1)
        self.cuts = np.flatnonzero(self.is_cut)
        self.segments, self.owners = (np.cumsum(self.is_cut) - 1)[
            self.starts
        ], token_indices[self.cuts[:-1]]

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log of the total weight of within-segment paths to each offset and to each edge's source."""
        path_weights = np.append(np.full(len(self.is_cut), -np.inf), 0.0)
        sources = np.where(self.is_cut[sources], -1, sources)
        edge_weights = self.logs[self.pieces]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, end in pairwise(
            batches.counts_to_offsets(np.bincount(depths)).tolist()
        ):
            edges = order[start:end]
            # Edges that start at the same depth never share a target.
            edge_targets = targets[edges]
            path_weights[edge_targets] = np.logaddexp(
                path_weights[edge_targets],
                path_weights[sources[edges]] + edge_weights[edges],
            )
        return path_weights, path_weights[sources]

    def _forward(self) -> tuple[np.ndarray, np.ndarray]:
        path_weights, log_alpha = self._sweep(
            self.starts, self.ends, self.starts - self.cuts[self.segments]
        )
        return path_weights[self.cuts[1:]], log_alpha

    def likelihoods(self) -> np.ndarray:
        """Return the natural log probability of each token."""
        segment_log_probs, _ = self._forward()
        return (
            np.bincount(self.owners, segment_log_probs, len(self.is_end))
            + self.is_end * self.logs[0]
        )

    def uses(self, token_counts: np.ndarray) -> np.ndarray:
        """Return expected piece counts from the forward-backward algorithm, weighted by ``token_counts``."""
        segment_log_probs, log_alpha = self._forward()
        _, log_beta = self._sweep(
            self.ends, self.starts, self.cuts[self.segments + 1] - self.ends
        )
        posteriors = np.exp(
            log_alpha
            + self.logs[self.pieces]
            + log_beta
            - segment_log_probs[self.segments]
        )
        piece_counts = np.bincount(
            self.pieces,
            posteriors * token_counts[self.owners][self.segments],
            len(self.logs),
        )
        piece_counts[0] = token_counts[self.is_end].sum()
        return piece_counts


def _find_trie_matches(
    data: np.ndarray, limits: np.ndarray, transitions: np.ndarray, piece_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end and piece id of each match ending by ``limits[start]``, searching all offsets at once."""
    starts = np.arange(len(data))
    ends = starts
    nodes = np.zeros(len(data), np.int64)
    matches = [[starts[:0]] * 3]
    while len(starts):
        keys = 256 * nodes + data[ends]
        indices = np.searchsorted(transitions, keys).clip(max=len(transitions) - 1)
        is_active = transitions[indices] == keys
        ends = ends + 1
        is_match = is_active & (piece_ids[indices] >= 0)
        matches.append([starts[is_match], ends[is_match], piece_ids[indices[is_match]]])
        is_active &= ends < limits[starts]
        starts = starts[is_active]
        ends = ends[is_active]
        nodes = indices[is_active] + 1
    return [np.concatenate(column) for column in zip(*matches)]
