"""Array helpers for tasks that work on Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from quayside.frames import get_parallelism

# Texts are processed in blocks of about this size. This bounds task memory regardless of Spark's batch size
# and keeps each block's arrays in the CPU cache.
BLOCK_BYTES = 1 << 18
ROW_OVERHEAD_BYTES = 64

# Lookup tables marking which bytes belong to a word, one for each word definition in ``quayside.llm.words``.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALNUM_MASK = bytes(bytes([byte]).isalnum() or byte >= 128 for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + step * np.arange(counts.sum())


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    counts = (ends - starts + 7) >> 3
    offsets = concat_ranges(starts, counts, 8)
    remaining = (np.repeat(ends, counts) - offsets).view(np.uint64)
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)[offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return mix64(
        np.add.reduceat(
            mix64(chunks + remaining * GOLDEN_RATIO_64), np.cumsum(counts) - counts
        )
    )


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, size: int, base: np.uint64 = GOLDEN_RATIO_64
) -> np.ndarray:
    """Hash the n-gram of ``size`` tokens starting at each token, truncated at the end of its row."""
    if not len(hashes):
        return hashes
    positions = np.arange(len(hashes)) + rows * (size - 1)
    padded = np.zeros(positions[-1] + size, np.uint64)
    padded[positions] = hashes
    ngram_hashes = np.zeros(positions[-1] + 1, np.uint64)
    for offset in range(size):
        ngram_hashes *= base
        ngram_hashes += padded[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes[positions])


class TokenizedBlock:
    """A block of texts tokenized into words, which are indexed across the whole block.

    Word ``i`` is ``data[starts[i]:ends[i]]``, at position ``positions[i]`` in text ``rows[i]``. Text ``t`` starts
    at byte offset ``origins[t]`` and has ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, kind: bytes, lower: bool = False):
        encoded_texts = encode_utf8(texts)
        joined = b" ".join([*encoded_texts, b""])
        self.data = joined.lower() if lower else joined
        self.origins = counts_to_offsets([len(text) + 1 for text in encoded_texts])
        self.inside = np.frombuffer(joined.translate(kind), bool)
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(len(encoded_texts)), self.counts)
        self.positions = np.arange(len(self.rows)) - self.first[self.rows]

    def __len__(self) -> int:
        return len(self.rows)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def opens_window(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``size`` words within their text."""
        return self.positions + size <= self.counts[self.rows]

    def spelled(self) -> tuple[bytes, np.ndarray]:
        """Return all words as bytes, each followed by one space, and their start offsets plus the final end offset."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self.inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), counts_to_offsets(self.ends - self.starts + 1)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each maximal run of true ``mask`` values within a text."""
        continues_run = mask & np.roll(mask, 1) & (self.positions > 0)
        return np.flatnonzero(mask & ~continues_run), np.flatnonzero(
            mask & ~np.roll(continues_run, -1)
        )


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``BLOCK_BYTES`` each, without splitting any text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: DataType | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one block at a time."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts)]
        )

    return arrow_udf(apply_in_blocks, result_type)(text)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to each block of input rows and build a DataFrame from the columns it returns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch[text_col]):
                yield pa.record_batch(func(batch[block]), schema=arrow_schema)

    return df.mapInArrow(apply_in_blocks, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Like ``applyInArrow`` on an integer key, without the per-group overhead. The caller must bound group sizes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, counts = value_counts(batch[key].to_numpy())
            for value, (start, end) in zip(
                keys.tolist(), pairwise(counts_to_offsets(counts).tolist())
            ):
                yield value, batch[start:end]

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(split_by_key(batches), key=lambda pair: pair[0]):
            columns = func(pa.concat_batches([chunk for _, chunk in group]))
            if len(columns[0]):
                yield pa.record_batch(columns, schema=arrow_schema)

    return (
        df.repartition(get_parallelism(df.sparkSession), key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_per_group, schema)
    )


def distributed_bincount(
    df: DataFrame, assign_bins: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Count the indices returned by ``assign_bins`` into ``size`` bins. Tasks pre-aggregate before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                np.add.at(counts, assign_bins(batch[block]), 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "n": counts[nonzero_bins]})

    totals = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list column whose list lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
