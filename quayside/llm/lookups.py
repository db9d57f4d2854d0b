"""Bounded-size lookup tables that column expressions can index. They are passed to tasks as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quayside.llm.stages import StageStore

BITS_PER_ID = 32
MAX_BITMAP_BITS = 1 << 28


def build_dense_array(entries: DataFrame, stages: StageStore) -> Column:
    """Build an array with each entry's ``value`` at its ``index`` and zeros elsewhere. Callers must bound the indices."""
    zero = lit(0).cast(entries.schema["value"].dataType)

    def pad_with_zeros(entry: Column, position: Column) -> Column:
        previous_index = coalesce(get("entries", position - 1)["index"], lit(-1))
        return concat(
            array_repeat(zero, entry["index"] - previous_index - 1),
            array(entry["value"]),
        )

    sorted_entries = entries.agg(
        sort_array(collect_list(struct("index", "value"))).alias("entries")
    )
    return stages.keep(
        sorted_entries.select(
            flatten(transform("entries", pad_with_zeros)).alias("values")
        )
    ).scalar()


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the lowest six bits of ``bit_index``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def fetch_texts(keys_df: DataFrame, texts: DataFrame, stages: StageStore) -> DataFrame:
    """Join the materialised ``keys_df`` to the few texts it references, on ``doc_id`` and any other shared columns.

    A plain join would shuffle every text once ``keys_df`` is too large to broadcast. Instead, a bitmap of its hashed ids
    (at most 32 MiB) first filters out most non-matching texts. The filter has no false negatives, so a saturated bitmap
    only affects performance.
    """
    n_bits = min(MAX_BITMAP_BITS, BITS_PER_ID * (keys_df.count() + 1))
    bit_index = pmod(xxhash64(col("doc_id").cast("long")), lit(n_bits))
    word_index = shiftright(bit_index, 6).cast("int")
    bitmap = build_dense_array(
        keys_df.groupBy(word_index.alias("index")).agg(
            bit_or(bit_mask(bit_index)).alias("value")
        ),
        stages,
    )
    candidate_texts = texts.filter(
        get(bitmap, word_index).bitwiseAND(bit_mask(bit_index)) != 0
    )
    return candidate_texts.join(
        keys_df.hint("merge"),
        [name for name in texts.columns if name in keys_df.columns],
    )
