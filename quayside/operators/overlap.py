"""Find owners that share items. ``owner_items`` has one row per distinct ``item`` and ``owner``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayside.operators.components import connected_components
from quayside.operators.keys import join_on
from quayside.scratch import keep

_OWNERS_PER_BLOCK = 256


def count_shared_items(owner_items: DataFrame) -> DataFrame:
    """Count the ``shared`` items of each pair ``owner_a`` < ``owner_b`` that has at least one in common.

    To avoid generating pairs per item, items with the same owner set are first grouped by a 128-bit signature of
    that set. A million items with the same two owners therefore produce one pair with a weight of one million. Every
    pair generated from a set appears in the result, and large sets are split into blocks to spread them across tasks.
    """
    signature = [
        bit_xor(xxhash64(lit(seed), "owner")).alias(f"lane_{seed}") for seed in (0, 1)
    ]
    owner_sets = (
        owner_items.groupBy("item")
        .agg(count("*").alias("owners"), *signature)
        .filter("owners > 1")
        .groupBy("owners", "lane_0", "lane_1")
        .agg(F.min("item").alias("item"), count("*").alias("weight"))
        .select(
            "item", "weight", ceil(col("owners") / _OWNERS_PER_BLOCK).alias("blocks")
        )
    )
    members = keep(join_on(owner_items, owner_sets, ["item"]))
    replicated_df = members.select(
        "item",
        "weight",
        col("owner").alias("owner_a"),
        explode(sequence(lit(1), "blocks")).alias("block"),
    )
    salt = pmod(xxhash64("owner"), "blocks") + 1
    salted_df = members.select(
        "item", col("owner").alias("owner_b"), salt.alias("block")
    )
    return (
        replicated_df.join(salted_df, ["item", "block"])
        .filter("owner_a < owner_b")
        .groupBy("owner_a", "owner_b")
        .agg(F.sum("weight").alias("shared"))
    )


def find_owner_components(owner_items: DataFrame) -> DataFrame:
    """Map each ``owner`` to its ``group``, the minimum owner reachable through shared items, omitting self-mappings.

    Linking each item's owners to their minimum yields the same connected components as linking them pairwise.
    """
    item_stats = owner_items.groupBy("item").agg(
        F.min("owner").alias("least"), count("*").alias("owners")
    )
    edges = join_on(owner_items, item_stats.filter("owners > 1"), ["item"]).select(
        "owner", "least"
    )
    return connected_components(edges).toDF("owner", "group")
