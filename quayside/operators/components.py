"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
logarithmically rather than linearly with path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from quayside.operators.keys import join_on
from quayside.scratch import Scratch, keep


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by its smallest node. That node itself is omitted.

    ``edges_df`` has two columns of the same orderable type. Edge direction and duplicate edges are ignored.
    """
    src, dst = edges_df.columns
    edges = edges_df.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    with Scratch(edges_df.sparkSession) as scratch:
        edges = scratch.keep(edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return keep(edges.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_on(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_on(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either exactly one outgoing edge or only incoming edges, but never both kinds."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("is_low", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum(1 - col("is_low")) + F.max("is_low")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
