"""PageRank over weighted edges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit, posexplode

from quayside.operators.keys import join_on
from quayside.scratch import Scratch, keep

# Scores are materialized and checked for convergence once per stage.
ITERATIONS_PER_STAGE = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the ``score`` of each ``node`` in ``edges`` (``source``, ``target``, ``weight``). Scores sum to 1.

    Iteration stops when the total absolute change in scores over a stage is below ``tolerance``. The teleport term
    is held constant within a stage, so its iterations need no global aggregates and run as one job.
    """
    with Scratch(edges.sparkSession) as scratch:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
        transitions = scratch.keep(
            join_on(edges, out_weights, ["source"]).selectExpr(
                "source AS node", "target", "weight / outgoing AS share"
            )
        )
        endpoints = edges.select(
            posexplode(array("source", "target")).alias("end", "node")
        )
        nodes = endpoints.groupBy("node").agg(
            bool_or(col("end") == 0).alias("has_links")
        )
        state = scratch.keep(nodes.withColumns({"score": lit(1.0), "before": lit(0.0)}))
        # Each iteration shrinks the error by the damping factor, so this many stages always suffice.
        for stages_left in range(
            math.ceil(math.log(tolerance / 2, damping) / ITERATIONS_PER_STAGE), -1, -1
        ):
            node_count, total_score, non_dangling_score, delta = state.selectExpr(
                "count(*)",
                "sum(score)",
                "sum(IF(has_links, score, 0))",
                "sum(abs(score - before))",
            ).first()
            scores = state.select(
                "node", "has_links", (col("score") / total_score).alias("score")
            )
            if not node_count or delta < tolerance or not stages_left:
                break
            state = scratch.keep(
                _run_stage(
                    scores,
                    transitions,
                    damping,
                    jump=(1 - damping * non_dangling_score / total_score) / node_count,
                )
            )
        return keep(scores.select("node", "score"))


def _run_stage(
    initial_scores: DataFrame, transitions: DataFrame, damping: float, jump: float
) -> DataFrame:
    scores = initial_scores.select("node", "score")
    for _ in range(ITERATIONS_PER_STAGE):
        edge_contributions = transitions.join(scores, "node").select(
            "target", damping * col("score") * col("share")
        )
        contributions = initial_scores.select("node", lit(jump).alias("score")).union(
            edge_contributions
        )
        scores = contributions.groupBy("node").agg(F.sum("score").alias("score"))
    return scores.join(initial_scores.withColumnRenamed("score", "before"), "node")
