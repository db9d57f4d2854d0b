"""Single-linkage clustering of nearby points without pairwise comparisons.

Two points in the same ``plane`` are linked if their integer coordinates ``x`` and ``y`` each differ by at most a
tolerance. On a grid sized to that tolerance, all points in a cell are linked to each other, and any other link leads
to one of the eight adjacent cells. It is therefore enough to check whether each pair of adjacent cells is linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quayside.functions.numbers import floor_div
from quayside.operators.components import connected_components
from quayside.operators.keys import join_on
from quayside.scratch import keep

_CELLS_PER_TILE = 63
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))


def cluster_points(points: DataFrame, tolerance: int) -> DataFrame:
    """Add a ``cluster`` id shared by transitively linked points. Most isolated points are dropped."""
    cell_width = tolerance + 1
    candidates = keep(
        _drop_isolated_points(points, tolerance, cell_width * _CELLS_PER_TILE)
    )
    points_with_cell = candidates.withColumn("node", _grid_cell(cell_width))
    components = connected_components(_find_linked_cells(points_with_cell, tolerance))
    clustered_points = join_on(points_with_cell, components, ["node"], "left")
    return clustered_points.select(
        *points.columns, coalesce("component", "node").alias("cluster")
    )


def _grid_cell(width: int) -> Column:
    return struct(
        "plane",
        floor_div(col("x"), width).alias("column"),
        floor_div(col("y"), width).alias("row"),
    )


def _drop_isolated_points(
    points: DataFrame, tolerance: int, tile_width: int
) -> DataFrame:
    """Drop points that are guaranteed to have no link, which in sparse data is nearly all of them.

    A point is safe to drop if it is far from the edges of a large tile, and no two points in that tile lie in the
    same or adjacent grid columns. A tile's occupied columns fit in a 64-bit mask.
    """

    def is_near_edge(axis: str) -> Column:
        return pmod(col(axis) + tolerance, lit(tile_width)) < 2 * tolerance

    column_index = pmod(floor_div(col("x"), tolerance + 1), lit(_CELLS_PER_TILE)).cast(
        "int"
    )
    column_mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), column_index)
    )
    is_dense = (count("*") > bit_count(column_mask)) | (
        column_mask.bitwiseAND(shiftright(column_mask, 1)) != 0
    )
    tiled_points = points.withColumn("_tile", xxhash64(_grid_cell(tile_width)))
    dense_tiles = (
        tiled_points.groupBy("_tile")
        .agg(is_dense.alias("_is_crowded"))
        .filter("_is_crowded")
    )
    candidates = join_on(tiled_points, dense_tiles, ["_tile"], "left").filter(
        col("_is_crowded") | is_near_edge("x") | is_near_edge("y")
    )
    return candidates.select(points.columns)


def _find_linked_cells(points_with_cell: DataFrame, tolerance: int) -> DataFrame:
    """Return the pairs of adjacent cells connected by at least one link.

    Coordinates are oriented to increase across the cell boundary. A link then exists if neither coordinate of a
    far-side point exceeds that of a near-side point plus the tolerance, which one sweep along the first coordinate
    detects. Each sweep has at most one row per coordinate value of the two cells, regardless of their point count.
    """

    def offset_cell(steps: Column) -> Column:
        column = col("node.column") + steps * col("dx")
        row = col("node.row") + steps * col("dy")
        return struct("plane", column.alias("column"), row.alias("row"))

    boundary_sides = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy"), lit(is_far).alias("is_far"))
        for dx, dy in _DIRECTIONS
        for is_far in (0, 1)
    ]
    is_far = col("is_far")
    margin = (1 - is_far) * tolerance
    sweep_x = col("dx") * col("x") + margin
    sweep_y = col("dy") * col("y") + margin
    sweep_df = (
        points_with_cell.select(
            "node", "plane", "x", "y", inline(array(*boundary_sides))
        )
        .groupBy(
            offset_cell(-is_far).alias("near"),
            offset_cell(1 - is_far).alias("far"),
            sweep_x.alias("across"),
        )
        .agg(
            F.max(when(is_far == 0, sweep_y)).alias("reach"),
            F.min(when(is_far == 1, sweep_y)).alias("target"),
        )
    )
    running_min_target = F.min("target").over(
        Window.partitionBy("near", "far").orderBy("across")
    )
    return (
        sweep_df.withColumn("target", running_min_target)
        .filter("target <= reach")
        .select("near", "far")
    )
