"""Radius joins on planar coordinates.

A distance predicate alone would be planned as a nested loop join. These joins use a grid index instead: one side is
assigned to its own cell, the other is replicated to every cell its search area overlaps, and an equi-join on the cell
finds the candidates. Cells are twice as wide as the radius, so each row is replicated four times (three in a
self-join), compared with nine for the usual 3x3 neighbourhood.

Each join first counts the rows per cell so that `salted_join` can split skewed cells. Inputs are therefore scanned
more than once and should be stored or materialized. Coordinates are in the `east` and `north` columns; rows without
finite coordinates never match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.geometry import (
    POSITION_COLUMNS,
    DistanceMetric,
    cell_index,
    explode_cell_range,
    finite_or_null,
)
from nearcell.operators.grid import explode_to_adjacent_cells
from nearcell.operators.skew import BLOCK_ROWS, salted_join, find_skewed_keys
from nearcell.rules import RADIUS_M

NEARBY_PREFIX = "nearby_"

# Internal cell index columns, named to avoid collisions with cell columns in the inputs.
_GRID_COLUMNS = ("_x", "_y")

# Widen the search radius by this factor so that rounding errors cannot drop a match on the boundary.
SEARCH_RADIUS_MARGIN = 1 + 1e-9


def clique_cell_size(radius: float) -> float:
    """Return a cell width that guarantees any two points in the same cell are within `radius`."""
    return radius / math.sqrt(2) / SEARCH_RADIUS_MARGIN


def nearby_offset() -> tuple[Column, Column]:
    """Return the east and north offsets between the two positions in a joined row."""
    return F.col("east") - F.col("nearby_east"), F.col("north") - F.col("nearby_north")


def add_nearby_prefix(table: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column except those in `keep` with `nearby_`."""
    return table.toDF(
        *(name if name in keep else NEARBY_PREFIX + name for name in table.columns)
    )


def radius_join(
    points: DataFrame,
    targets: DataFrame,
    radius: float = RADIUS_M,
    by: Sequence[str] = (),
    metric: DistanceMetric = DistanceMetric.EUCLIDEAN,
    block_rows: int | None = BLOCK_ROWS,
) -> DataFrame:
    """Join each point to every target at most `radius` away that has the same values in the `by` columns.

    The result has the point's columns, the target's other columns prefixed with `nearby_`, and `distance_m`.
    `targets` is replicated, so it should be the smaller side. Pass `block_rows=None` to skip skew detection for
    inputs that cannot have skewed cells.
    """
    candidates = _join_candidates(
        points, targets, radius, by, block_rows, westward_only=False
    )
    return _filter_by_distance(candidates, radius, metric)


def find_pairs_within_radius(
    points: DataFrame,
    radius: float = RADIUS_M,
    by: Sequence[str] = (),
    metric: DistanceMetric = DistanceMetric.EUCLIDEAN,
    block_rows: int | None = BLOCK_ROWS,
    order: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Return each pair of points at most `radius` apart exactly once, with the smaller `id` first.

    `id` must be unique within each `by` group. The result has the same columns as `radius_join`. `order` maps an id
    column name to the sort key used to compare ids.
    """
    is_ordered = order("id") < order("nearby_id")
    tie_breaker = F.col("id") < F.col("nearby_id")
    is_west_first = (F.col("east") < F.col("nearby_east")) | (
        (F.col("east") == F.col("nearby_east")) & tie_breaker
    )
    candidates = _join_candidates(
        points, points, radius, by, block_rows, westward_only=True
    ).filter(is_west_first)
    point_columns = [name for name in points.columns if name not in by]
    swaps = [(name, NEARBY_PREFIX + name) for name in point_columns] + [
        (NEARBY_PREFIX + name, name) for name in point_columns
    ]
    return _filter_by_distance(candidates, radius, metric).select(
        *by,
        *(
            F.when(is_ordered, F.col(name)).otherwise(F.col(other_name)).alias(name)
            for name, other_name in swaps
        ),
        "distance_m",
    )


def _join_candidates(
    points: DataFrame,
    targets: DataFrame,
    radius: float,
    by: Sequence[str],
    block_rows: int | None,
    westward_only: bool,
) -> DataFrame:
    """Join each target to the points in cells overlapping its search box (the western half if `westward_only`)."""
    if not 0 < radius < math.inf:
        raise ValueError(f"the radius must be positive and finite, not {radius}")
    cell_size = 2 * radius
    search_radius = radius * SEARCH_RADIUS_MARGIN
    gridded_points = _assign_grid_cells(points, cell_size)
    gridded_targets = (
        gridded_points if targets is points else _assign_grid_cells(targets, cell_size)
    )
    east = F.col("nearby_east")
    north = F.col("nearby_north")
    replicated = (
        add_nearby_prefix(gridded_targets, keep=[*_GRID_COLUMNS, *by])
        .withColumn(
            "_x",
            explode_cell_range(
                east - search_radius,
                east if westward_only else east + search_radius,
                cell_size,
            ),
        )
        .withColumn(
            "_y",
            explode_cell_range(north - search_radius, north + search_radius, cell_size),
        )
    )
    skewed_cells = (
        None
        if block_rows is None
        else _find_skewed_cells(gridded_points, gridded_targets, by, block_rows)
    )
    salts = _salt(points, ""), _salt(targets, NEARBY_PREFIX)
    return salted_join(
        _add_cell_key(gridded_points),
        _add_cell_key(replicated),
        ["_cell", *by],
        skewed_cells,
        *salts,
        block_rows,
    ).drop("_cell")


def _assign_grid_cells(points: DataFrame, cell_size: float) -> DataFrame:
    valid_points = points.filter(
        finite_or_null("east").isNotNull() & finite_or_null("north").isNotNull()
    )
    return valid_points.withColumns(
        {"_x": cell_index("east", cell_size), "_y": cell_index("north", cell_size)}
    )


def _add_cell_key(table: DataFrame) -> DataFrame:
    """Pack both cell indexes into one join key, which sorts much faster. Only very distant cells can collide."""
    key = F.shiftleft("_x", 32).bitwiseOR(F.col("_y").bitwiseAND(0xFFFFFFFF))
    return table.select(
        *(name for name in table.columns if name not in _GRID_COLUMNS),
        key.alias("_cell"),
    )


def _find_skewed_cells(
    points: DataFrame, targets: DataFrame, by: Sequence[str], block_rows: int
) -> DataFrame | None:
    """Find skewed cells before target replication, then add each one's target count to its whole 3x3 neighbourhood."""
    skewed_cells = find_skewed_keys(points, targets, [*_GRID_COLUMNS, *by], block_rows)
    if skewed_cells is None:
        return None
    grouped_cells = explode_to_adjacent_cells(skewed_cells, _GRID_COLUMNS).groupBy(
        *_GRID_COLUMNS, *by
    )
    centre_rows = F.when(F.col("is_centre"), F.col("left_rows"))
    return _add_cell_key(
        grouped_cells.agg(
            F.sum(centre_rows).alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
        )
    )


def _salt(side: DataFrame, prefix: str) -> Column:
    """Hash the position and, if present, the id. Other columns are excluded to allow column pruning."""
    return F.xxhash64(
        *(prefix + name for name in ("id", *POSITION_COLUMNS) if name in side.columns)
    )


def _filter_by_distance(
    candidates: DataFrame, radius: float, metric: DistanceMetric
) -> DataFrame:
    dx, dy = nearby_offset()
    return candidates.filter(metric.within(dx, dy, radius)).withColumn(
        "distance_m", metric.distance(dx, dy)
    )
