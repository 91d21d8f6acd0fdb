"""Exact neighbour counts without an all-pairs comparison in dense areas.

The n positions in each grid cell are sorted in Z-order and grouped into bounding boxes of about sqrt(n) positions.
Box pairs entirely within the radius contribute their totals, and pairs entirely outside it are pruned. For the rest,
the same test runs between each position and the other box, so positions are compared pairwise only at the boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.geometry import (
    CELL_COLUMNS,
    BOUNDS_COLUMNS,
    POSITION_COLUMNS,
    BoundingBox,
    DistanceMetric,
    bounds_aggregates,
    z_order,
)
from nearcell.operators.grid import with_cells
from nearcell.operators.skew import broadcast_if_small
from nearcell.operators.spatial import NEARBY_PREFIX, SEARCH_RADIUS_MARGIN, radius_join
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize

# Minimum and maximum capacity of a bounding box, in positions.
BOX_ROWS = (16, 4096)

# Number of boxes from each side in one join block.
_BLOCK_BOXES = 64

# Join radius, in cells, that covers a cell's 3x3 neighbourhood.
_CELL_REACH = 1.5

# Z-order resolution, in steps per cell side.
_CURVE_STEPS = 1 << 20


def count_nearby_points(
    points: DataFrame,
    radius: float = RADIUS_M,
    by: Sequence[str] = (),
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Return, per position and category, the point `count` and each category's `nearby_count` within the radius.

    `kinds` are low-cardinality category columns, prefixed with `nearby_` on the neighbour side. A point counts as its
    own neighbour, and only points with equal values in the `by` columns are matched.
    """
    boxes = _build_bounding_boxes(points, radius, [*by, *kinds])
    nearby_kinds = [NEARBY_PREFIX + kind for kind in kinds]
    box, nearby_box = (
        BoundingBox.of_columns(*(prefix + bound for bound in BOUNDS_COLUMNS))
        for prefix in ("", NEARBY_PREFIX)
    )
    box_pairs = radius_join(
        boxes, boxes, _CELL_REACH, by, block_rows=_BLOCK_BOXES
    ).filter(_any_within(box, nearby_box, radius))
    box_pairs = box_pairs.drop(*POSITION_COLUMNS, "count")
    group_keys = [*by, *kinds, *nearby_kinds]
    nearby_sum = F.sum("nearby_count").alias("nearby_count")

    full_counts = (
        box_pairs.filter(_all_within(box, nearby_box, radius))
        .groupBy("id", *nearby_kinds)
        .agg(nearby_sum)
    )
    full_counts = boxes.join(full_counts, "id").select(
        *group_keys, F.inline("spots"), "nearby_count"
    )

    point_box = BoundingBox.of_columns("east", "east", "north", "north")
    partial_matches = box_pairs.filter(~_all_within(box, nearby_box, radius)).select(
        "*", F.inline("spots")
    )
    boundary_position = F.explode_outer(
        F.when(~_all_within(point_box, nearby_box, radius), F.col("nearby_spots"))
    ).alias("rim")
    candidates = partial_matches.filter(
        _any_within(point_box, nearby_box, radius)
    ).select(*full_counts.columns, boundary_position)
    in_range = DistanceMetric.EUCLIDEAN.within(
        *(F.col(axis) - F.col(f"rim.{axis}") for axis in POSITION_COLUMNS), radius
    )
    partial_counts = candidates.filter(F.isnull("rim") | in_range)
    partial_counts = partial_counts.withColumn(
        "nearby_count", F.coalesce("rim.count", "nearby_count")
    ).drop("rim")
    return (
        full_counts.union(partial_counts)
        .groupBy(*POSITION_COLUMNS, *group_keys, "count")
        .agg(nearby_sum)
    )


def with_neighbour_counts(
    points: DataFrame, groups: Mapping[str, Column], radius: float = RADIUS_M
) -> DataFrame:
    """Add `<name>_count`, the number of other points within the radius that match each named, non-null condition."""
    flagged = materialize(points.withColumns(dict(groups)))
    totals = (
        F.sum(F.col(NEARBY_PREFIX + name).cast("int") * F.col("nearby_count")).alias(
            f"_{name}"
        )
        for name in groups
    )
    nearby_counts = (
        count_nearby_points(flagged, radius, kinds=list(groups))
        .groupBy(*POSITION_COLUMNS, *groups)
        .agg(*totals)
    )
    counts_excluding_self = (
        (F.col(f"_{name}") - F.col(name).cast("int")).alias(f"{name}_count")
        for name in groups
    )
    return flagged.join(nearby_counts, [*POSITION_COLUMNS, *groups]).select(
        *points.columns, *counts_excluding_self
    )


def _build_bounding_boxes(
    points: DataFrame, radius: float, keys: Sequence[str]
) -> DataFrame:
    """Return each box's `id`, positions (`spots`), point `count` and bounds, with its cell index as its position."""
    cell_size, cell_keys, (min_capacity, max_capacity) = (
        radius * SEARCH_RADIUS_MARGIN,
        [*keys, *CELL_COLUMNS],
        BOX_ROWS,
    )
    positions = materialize(
        with_cells(points.groupBy(*POSITION_COLUMNS, *keys).count(), cell_size)
    )
    capacities = positions.groupBy(*cell_keys).agg(
        F.least(F.ceil(F.sqrt(F.count("*"))), F.lit(max_capacity)).alias("room")
    )
    with_capacity = positions.join(
        broadcast_if_small(capacities.filter(F.col("room") > min_capacity)),
        cell_keys,
        "left",
    )
    cell_offsets = (
        F.col(axis) - F.col(index) * cell_size
        for axis, index in zip(POSITION_COLUMNS, CELL_COLUMNS, strict=True)
    )
    ordered = with_capacity.withColumn(
        "curve", z_order(*cell_offsets, cell_size / _CURVE_STEPS)
    ).orderBy(*cell_keys, "curve", *POSITION_COLUMNS)
    numbered = ordered.withColumn("number", F.monotonically_increasing_id())
    boxes = numbered.groupBy(
        *cell_keys, F.expr(f"number div coalesce(room, {min_capacity})").alias("box")
    ).agg(
        F.min("number").alias("id"),
        F.collect_list(F.struct(*POSITION_COLUMNS, "count")).alias("spots"),
        F.sum("count").alias("count"),
        *bounds_aggregates(),
    )
    cell_position = {
        axis: F.col(index).cast("double")
        for axis, index in zip(POSITION_COLUMNS, CELL_COLUMNS, strict=True)
    }
    return materialize(boxes.withColumns(cell_position).drop(*CELL_COLUMNS, "box"))


def _offset_ranges(
    left: BoundingBox, right: BoundingBox
) -> list[tuple[Column, Column]]:
    """Return the minimum and maximum signed offset between points of the two boxes along each axis."""
    return [
        (left.min_east - right.max_east, left.max_east - right.min_east),
        (left.min_north - right.max_north, left.max_north - right.min_north),
    ]


def _any_within(left: BoundingBox, right: BoundingBox, radius: float) -> Column:
    return DistanceMetric.EUCLIDEAN.within(
        *(
            F.greatest(low, -high, F.lit(0.0))
            for low, high in _offset_ranges(left, right)
        ),
        radius,
    )


def _all_within(left: BoundingBox, right: BoundingBox, radius: float) -> Column:
    """Check that all point pairs are within the radius. Rounding is monotonic, so this agrees with a per-pair check."""
    return DistanceMetric.EUCLIDEAN.within(
        *(F.greatest(-low, high) for low, high in _offset_ranges(left, right)), radius
    )
