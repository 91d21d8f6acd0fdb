"""Exact nearest-neighbour search with no distance limit.

A radius join is impractical here: a remote customer needs a radius that covers entire cities. Instead, targets are
indexed in a grid hierarchy, each level eight times finer than its parent, with a bounding box per occupied cell.
A query starts from a cheap upper bound, expands only the cells that could contain a nearer target, tightens the bound
and descends a level. Each iteration is a single join across all queries. Most queries finish in one or two
iterations, and none takes more iterations than there are levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.events import has_event
from nearcell.functions.geometry import (
    CELL_COLUMNS,
    BOUNDS_COLUMNS,
    POSITION_COLUMNS,
    BoundingBox,
    cell_columns,
    explode_cell_range,
    bounds_aggregates,
    length,
    z_order,
)
from nearcell.operators.frames import union_all
from nearcell.operators.spatial import SEARCH_RADIUS_MARGIN, add_nearby_prefix
from nearcell.rules import EVENT_TYPES
from nearcell.sources.workspace import materialize

# Candidate cell sizes for the finest grid, in metres. Expanding a leaf cell yields all of its positions, so use the
# first size at which no cell exceeds _POSITIONS_PER_CELL.
_FINEST_CELL_SIZES = tuple(4.0 / 64**exponent for exponent in range(5))
_POSITIONS_PER_CELL = 256

# Each level splits its parent's cells into 2**_LEVEL_BITS parts along each axis.
_LEVEL_BITS = 3

_SEARCH_KEY = (*POSITION_COLUMNS, "event_type")


def nearest_carriers(
    points: DataFrame, event_types: Sequence[int] = EVENT_TYPES
) -> DataFrame:
    """For each point and event type, find the nearest other point with that event, breaking ties by smallest id."""
    queries = materialize(points.select("id", *POSITION_COLUMNS, "events")).withColumn(
        "event_type", F.explode(F.lit(list(event_types)))
    )
    positions = materialize(_aggregate_by_position(queries))
    targets = add_nearby_prefix(
        positions.filter(F.col("first_id").isNotNull()), keep=["event_type"]
    )
    candidates = _find_nearest_candidates(positions).join(
        targets, ["nearby_east", "nearby_north", "event_type"]
    )
    candidates = candidates.select(
        *_SEARCH_KEY, F.struct("distance_m", "nearby_first_id").alias("elsewhere")
    )
    matches = union_all([positions, candidates]).groupBy(*_SEARCH_KEY)
    matches = matches.agg(
        *(F.min(name).alias(name) for name in ("first_id", "second_id", "elsewhere"))
    )

    colocated_id = F.coalesce(F.nullif("first_id", "id"), F.nullif("second_id", "id"))
    nearest = queries.join(matches, list(_SEARCH_KEY)).select(
        F.col("id").alias("customer_id"),
        "event_type",
        F.coalesce(colocated_id, "elsewhere.nearby_first_id").alias(
            "nearest_customer_id"
        ),
        F.when(colocated_id.isNotNull(), 0.0)
        .otherwise(F.col("elsewhere.distance_m"))
        .alias("distance_m"),
    )
    return nearest.filter(F.col("nearest_customer_id").isNotNull())


def _aggregate_by_position(queries: DataFrame) -> DataFrame:
    """Return one row per position and event type, with up to two of the smallest ids that have the event there."""
    target_id = F.when(has_event(F.col("event_type")), F.col("id"))
    row_number = F.row_number().over(
        Window.partitionBy(*_SEARCH_KEY).orderBy(F.asc_nulls_last("carrier"))
    )
    smallest_ids = (
        queries.select(*_SEARCH_KEY, target_id.alias("carrier"))
        .withColumn("place", row_number)
        .filter("place <= 2")
    )
    return smallest_ids.groupBy(*_SEARCH_KEY).agg(
        F.min("carrier").alias("first_id"), F.max("carrier").alias("second_id")
    )


@dataclass(frozen=True)
class _GridHierarchy:
    """Nested grids whose cell sizes range from `finest` metres at level 0 to at least `span` at the top level."""

    finest: float
    span: float

    @classmethod
    def fitted_to(cls, positions: DataFrame) -> _GridHierarchy:
        box = BoundingBox.of_columns(*BOUNDS_COLUMNS)
        diagonal = length(
            F.max(box.max_east) - F.min(box.min_east),
            F.max(box.max_north) - F.min(box.min_north),
        )
        for finest in _FINEST_CELL_SIZES:
            cells = positions.groupBy(*cell_columns(finest)).agg(
                F.count("first_id").alias("targets"), *bounds_aggregates()
            )
            max_targets, span = cells.agg(F.max("targets"), diagonal).first()
            if (max_targets or 0) <= _POSITIONS_PER_CELL:
                break
        return cls(finest, max(span or 0.0, finest))

    @property
    def levels(self) -> int:
        return 1 + math.ceil(math.log2(self.span / self.finest) / _LEVEL_BITS)

    @property
    def cell_size(self) -> Column:
        """The cell size at each row's `level`."""
        return F.pow(float(1 << _LEVEL_BITS), "level") * self.finest

    def level_for(self, box: BoundingBox) -> Column:
        """Return the finest level at which four cells cover the box."""
        width = F.greatest(
            box.max_east - box.min_east,
            box.max_north - box.min_north,
            F.lit(self.finest),
        )
        return F.ceil(F.log2(width / self.finest) / _LEVEL_BITS).cast("int")


def _find_nearest_candidates(positions: DataFrame) -> DataFrame:
    """For each position, return a few other target positions, including all those at the minimum distance."""
    grids = _GridHierarchy.fitted_to(positions)
    box = BoundingBox.of_columns(*BOUNDS_COLUMNS)
    spatial_index = materialize(
        _build_spatial_index(positions.filter(F.col("first_id").isNotNull()), grids)
    )

    radius = F.col("bound") * SEARCH_RADIUS_MARGIN
    search_bounds = (
        F.col("east") - radius,
        F.col("east") + radius,
        F.col("north") - radius,
        F.col("north") + radius,
    )
    frontier = _compute_initial_bounds(positions, grids.span).withColumns(
        {
            "level": F.lit(grids.levels),
            **dict(zip(BOUNDS_COLUMNS, search_bounds, strict=True)),
        }
    )
    is_position = (box.min_east == box.max_east) & (box.min_north == box.max_north)
    results = []
    while True:
        candidates = materialize(_expand_boxes(frontier, spatial_index, grids))
        results.append(
            candidates.filter(is_position).select(
                *_SEARCH_KEY, box.min_east, box.min_north, "bound"
            )
        )
        frontier = candidates.filter(~is_position)
        if frontier.isEmpty():
            return union_all(results).toDF(
                *_SEARCH_KEY, "nearby_east", "nearby_north", "distance_m"
            )


def _build_spatial_index(targets: DataFrame, grids: _GridHierarchy) -> DataFrame:
    """Map each cell to the bounding boxes of its occupied subcells or, at the finest level, to its positions."""
    targets_by_level = targets.select(
        *_SEARCH_KEY,
        F.explode(F.sequence(F.lit(0), F.lit(grids.levels - 1))).alias("level"),
    )
    subcell_size = grids.cell_size / (1 << _LEVEL_BITS)
    subcell_keys = [
        F.when(F.col("level") == 0, F.col(axis))
        .otherwise(F.floor(F.col(axis) / subcell_size))
        .alias(f"sub_{axis}")
        for axis in POSITION_COLUMNS
    ]
    boxes = targets_by_level.groupBy(
        *subcell_keys, *cell_columns(grids.cell_size), "level", "event_type"
    ).agg(*bounds_aggregates())
    return boxes.select(*CELL_COLUMNS, "level", "event_type", *BOUNDS_COLUMNS)


def _compute_initial_bounds(positions: DataFrame, span: float) -> DataFrame:
    """Compute an upper bound on each query's distance from the previous and next targets in Z-order.

    Rows are range-partitioned evenly, with one window per partition. Partition boundaries affect only how tight a
    bound is, never the result. A partition without targets falls back to `span`, which is valid for every query.
    """
    with_z_order = positions.select(
        *_SEARCH_KEY,
        F.col("first_id").isNotNull().alias("carries"),
        z_order(*POSITION_COLUMNS).alias("curve"),
    )
    # Z-order values are coarse and a dense cluster may share one, so also partition by position to allow splitting it.
    partitioned = with_z_order.repartitionByRange(
        "curve", *POSITION_COLUMNS
    ).withColumn("stretch", F.spark_partition_id())

    def distance_to_previous_target(direction: Callable[[str], Column]) -> Column:
        # The ordering is total, so a retried task computes the same bounds and routes its queries to the same cells.
        window = Window.partitionBy("stretch", "event_type").orderBy(
            *map(direction, ("curve", *POSITION_COLUMNS))
        )
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        target = F.last(
            F.when(F.col("carries"), F.struct(*POSITION_COLUMNS)), ignorenulls=True
        ).over(preceding_rows)
        return length(F.col("east") - target["east"], F.col("north") - target["north"])

    bound = F.least(
        distance_to_previous_target(F.asc),
        distance_to_previous_target(F.desc),
        F.lit(span),
    )
    return partitioned.select(*_SEARCH_KEY, bound.alias("bound"))


def _expand_boxes(
    frontier: DataFrame, spatial_index: DataFrame, grids: _GridHierarchy
) -> DataFrame:
    """Replace each box with its covering cells' index entries, pruning those that cannot contain the nearest target.

    The level is chosen from the box size, so a compact cluster skips intermediate levels.
    """
    box = BoundingBox.of_columns(*BOUNDS_COLUMNS)
    cells = (
        frontier.withColumn("level", F.least(grids.level_for(box), F.col("level") - 1))
        .withColumn(
            "cell_x", explode_cell_range(box.min_east, box.max_east, grids.cell_size)
        )
        .withColumn(
            "cell_y", explode_cell_range(box.min_north, box.max_north, grids.cell_size)
        )
        .drop(*BOUNDS_COLUMNS)
    )
    min_distance = box.distance_from(*POSITION_COLUMNS)
    max_distance = box.farthest_from(*POSITION_COLUMNS)
    expanded = cells.join(
        spatial_index.hint("merge"), [*CELL_COLUMNS, "level", "event_type"]
    )
    candidates = expanded.filter((min_distance <= F.col("bound")) & (max_distance > 0))
    tighter_bound = F.least(
        "bound", F.min(max_distance).over(Window.partitionBy(*_SEARCH_KEY))
    )
    return candidates.withColumn("bound", tighter_bound).filter(
        min_distance <= F.col("bound")
    )
