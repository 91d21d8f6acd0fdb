"""Spatial clustering: connected components of the graph linking points within a radius of each other.

Connectivity is computed without enumerating point pairs. Grid cells are small enough that their points form a clique,
so each cell is one node regardless of density, and two cells share an edge if any pair of their points is in range.
Checking each cell's extreme points resolves most candidate edges; only the rest need a point-level comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.dates import week_start
from nearcell.functions.geometry import (
    CELL_COLUMNS,
    BOUNDS_COLUMNS,
    POSITION_COLUMNS,
    BoundingBox,
    DistanceMetric,
    bounds_aggregates,
    z_order,
)
from nearcell.operators.counting import with_neighbour_counts
from nearcell.operators.frames import DAY_KEY, explode_rows, union_all
from nearcell.operators.graph import connected_components
from nearcell.operators.grid import with_cells
from nearcell.operators.skew import salted_join, broadcast_if_small, find_skewed_keys
from nearcell.operators.spatial import (
    NEARBY_PREFIX,
    SEARCH_RADIUS_MARGIN,
    add_nearby_prefix,
    clique_cell_size,
    nearby_offset,
    radius_join,
    find_pairs_within_radius,
)
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize

# Search radius in cell units. Linked cells are at most two apart on each axis, and this covers exactly those offsets.
_CELL_REACH = 2.9

_NEARBY_CELL_COLUMNS = tuple(NEARBY_PREFIX + name for name in CELL_COLUMNS)
_NEARBY_BOUNDS_COLUMNS = tuple(NEARBY_PREFIX + name for name in BOUNDS_COLUMNS)


def with_group_id(points: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Add `group_id`, the smallest id in each point's connected component. `points` is scanned several times."""
    gridded = with_cells(points, clique_cell_size(radius))
    cells = _summarize_cells(gridded)
    components = connected_components(_build_cell_edges(gridded, cells, radius)).toDF(
        "leader", "group_id"
    )
    groups = cells.join(components, "leader", "left").select(
        *CELL_COLUMNS, F.coalesce("group_id", "leader").alias("group_id")
    )
    return gridded.join(broadcast_if_small(groups), list(CELL_COLUMNS)).drop(
        *CELL_COLUMNS
    )


def find_proximity_groups(points: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Return each point's connected component, with the component's point count and neighbour pair count."""
    with_counts = with_neighbour_counts(
        points.select("id", *POSITION_COLUMNS), {"nearby": F.lit(True)}, radius
    )
    members = with_group_id(materialize(with_counts), radius)
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.shiftright(F.sum("nearby_count"), 1).alias("group_pairs"),
    )
    with_totals = members.join(broadcast_if_small(totals), "group_id")
    return with_totals.select(F.col("id").alias("customer_id"), *totals.columns)


def dbscan(
    points: DataFrame, radius: float = RADIUS_M, min_points: int = 5
) -> DataFrame:
    """Run DBSCAN, assigning each point a `point_role` (core, border or noise) and a `cluster_id`.

    A point is core if at least `min_points` are within the radius, itself included. Connected core points form a
    cluster, identified by its smallest core id. Any other point joins the cluster of its nearest core point within
    the radius, with ties broken by smallest id. All points in a cell with at least `min_points` are core, so the core
    test only computes distances for the few points in sparse cells.
    """
    gridded = with_cells(
        materialize(points.select("id", *POSITION_COLUMNS)), clique_cell_size(radius)
    )
    dense_cells = broadcast_if_small(
        gridded.groupBy(*CELL_COLUMNS)
        .count()
        .filter(F.col("count") >= min_points)
        .drop("count")
    )
    sparse_points = materialize(
        gridded.join(dense_cells, list(CELL_COLUMNS), "left_anti").drop(*CELL_COLUMNS)
    )
    with_core_flag = materialize(
        radius_join(gridded.drop(*CELL_COLUMNS), sparse_points, radius)
        .groupBy(
            *(F.col(NEARBY_PREFIX + name).alias(name) for name in sparse_points.columns)
        )
        .agg((F.count("*") >= min_points).alias("is_core"))
    )
    core_points = union_all(
        [
            gridded.join(dense_cells, list(CELL_COLUMNS), "left_semi"),
            with_core_flag.filter("is_core"),
        ]
    )
    core_points = with_group_id(
        materialize(core_points.select("id", *POSITION_COLUMNS)), radius
    )

    non_core_points = with_core_flag.filter(~F.col("is_core")).drop("is_core")
    candidates = radius_join(core_points, non_core_points, radius).select(
        F.struct("distance_m", "id", "group_id").alias("offer"),
        F.col("nearby_id").alias("id"),
    )
    nearest_cluster_id = F.min("offer")["group_id"]
    non_core_assignments = (
        union_all([non_core_points.select("id"), candidates])
        .groupBy("id")
        .agg(
            F.when(nearest_cluster_id.isNull(), "noise").otherwise("border"),
            nearest_cluster_id,
        )
    )
    return (
        core_points.select("id", F.lit("core"), "group_id")
        .union(non_core_assignments)
        .toDF("customer_id", "point_role", "cluster_id")
    )


def weekly_clusters(daily_points: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Return `week_start`, `id` and `cluster_id` for the connected components of each week's daily neighbour pairs."""
    gridded = with_cells(
        materialize(daily_points.select(*DAY_KEY, "id", *POSITION_COLUMNS)),
        clique_cell_size(radius),
    )
    cells = _summarize_cells(gridded, DAY_KEY)
    intra_cell_edges = gridded.join(cells, [*CELL_COLUMNS, *DAY_KEY]).filter(
        F.col("id") != F.col("leader")
    )
    edges = _build_cell_edges(gridded, cells, radius, DAY_KEY).union(
        intra_cell_edges.select(*DAY_KEY, "leader", "id", z_order(*CELL_COLUMNS))
    )

    def build_node_id(endpoint: str) -> Column:
        return F.concat_ws(" ", week_start("feed_date").cast("string"), endpoint).alias(
            endpoint
        )

    components = connected_components(
        edges.select(build_node_id("src"), build_node_id("dst"), "place")
    )
    node_parts, component_parts = (
        F.split(name, " ", 2) for name in ("node", "component")
    )
    return components.select(
        node_parts[0].cast("date"), node_parts[1], component_parts[1]
    ).toDF("week_start", "id", "cluster_id")


def track_clusters(members: DataFrame) -> DataFrame:
    """Match each cluster from `weekly_clusters` to the previous week's cluster with the largest customer overlap."""
    members = materialize(members)
    previous_members = members.select(
        F.date_add("week_start", 7).alias("week_start"),
        "id",
        F.col("cluster_id").alias("previous"),
    )
    transitions = members.join(previous_members, ["id", "week_start"], "left")
    overlaps = transitions.groupBy("week_start", "cluster_id", "previous").count()
    shared_count = F.when(F.col("previous").isNotNull(), F.col("count")).otherwise(0)
    return overlaps.groupBy("week_start", "cluster_id").agg(
        F.sum("count").alias("members"),
        F.min_by("previous", F.struct(-shared_count, "previous")).alias(
            "previous_cluster_id"
        ),
        F.max(shared_count).alias("shared_members"),
    )


def _summarize_cells(gridded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each cell's smallest id (`leader`), bounding box and extreme points along both diagonals."""
    position = F.struct(*POSITION_COLUMNS)
    diagonals = F.col("east") + F.col("north"), F.col("east") - F.col("north")
    corners = F.array(
        *(
            agg_func(position, diagonal)
            for diagonal in diagonals
            for agg_func in (F.min_by, F.max_by)
        )
    )
    aggregates = (
        F.min("id").alias("leader"),
        F.array_distinct(corners).alias("corners"),
        *bounds_aggregates(),
    )
    return materialize(gridded.groupBy(*CELL_COLUMNS, *by).agg(*aggregates))


def _build_cell_edges(
    gridded: DataFrame, cells: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Build an edge between the `leader` ids of any two cells that have a pair of points within the radius."""

    def is_within_radius(left: Column, right: Column) -> Column:
        return DistanceMetric.EUCLIDEAN.within(
            left["east"] - right["east"], left["north"] - right["north"], radius
        )

    cell_points = cells.withColumnRenamed("leader", "id").withColumns(
        {
            axis: F.col(index).cast("double")
            for axis, index in zip(POSITION_COLUMNS, CELL_COLUMNS, strict=True)
        }
    )
    boxes_in_range = (
        BoundingBox.of_columns(*BOUNDS_COLUMNS).gap(
            BoundingBox.of_columns(*_NEARBY_BOUNDS_COLUMNS)
        )
        <= radius * SEARCH_RADIUS_MARGIN
    )
    corners_in_range = F.exists(
        "corners",
        lambda left: F.exists(
            "nearby_corners", lambda right: is_within_radius(left, right)
        ),
    )
    candidates = find_pairs_within_radius(
        cell_points, _CELL_REACH, by, block_rows=None
    ).filter(boxes_in_range)
    edge_cols = (
        F.col("id").alias("src"),
        F.col("nearby_id").alias("dst"),
        z_order(*CELL_COLUMNS).alias("place"),
    )
    candidates = candidates.select(
        *by,
        *edge_cols,
        *CELL_COLUMNS,
        *BOUNDS_COLUMNS,
        *_NEARBY_CELL_COLUMNS,
        *_NEARBY_BOUNDS_COLUMNS,
        corners_in_range.alias("linked"),
    )
    candidates = materialize(candidates)
    verified_edges = _verify_candidate_edges(
        gridded, candidates.filter(~F.col("linked")), radius, by
    )
    return (
        candidates.filter("linked")
        .select(*verified_edges.columns)
        .union(verified_edges)
    )


def _verify_candidate_edges(
    gridded: DataFrame, candidates: DataFrame, radius: float, by: Sequence[str]
) -> DataFrame:
    """Verify candidate edges by comparing only the points within the radius of the other cell's bounding box."""
    edge_keys = [*by, "src", "dst", "place"]
    sides = [
        (True, *map(F.col, (*CELL_COLUMNS, *_NEARBY_BOUNDS_COLUMNS))),
        (False, *map(F.col, (*_NEARBY_CELL_COLUMNS, *BOUNDS_COLUMNS))),
    ]
    endpoint_cells = broadcast_if_small(
        candidates.select(
            *edge_keys, explode_rows(["is_src", *CELL_COLUMNS, *BOUNDS_COLUMNS], sides)
        )
    )
    is_near_other_box = (
        BoundingBox.of_columns(*BOUNDS_COLUMNS).distance_from(*POSITION_COLUMNS)
        <= radius * SEARCH_RADIUS_MARGIN
    )
    boundary_points = gridded.join(endpoint_cells, [*CELL_COLUMNS, *by]).filter(
        is_near_other_box
    )
    boundary_points = materialize(
        boundary_points.select(*edge_keys, "is_src", *POSITION_COLUMNS).distinct()
    )

    src_points = boundary_points.filter("is_src")
    dst_points = add_nearby_prefix(
        boundary_points.filter(~F.col("is_src")), keep=edge_keys
    )
    salts = F.xxhash64(*POSITION_COLUMNS), F.xxhash64("nearby_east", "nearby_north")
    point_pairs = salted_join(
        src_points,
        dst_points,
        edge_keys,
        find_skewed_keys(src_points, dst_points, edge_keys),
        *salts,
    )
    return (
        point_pairs.filter(DistanceMetric.EUCLIDEAN.within(*nearby_offset(), radius))
        .select(*edge_keys)
        .distinct()
    )
