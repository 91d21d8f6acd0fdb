"""Minimum hop count from each point to any source, where a hop connects two points within the radius.

A plain breadth-first search costs one Spark job per hop, and paths can be long. Instead, the plane is partitioned into
overlapping patches of bounded size, so that any two points within the radius share a patch. In each iteration, a task
searches its patch to convergence, and a shuffle propagates the updates to other patches. The iteration count therefore
depends on how many patch boundaries a path crosses, not its length, and the edges are never materialized. An iteration
shuffles only the patches with updates and materializes only the nodes that it improved.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.geometry import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    explode_cell_range,
    z_order,
)
from nearcell.operators.frames import union_all
from nearcell.operators.skew import broadcast_if_small, semi_join
from nearcell.operators.spatial import SEARCH_RADIUS_MARGIN
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize

# Target number of nodes per patch. A patch holds at most about twice this many.
PATCH_ROWS = 50_000

# Patches are built from tiles _TILE_RADII radii wide, within regions 2**_REGION_BITS tiles wide.
_TILE_RADII = 16
_REGION_BITS = 9

# Maximum number of candidate pairs that a task checks at once.
_DISTANCE_BATCH_SIZE = 1_000_000

# Updates are compacted after this many iterations to keep the query plan small.
_OPEN_PASSES = 16

# Points with the same key have the same paths and are searched as a single node.
_POSITION_KEY = [*POSITION_COLUMNS, "is_source"]


def compute_hops_to_sources(
    points: DataFrame,
    is_source: Column,
    radius: float = RADIUS_M,
    patch_rows: int = PATCH_ROWS,
) -> DataFrame:
    """Return each point's `hops` to the nearest source and its `source_id` (smallest on ties); null if unreachable."""
    points = materialize(
        points.select("id", *POSITION_COLUMNS, is_source.alias("is_source"))
    )
    nodes = _assign_positions_to_patches(points, radius, patch_rows)
    is_reached = F.col("source_id").isNotNull()
    latest = materialize(
        nodes.withColumns({"hops": F.when(is_reached, 0), "fresh": is_reached})
    )
    history = []
    while not latest.filter("fresh").isEmpty():
        updates = materialize(
            _propagate_hops(
                union_all([*history, latest]), latest.filter("fresh"), radius
            )
        )
        history.append(latest.withColumn("fresh", F.lit(False)))
        if len(history) > _OPEN_PASSES:
            history[1:] = [materialize(_best(union_all(history[1:])))]
        latest = updates
    state = materialize(_best(union_all([*history, latest])).drop("patches", "fresh"))
    source_id = F.when(F.col("is_source"), F.col("id")).otherwise(F.col("source_id"))
    return points.join(state, _POSITION_KEY).select(
        F.col("id").alias("customer_id"), "hops", source_id.alias("source_id")
    )


def _assign_positions_to_patches(
    points: DataFrame, radius: float, patch_rows: int
) -> DataFrame:
    """Return one row per node, with its smallest source id and the `patches` that it belongs to.

    Tiles are padded by half the radius, so both endpoints of a hop are in the tile of its midpoint. Sparse tiles are
    packed into patches in Z-order. A dense tile is hashed into buckets, and each pair of buckets forms a patch.
    """
    tile_size = _TILE_RADII * radius
    overlap = radius / 2 * SEARCH_RADIUS_MARGIN
    tiled_points = points
    for index, axis in zip(CELL_COLUMNS, POSITION_COLUMNS, strict=True):
        tiled_points = tiled_points.withColumn(
            index,
            explode_cell_range(F.col(axis) - overlap, F.col(axis) + overlap, tile_size),
        )
    tiled_points = materialize(
        tiled_points.groupBy(*_POSITION_KEY, *CELL_COLUMNS).agg(
            F.min(F.when(F.col("is_source"), F.col("id"))).alias("source_id")
        )
    )

    region = [F.shiftright(index, _REGION_BITS) for index in CELL_COLUMNS]
    running_count = F.sum("count").over(
        Window.partitionBy(*region).orderBy(z_order(*CELL_COLUMNS))
    )
    tiles = (
        tiled_points.groupBy(*CELL_COLUMNS)
        .count()
        .select(
            *CELL_COLUMNS,
            F.ceil(F.col("count") / patch_rows).alias("parts"),
            F.xxhash64(*region, F.floor(running_count / patch_rows)).alias(
                "packed_into"
            ),
        )
    )
    bucket = F.pmod(F.xxhash64(*POSITION_COLUMNS), "parts")
    bucket_pair_patches = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), bucket),
        lambda other_bucket: F.xxhash64(
            *CELL_COLUMNS,
            F.least(bucket, other_bucket),
            F.greatest(bucket, other_bucket),
        ),
    )
    patches = F.when(F.col("parts") == 1, F.array("packed_into")).otherwise(
        bucket_pair_patches
    )
    return (
        tiled_points.join(broadcast_if_small(tiles), list(CELL_COLUMNS))
        .groupBy(*_POSITION_KEY, "source_id")
        .agg(F.array_distinct(F.flatten(F.collect_list(patches))).alias("patches"))
    )


def _propagate_hops(labels: DataFrame, frontier: DataFrame, radius: float) -> DataFrame:
    """Search the patches containing `frontier` nodes. Updates that must propagate to other patches are marked `fresh`."""
    patch_labels, patch_frontier = (
        df.withColumn("patch", F.explode("patches")) for df in (labels, frontier)
    )
    active = _best(
        semi_join(patch_labels, patch_frontier, ["patch"]).repartition("patch"), "patch"
    )
    updates = active.groupBy("patch").applyInArrow(
        _make_patch_search_udf(radius),
        "east double, north double, is_source boolean, patches array<bigint>, hops int, source_id string",
    )
    return _best(updates.withColumn("fresh", F.size("patches") > 1))


def _best(labels: DataFrame, *group_keys: str) -> DataFrame:
    """Deduplicate to one row per node and group, keeping the fewest hops and then the smallest source id."""
    best_label = F.min(F.when(F.col("hops").isNotNull(), F.struct("hops", "source_id")))
    return labels.groupBy(*group_keys, *_POSITION_KEY).agg(
        *(best_label[name].alias(name) for name in ("hops", "source_id")),
        *(F.max(name).alias(name) for name in ("patches", "fresh")),
    )


def _make_patch_search_udf(radius: float) -> Callable[[pa.Table], pa.Table]:
    """Build the `applyInArrow` function. Closures are serialized by value, so executors need not import this package."""
    cell_size = radius * SEARCH_RADIUS_MARGIN

    def search_patch(patch: pa.Table) -> pa.Table:
        # A label encodes the hop count and source rank as one integer, so a smaller label is always better.
        sources = pc.unique(patch["source_id"].drop_null()).sort()
        hop_cost = len(sources)
        initial_labels = pc.add(
            pc.multiply(patch["hops"].cast(pa.int64()), hop_cost),
            pc.index_in(patch["source_id"], sources),
        )
        initial_labels = initial_labels.fill_null(np.iinfo(np.int64).max).to_numpy()
        labels = initial_labels.copy()
        in_frontier = patch["fresh"].to_numpy().copy()
        east = patch["east"].to_numpy()
        north = patch["north"].to_numpy()
        cell_keys = ((east // cell_size).astype(np.int64) << 32) + (
            north // cell_size
        ).astype(np.int64)
        unsettled = np.argsort(cell_keys)

        # Labels propagate in ascending order, so a node is settled on its first update and dense clusters drop out at once.
        while in_frontier.any():
            min_label = labels[in_frontier].min()
            batch = np.flatnonzero(
                in_frontier & (labels < (min_label // hop_cost + 1) * hop_cost)
            )
            batch = batch[np.argsort(labels[batch])]
            unsettled = unsettled[labels[unsettled] > min_label + hop_cost]
            grid_columns = cell_keys[batch, None] + (np.array([-1, 0, 1]) << 32)
            starts = np.searchsorted(cell_keys[unsettled], grid_columns - 1)
            counts = np.searchsorted(cell_keys[unsettled], grid_columns + 2) - starts
            batch_size = max(
                1, np.searchsorted(counts.sum(axis=1).cumsum(), _DISTANCE_BATCH_SIZE)
            )
            batch = batch[:batch_size]
            starts = starts[:batch_size].ravel()
            counts = counts[:batch_size].ravel()
            src = batch.repeat(3).repeat(counts)
            dst = unsettled[
                (starts + counts - counts.cumsum()).repeat(counts)
                + np.arange(counts.sum())
            ]
            dx = east[src] - east[dst]
            dy = north[src] - north[dst]
            candidate_labels = labels[src] + hop_cost
            improves = (dx * dx + dy * dy <= radius * radius) & (
                candidate_labels < labels[dst]
            )
            np.minimum.at(labels, dst[improves], candidate_labels[improves])
            in_frontier[batch], in_frontier[dst[improves]] = False, True

        changed = labels < initial_labels
        hops, source_indices = np.divmod(labels[changed], hop_cost)
        node_columns = {name: patch[name].filter(changed) for name in _POSITION_KEY}
        node_columns["patches"] = (
            patch["patches"].filter(changed).cast(pa.list_(pa.int64()))
        )
        return pa.table(
            {
                **node_columns,
                "hops": hops.astype(np.int32),
                "source_id": sources.take(source_indices),
            }
        )

    return search_patch
