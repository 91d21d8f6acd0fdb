"""Approximate metrics from bounded-size sketches and samples, avoiding a full shuffle or join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.dates import week_start
from nearcell.functions.geometry import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    cell_index,
    explode_cell_range,
)
from nearcell.operators.cleaning import drop_null_rows
from nearcell.operators.frames import explode_rows, union_all, union_tagged
from nearcell.operators.grid import with_cells
from nearcell.operators.skew import broadcast_if_small
from nearcell.operators.spatial import clique_cell_size, find_pairs_within_radius
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize

# Log2 of the number of sketch entries, giving a standard error of about 0.8%.
SKETCH_BITS = 14

# Log2 of the number of partitions per group in the first stage of a sketch merge.
_LANE_BITS = 9

# The pair estimate samples square tiles that are this many cells wide.
_TILE = ("tile_x", "tile_y")
_CELLS_PER_TILE_SIDE = 16


def reach_sketches(geo: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ids per day and commune. Union them to roll up to a coarser grain."""
    sketch = F.hll_sketch_agg(_id_hash(), SKETCH_BITS).alias("sketch")
    return drop_null_rows(geo, ["id"]).groupBy("feed_date", "comuna").agg(sketch)


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per commune and week, per week and in total from `reach_sketches` output."""
    customer_count = F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)
    ).alias("customers")
    weekly = sketches.withColumn("week_start", week_start("feed_date"))
    estimates_by_grain = {
        "commune_week": drop_null_rows(weekly, ["comuna"])
        .groupBy("week_start", "comuna")
        .agg(customer_count),
        "week": weekly.groupBy("week_start").agg(customer_count),
        "total": weekly.agg(customer_count),
    }
    return union_tagged("grain", estimates_by_grain)


def estimate_weekly_overlap(geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate weekly distinct ids in each feed and in both, using theta sketches because they support intersection."""
    week = week_start("feed_date").alias("week_start")
    ids = union_all(
        [
            geo.select(week, _id_hash().alias("geo")),
            labels.select(week, _id_hash().alias("labels")),
        ]
    )
    feeds, bits = ("geo", "labels"), SKETCH_BITS + 1
    # Every partition has a sketch for each of the few weeks, so merge in two stages to avoid a single-task bottleneck.
    sketches = (
        ids.withColumn("lane", F.shiftright(F.spark_partition_id(), _LANE_BITS))
        .groupBy("week_start", "lane")
        .agg(*(F.theta_sketch_agg(feed, bits).alias(feed) for feed in feeds))
        .groupBy("week_start")
        .agg(*(F.theta_union_agg(feed, bits).alias(feed) for feed in feeds))
    )
    geo_count = F.theta_sketch_estimate("geo")
    label_count = F.theta_sketch_estimate("labels")
    shared_count = F.least(
        F.theta_sketch_estimate(F.theta_intersection("geo", "labels")),
        geo_count,
        label_count,
    )
    return sketches.select(
        "week_start",
        geo_count.alias("geo_ids"),
        label_count.alias("label_ids"),
        shared_count.alias("shared_ids"),
    )


def estimate_commune_quartiles(points: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quartiles per non-null commune and axis, with a relative rank error of at most 1 / `accuracy`."""
    quartiles = {
        axis: F.percentile_approx(axis, [0.25, 0.5, 0.75], accuracy)
        for axis in POSITION_COLUMNS
    }
    axis_rows = (
        (axis, F.count("*"), values[0], values[1], values[2])
        for axis, values in quartiles.items()
    )
    with_commune = drop_null_rows(points, ["comuna"])
    return with_commune.groupBy("comuna").agg(
        explode_rows(["axis", "point_count", "q1", "q2", "q3"], axis_rows)
    )


def estimate_pairs(
    points: DataFrame,
    by: Sequence[str],
    radius: float = RADIUS_M,
    num_tiles: int = 10_000,
    num_strata: int = 256,
) -> DataFrame:
    """Return the exact point count and an unbiased estimate of the pairs within `radius` for each group.

    Two-stage sampling keeps the join small regardless of input size. First, about `num_tiles` map tiles per group are
    sampled and weighted by inverse inclusion probability. Then the points of each cell in those tiles are hashed into
    at most `num_strata` strata. All pairs within a stratum are in range, and one random point represents it in
    comparisons with other strata, so even a dense cell contributes at most `num_strata` points to the join. The
    defaults give an error of about 1%.
    """
    gridded = materialize(
        points.select(*by, *POSITION_COLUMNS, F.xxhash64("id", *by).alias("lot"))
    )
    gridded = with_cells(gridded, clique_cell_size(radius))
    totals, sampled_tiles = _sample_tiles(gridded, by, num_tiles)

    # Buffer each tile by two cells on every side to include all neighbours of its points.
    buffered = gridded
    for tile, cell in zip(_TILE, CELL_COLUMNS, strict=True):
        buffered = buffered.withColumn(
            tile,
            explode_cell_range(F.col(cell) - 2, F.col(cell) + 2, _CELLS_PER_TILE_SIDE),
        )
    in_tile = (F.struct(*_tile_columns()) == F.struct(*_TILE)).cast("int")
    strata = (
        buffered.join(broadcast_if_small(sampled_tiles), [*_TILE, *by])
        .groupBy(
            *CELL_COLUMNS,
            *_TILE,
            *by,
            F.pmod("lot", F.lit(num_strata)),
            (in_tile / F.col("chance")).alias("weight"),
        )
        .agg(
            F.min("lot").alias("id"),
            *(F.min_by(axis, "lot").alias(axis) for axis in POSITION_COLUMNS),
            F.count("*").alias("size"),
        )
    )
    strata = materialize(
        strata.select(*_TILE, *by, "id", *POSITION_COLUMNS, "size", "weight")
    )
    size, weight = F.col("size"), F.col("weight")
    within_strata = strata.select(*by, (weight * size * (size - 1) / 2).alias("pairs"))
    between_strata = find_pairs_within_radius(
        strata, radius, [*_TILE, *by], block_rows=None
    ).select(
        *by,
        ((weight + F.col("nearby_weight")) / 2 * size * F.col("nearby_size")).alias(
            "pairs"
        ),
    )
    estimate = F.coalesce(F.round(F.sum("pairs")).cast("long"), F.lit(0)).alias(
        "estimated_pairs"
    )
    return (
        union_all([totals, within_strata, between_strata])
        .groupBy(*by)
        .agg(F.sum("points").alias("point_count"), estimate)
    )


def _tile_columns() -> list[Column]:
    return [
        cell_index(cell, _CELLS_PER_TILE_SIDE).alias(tile)
        for tile, cell in zip(_TILE, CELL_COLUMNS, strict=True)
    ]


def _sample_tiles(
    gridded: DataFrame, by: Sequence[str], num_tiles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each group's point count (`points`) and the sampled tiles with their inclusion probability (`chance`).

    The probability scales with the tile's share of same-cell pairs, which can be computed from counts alone. Dense
    tiles are therefore always included, as is every tile when pairs are too rare for a sample to find.
    """
    cell_counts = gridded.groupBy(*CELL_COLUMNS, *by).count()
    size_aggs = F.sum("count").alias("points"), F.sum(F.pow("count", 2)).alias(
        "squares"
    )
    tile_stats = materialize(cell_counts.groupBy(*_tile_columns(), *by).agg(*size_aggs))
    same_cell_pairs = F.greatest(F.sum("squares") - F.sum("points"), F.lit(1.0)).alias(
        "sure_pairs"
    )
    totals = tile_stats.groupBy(*by).agg(
        F.sum("points").alias("points"), same_cell_pairs
    )
    probability = F.least(
        num_tiles * F.col("squares") / F.col("sure_pairs"), F.lit(1.0)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*_TILE, *by), 11) / float(1 << 53)
    with_totals = tile_stats.join(broadcast_if_small(totals.drop("points")), list(by))
    return totals, with_totals.filter(uniform_hash < probability).select(
        *_TILE, *by, probability.alias("chance")
    )


def _id_hash() -> Column:
    """Hash non-null ids, because sketches ignore empty strings but an empty id must still be counted."""
    return F.when(F.col("id").isNotNull(), F.xxhash64("id"))
