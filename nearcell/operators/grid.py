"""Square-grid aggregations for density maps, workload estimates and hotspots, with no pairwise point comparisons."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.geometry import CELL_COLUMNS, cell_columns
from nearcell.operators.frames import explode_rows
from nearcell.rules import RADIUS_M


def with_cells(points: DataFrame, cell_size: float = RADIUS_M) -> DataFrame:
    """Add `cell_x` and `cell_y`, the index of the grid cell containing each point."""
    return points.select("*", *cell_columns(cell_size))


def explode_to_adjacent_cells(
    cells: DataFrame, index_columns: tuple[str, str] = CELL_COLUMNS
) -> DataFrame:
    """Replicate each row to every cell in its 3x3 neighbourhood. `is_centre` marks the copy in the original cell."""
    (x, y), dx, dy = index_columns, F.col("_dx"), F.col("_dy")
    exploded = cells.select(
        "*", explode_rows(["_dx", "_dy"], product((-1, 0, 1), repeat=2))
    )
    shifted_columns = {
        x: F.col(x) + dx,
        y: F.col(y) + dy,
        "is_centre": (dx == 0) & (dy == 0),
    }
    return exploded.withColumns(shifted_columns).drop("_dx", "_dy")


def compute_density(points: DataFrame, cell_size: float = RADIUS_M) -> DataFrame:
    """Count total and labelled customers in each occupied cell and in its 3x3 neighbourhood."""
    cells = (
        with_cells(points, cell_size)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("all"), F.count("events").alias("labelled"))
    )
    blocks = (
        explode_to_adjacent_cells(cells)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum(F.when(F.col("is_centre"), F.col("all"))).alias("customers"),
            F.sum(F.when(F.col("is_centre"), F.col("labelled"))).alias(
                "labelled_customers"
            ),
            F.sum("all").alias("block_customers"),
            F.sum("labelled").alias("block_labelled"),
        )
    )
    return blocks.filter(F.col("customers").isNotNull())


def estimate_join_workload(points: DataFrame, cell_size: float = RADIUS_M) -> DataFrame:
    """Return a one-row distance join estimate: all pairs, same- or adjacent-cell pairs, and the largest cell count."""

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    def count_unordered_pairs(ordered_count: Column) -> Column:
        return F.shiftright(ordered_count, 1)

    point_count = sum_or_zero(F.col("customers"))
    labelled_count = sum_or_zero(F.col("labelled_customers"))
    return compute_density(points, cell_size).agg(
        point_count.alias("point_count"),
        labelled_count.alias("labelled_count"),
        F.coalesce(F.max("customers"), F.lit(0)).alias("densest_cell"),
        count_unordered_pairs(labelled_count * (labelled_count - 1)).alias(
            "naive_pairs"
        ),
        count_unordered_pairs(
            sum_or_zero(F.col("labelled_customers") * F.col("block_labelled"))
            - labelled_count
        ).alias("candidate_pairs"),
        (labelled_count * (point_count - 1)).alias("naive_event_pairs"),
        (
            sum_or_zero(F.col("customers") * F.col("block_labelled")) - labelled_count
        ).alias("candidate_event_pairs"),
    )


def find_hotspots(
    daily_points: DataFrame, top: int = 5, cell_size: float = RADIUS_M
) -> DataFrame:
    """Return the `top` cells by peak daily customer count for each non-null commune.

    Spark applies the rank limit in each task before the shuffle, so a large commune does not cause skew.
    """
    commune_points = with_cells(
        daily_points.filter(F.col("comuna").isNotNull()), cell_size
    )
    daily_counts = commune_points.groupBy(*CELL_COLUMNS, "comuna", "feed_date").agg(
        F.count("*").alias("load")
    )
    cells = daily_counts.groupBy(*CELL_COLUMNS, "comuna").agg(
        F.max("load").alias("peak_customers"),
        F.min_by("feed_date", F.struct(-F.col("load"), "feed_date")).alias("peak_date"),
        F.sum("load").alias("customer_days"),
        F.count("*").alias("active_days"),
    )
    rank_window = Window.partitionBy("comuna").orderBy(
        F.desc("peak_customers"), F.desc("customer_days"), *CELL_COLUMNS
    )
    ranked = cells.withColumn("hotspot_rank", F.row_number().over(rank_window)).filter(
        F.col("hotspot_rank") <= top
    )
    return ranked.select("comuna", "hotspot_rank", *cells.drop("comuna").columns)
