"""Flat pair summaries for analysts, built from stored `build_pair_table` output or from `build_weighted_pairs`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.digests import pack_string, unpacked
from nearcell.functions.geometry import CELL_COLUMNS, POSITION_COLUMNS
from nearcell.operators.dedup import keep_latest
from nearcell.operators.frames import union_all, with_week
from nearcell.operators.grid import with_cells
from nearcell.operators.pairs import rename_output_columns
from nearcell.operators.skew import (
    BLOCK_ROWS,
    broadcast_if_small,
    find_skewed_keys,
    with_running_counts,
)
from nearcell.operators.spatial import (
    clique_cell_size,
    radius_join,
    find_pairs_within_radius,
)
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize


def build_weighted_pairs(
    points: DataFrame,
    radius: float = RADIUS_M,
    by: Sequence[str] = (),
    stack_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build a weighted alternative to `build_pair_table` for callers that only aggregate the pairs.

    Each row represents `pairs` pairs, of which `crossing` span two communes. A position with more than `stack_rows`
    points is a hotspot. A customer near a hotspot gets a single row covering all larger ids there, so the cost of a
    hotspot scales with its point count rather than its pair count.
    """
    points = materialize(points)
    position_keys = [*POSITION_COLUMNS, *by]
    hotspots = find_skewed_keys(points, points, position_keys, stack_rows)
    if hotspots is None:
        matches = _add_pair_weights(find_pairs_within_radius(points, radius, by))
    else:
        hotspots = hotspots.select(*position_keys)
        regular_matches = radius_join(
            points,
            points.join(broadcast_if_small(hotspots), position_keys, "left_anti"),
            radius,
            by,
        )
        hotspot_matches = _count_larger_ids(
            radius_join(points, hotspots, radius, by), by
        )
        matches = union_all(
            [
                _add_pair_weights(
                    regular_matches.filter(F.col("id") < F.col("nearby_id"))
                ),
                hotspot_matches,
            ]
        )
    return rename_output_columns(
        matches.select(*points.columns, "distance_m", "pairs", "crossing")
    )


def summarize_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the BI table: pair count and mean and minimum distance per `customer_id` and customer event type.

    Each pair is attributed only to its smaller id. `neighbourhood.summarize_neighbours` counts it for both customers.
    """
    customers = _add_pair_weights(pairs).groupBy(
        *by, "customer_id", "comuna", "customer_events"
    )
    customers = customers.agg(
        F.sum("pairs").alias("nearby_count"),
        F.round(_mean_distance(), 2).alias("avg_distance_m"),
        F.round(F.min("distance_m"), 2).alias("min_distance_m"),
    )
    by_event_type = customers.withColumn(
        "customer_events", F.explode("customer_events")
    )
    return by_event_type.withColumnRenamed("customer_events", "event_type")


def derive_summary_keys(
    labelled_points: DataFrame, radius: float = RADIUS_M, by: Sequence[str] = ()
) -> DataFrame:
    """Derive the rows of `summarize_pairs`, minus the measures, from the points without enumerating pairs.

    A customer appears if any neighbour has a larger id. In a cell small enough that all its points are neighbours,
    this holds for every id but the largest, so only one point per cell needs a radius search, regardless of density.
    """
    labelled_points = materialize(labelled_points)
    positions = labelled_points.select(*by, "id", *POSITION_COLUMNS)
    max_id_points = keep_latest(
        with_cells(positions, clique_cell_size(radius)),
        [*CELL_COLUMNS, *by],
        order=["id"],
    ).drop(*CELL_COLUMNS)
    unpaired = (
        radius_join(positions, materialize(max_id_points), radius, by)
        .groupBy(F.col("nearby_id").alias("customer_id"), *by)
        .agg(F.bool_or(F.col("id") > F.col("nearby_id")).alias("paired"))
        .filter(~F.col("paired"))
    )
    customers = labelled_points.withColumnRenamed("id", "customer_id").join(
        unpaired, ["customer_id", *by], "left_anti"
    )
    return customers.select(
        *by, "customer_id", "comuna", F.explode("events").alias("event_type")
    )


def proximity_summary(daily_pairs: DataFrame) -> DataFrame:
    """Count customers and pairs per day, commune and customer event type. Empty communes are treated as null."""
    commune = F.nullif(F.col("comuna"), F.lit("")).alias("commune")
    return (
        summarize_pairs(daily_pairs, ["feed_date"])
        .groupBy("feed_date", commune, "event_type")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("nearby_count").alias("proximity_events"),
        )
    )


def commune_metrics(daily_points: DataFrame, daily_pairs: DataFrame) -> DataFrame:
    """Compute weekly commune metrics: located and labelled customers, pairs, cross-commune pairs and mean distance.

    Customers and pairs are combined with a union rather than a join, so null communes need no special handling.
    """
    customers = (
        with_week(daily_points)
        .groupBy(
            pack_string("id").alias("id"), "week", pack_string("comuna").alias("comuna")
        )
        .agg(F.bool_or(F.col("events").isNotNull()).alias("labelled"))
        .select("week", unpacked("comuna").alias("comuna"), "labelled")
    )
    pairs = with_week(_add_pair_weights(daily_pairs)).select(
        "week", "comuna", "distance_m", "pairs", "crossing"
    )
    return (
        union_all([customers, pairs])
        .groupBy("week", "comuna")
        .agg(
            F.count("labelled").alias("customers"),
            F.count_if("labelled").alias("labelled_customers"),
            F.coalesce(F.sum("pairs"), F.lit(0)).alias("pair_count"),
            F.coalesce(F.sum("crossing"), F.lit(0)).alias("cross_commune_pairs"),
            _mean_distance().alias("avg_distance_m"),
        )
    )


def _add_pair_weights(pairs: DataFrame) -> DataFrame:
    """Add the weight columns of `build_weighted_pairs` to unweighted pairs. `crossing` is 1 if the communes differ."""
    if "pairs" in pairs.columns:
        return pairs
    if "nearby_comuna" in pairs.columns:
        pairs = pairs.withColumn(
            "crossing", (F.col("comuna") != F.col("nearby_comuna")).cast("int")
        )
    return pairs.withColumn("pairs", F.lit(1))


def _count_larger_ids(hotspot_matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each point at or near a hotspot, count the hotspot's larger ids using a running count by descending id."""
    hotspot_keys = ["nearby_east", "nearby_north", *by]
    id_desc = F.desc("id")
    in_hotspot = F.col("distance_m") == 0
    has_commune = F.col("comuna").isNotNull()
    counts = with_running_counts(
        hotspot_matches,
        hotspot_keys,
        id_desc,
        {"pairs": in_hotspot, "with_commune": in_hotspot & has_commune},
    )
    counts = counts.withColumn("commune", F.coalesce("comuna", F.lit("")))
    counts = with_running_counts(
        counts,
        [*hotspot_keys, "commune"],
        id_desc,
        {"same_commune": in_hotspot & has_commune},
    )
    cross_commune_count = F.when(
        has_commune, F.col("with_commune") - F.col("same_commune")
    )
    return counts.filter(F.col("pairs") > 0).withColumn("crossing", cross_commune_count)


def _mean_distance() -> Column:
    return F.sum(F.col("pairs") * F.col("distance_m")) / F.sum("pairs")
