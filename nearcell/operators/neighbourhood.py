"""Per-customer neighbourhood statistics, computed without enumerating customer pairs.

Customers at the same position share a neighbourhood, so they are pre-aggregated into counts per position. The radius
join runs on these positions without customer ids, and its matches are partially aggregated in the same task. A million
customers at one antenna thus become a single row, while the join splits up dense clusters of distinct positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.events import has_event
from nearcell.functions.geometry import POSITION_COLUMNS, DistanceMetric
from nearcell.operators.cleaning import (
    attach_events,
    clean_labels,
    filter_valid_locations,
    drop_null_rows,
)
from nearcell.operators.counting import count_nearby_points
from nearcell.operators.frames import DAY_KEY, explode_rows
from nearcell.operators.spatial import nearby_offset, radius_join
from nearcell.rules import EVENT_TYPES, RADIUS_M
from nearcell.sources.workspace import materialize


def count_per_position(
    points: DataFrame, groups: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct position, with a point count for each named group."""
    return points.groupBy(*POSITION_COLUMNS, *by).agg(
        *(F.count_if(condition).alias(name) for name, condition in groups.items())
    )


def with_neighbour_stats(
    points: DataFrame,
    groups: Mapping[str, Column],
    radius: float = RADIUS_M,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add statistics on each point's neighbours within the radius, for each named group.

    Each group is defined by a condition that must never be null. Adds `<name>_count`, `<name>_avg_m` (mean distance)
    and `<name>_min_m` (minimum distance). Both distances are null if the point has no neighbours in the group.
    """
    points = materialize(points)
    position_counts = materialize(count_per_position(points, groups, by))
    nonempty_positions = position_counts.filter(
        reduce(or_, (F.col(name) > 0 for name in groups))
    )
    distance = F.col("distance_m")
    agg_exprs, stat_columns = [], []
    for name, condition in groups.items():
        nearby_count = F.col(f"nearby_{name}")
        agg_exprs += [
            F.sum(nearby_count).alias(f"_{name}_total"),
            F.sum(nearby_count * distance).alias(f"_{name}_metres"),
            F.sum(F.when(distance == 0, nearby_count)).alias(f"_{name}_here"),
            F.min(F.when((nearby_count > 0) & (distance > 0), distance)).alias(
                f"_{name}_elsewhere"
            ),
        ]
        self_count = condition.cast("int")
        neighbour_count = F.coalesce(f"_{name}_total", F.lit(0)) - self_count
        min_distance = F.when(F.col(f"_{name}_here") > self_count, 0.0).otherwise(
            F.col(f"_{name}_elsewhere")
        )
        stat_columns += [
            neighbour_count.alias(f"{name}_count"),
            F.try_divide(f"_{name}_metres", neighbour_count).alias(f"{name}_avg_m"),
            min_distance.alias(f"{name}_min_m"),
        ]
    position_stats = (
        radius_join(
            position_counts.select(*POSITION_COLUMNS, *by),
            nonempty_positions,
            radius,
            by,
        )
        .groupBy(*POSITION_COLUMNS, *by)
        .agg(*agg_exprs)
    )
    return points.join(position_stats, [*POSITION_COLUMNS, *by], "left").select(
        *points.columns, *stat_columns
    )


def event_groups() -> dict[str, Column]:
    """Return the default neighbour groups: `customers` for all points, `type1` and `type2` for those with that event."""
    return {
        "customers": F.lit(True),
        **{f"type{event_type}": has_event(event_type) for event_type in EVENT_TYPES},
    }


def summarize_neighbours(labelled: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Build the BI table from both sides of each pair, so counts and minimum distances cover all labelled neighbours."""
    neighbour_stats = with_neighbour_stats(labelled, {"nearby": F.lit(True)}, radius)
    return neighbour_stats.filter(F.col("nearby_count") > 0).select(
        F.col("id").alias("customer_id"),
        "comuna",
        F.explode("events").alias("event_type"),
        "nearby_count",
        F.round("nearby_avg_m", 2).alias("avg_distance_m"),
        F.round("nearby_min_m", 2).alias("min_distance_m"),
    )


def exposure(points: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Return the neighbour count and mean distance per customer and neighbour event type, including unknown types."""
    points = materialize(points.select("id", *POSITION_COLUMNS, "events"))
    # Append a null event to every point, so one aggregation yields both the distinct positions and their event counts.
    events = F.explode_outer(F.array_append("events", F.lit(None).cast("int"))).alias(
        "event"
    )
    position_counts = materialize(
        points.select(*POSITION_COLUMNS, events)
        .groupBy(*POSITION_COLUMNS, "event")
        .count()
    )
    positions = position_counts.filter(F.col("event").isNull()).select(
        *POSITION_COLUMNS
    )
    position_stats = (
        radius_join(positions, drop_null_rows(position_counts, ["event"]), radius)
        .groupBy(*POSITION_COLUMNS, F.col("nearby_event").alias("event_type"))
        .agg(
            F.sum("nearby_count").alias("total"),
            F.sum(F.col("nearby_count") * F.col("distance_m")).alias("metres"),
        )
    )
    neighbour_count = F.col("total") - has_event(F.col("event_type")).cast("int")
    exposed = points.join(position_stats, list(POSITION_COLUMNS)).filter(
        neighbour_count > 0
    )
    return exposed.select(
        F.col("id").alias("customer_id"),
        "event_type",
        (F.col("metres") / neighbour_count).alias("avg_distance"),
        neighbour_count.alias("count_events"),
    )


def build_customer_features(
    geo: DataFrame, labels: DataFrame, radius: float = RADIUS_M
) -> DataFrame:
    """Build one feature row per located customer from the raw feeds: days seen, own events, density and nearby events."""
    points = (
        filter_valid_locations(geo)
        .groupBy("id")
        .agg(
            *(
                F.min_by(name, "seq").alias(name)
                for name in ("comuna", *POSITION_COLUMNS)
            ),
            F.size(F.collect_set("feed_date")).cast("long").alias("days_seen"),
        )
    )
    points = attach_events(points, clean_labels(labels), how="left")
    neighbour_stats = with_neighbour_stats(
        points, {**event_groups(), "labelled": F.col("events").isNotNull()}, radius
    )
    return neighbour_stats.select(
        F.col("id").alias("customer_id"),
        "comuna",
        F.col("east").alias("east_m"),
        F.col("north").alias("north_m"),
        "days_seen",
        *(
            has_event(event_type).alias(f"has_type{event_type}")
            for event_type in EVENT_TYPES
        ),
        *(F.col(f"{name}_count").alias(f"nearby_{name}") for name in event_groups()),
        F.col("labelled_min_m").alias("min_event_distance_m"),
        F.col("labelled_avg_m").alias("avg_event_distance_m"),
    )


def sweep_radii(
    points: DataFrame, radii: Sequence[int], event_types: Sequence[int] = EVENT_TYPES
) -> DataFrame:
    """Per radius and event type, count the matches to a neighbour with that event and the customers with any match.

    Runs a single join at the largest radius, then buckets each match by the smallest radius that contains it.
    """
    radii = sorted(radii)
    groups = {
        "customers": F.lit(True),
        **{f"type{event_type}": has_event(event_type) for event_type in event_types},
    }
    position_counts = materialize(count_per_position(points, groups))
    counts_by_type = explode_rows(
        ["event", "count"],
        ((event_type, F.col(f"type{event_type}")) for event_type in event_types),
    )
    event_positions = position_counts.select(*POSITION_COLUMNS, counts_by_type).filter(
        F.col("count") > 0
    )
    radius_bucket = F.coalesce(
        *(
            F.when(DistanceMetric.EUCLIDEAN.within(*nearby_offset(), radius), radius)
            for radius in radii
        )
    )
    customers_with_event = F.coalesce(
        *(
            F.when(F.col("nearby_event") == event_type, F.col(f"type{event_type}"))
            for event_type in event_types
        )
    )
    matches = radius_join(position_counts, event_positions, radii[-1]).withColumn(
        "ring", radius_bucket
    )

    def sum_within_radius(radius: int, value: Column) -> Column:
        return F.sum(F.when(F.col("ring") <= radius, value))

    nearby_count = F.col("nearby_count")
    radius_totals = (
        (
            radius,
            sum_within_radius(radius, nearby_count),
            sum_within_radius(radius, nearby_count * F.col("distance_m")),
        )
        for radius in radii
    )
    position_stats = matches.groupBy(
        *POSITION_COLUMNS,
        "nearby_event",
        "customers",
        customers_with_event.alias("carriers"),
    ).agg(explode_rows(["radius_m", "total", "metres"], radius_totals))

    def build_summary_row(radius: int, event_type: int) -> tuple:
        def sum_matching(value: Column) -> Column:
            condition = (
                (F.col("radius_m") == radius)
                & (F.col("nearby_event") == event_type)
                & (F.col("total") > 0)
            )
            return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

        # Exclude self-matches: a customer who is the only one in range with the event does not count as reached.
        match_count = sum_matching(
            F.col("customers") * F.col("total") - F.col("carriers")
        )
        customers_reached = sum_matching(
            F.col("customers")
            - F.when(F.col("total") == 1, F.col("carriers")).otherwise(0)
        )
        return (
            radius,
            event_type,
            match_count,
            customers_reached,
            F.try_divide(
                sum_matching(F.col("customers") * F.col("metres")), match_count
            ),
        )

    output_columns = [
        "radius_m",
        "event_type",
        "matches",
        "customers_reached",
        "avg_distance_m",
    ]
    return position_stats.agg(
        explode_rows(
            output_columns,
            (
                build_summary_row(radius, event_type)
                for radius in radii
                for event_type in event_types
            ),
        )
    )


def compute_colocation(
    daily_labelled: DataFrame, radius: float = RADIUS_M
) -> DataFrame:
    """Count same-day co-occurrences within the radius for each pair of event types, with their `lift` over chance."""
    neighbour_count = F.col("nearby_count") - (
        F.col("events") == F.col("nearby_events")
    ).cast("int")
    event_set_pairs = (
        count_nearby_points(daily_labelled, radius, DAY_KEY, kinds=["events"])
        .groupBy("events", "nearby_events")
        .agg(F.sum(F.col("count") * neighbour_count).alias("pairs"))
    )
    link_counts = (
        event_set_pairs.filter(F.col("pairs") > 0)
        .withColumn("event_type", F.explode("events"))
        .withColumn("nearby_event_type", F.explode("nearby_events"))
        .groupBy("event_type", "nearby_event_type")
        .agg(F.sum("pairs").alias("links"))
    )

    def sum_links(*partition_columns: str) -> Column:
        return (
            F.sum("links").over(Window.partitionBy(*partition_columns)).cast("double")
        )

    lift = (
        F.col("links")
        * sum_links()
        / (sum_links("event_type") * sum_links("nearby_event_type"))
    )
    return link_counts.withColumn("lift", lift)
