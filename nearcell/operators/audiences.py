"""Campaign targeting and per-audience filtering and masking of customer data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.geometry import POSITION_COLUMNS, DistanceMetric
from nearcell.operators.frames import DAY_KEY, explode_rows, with_week
from nearcell.operators.skew import broadcast_if_small
from nearcell.operators.spatial import radius_join
from nearcell.rules import EVENT_TYPES, RADIUS_M
from nearcell.sources.workspace import materialize

_WEEKDAYS = range(7)
_TARGET_KEY = ["id", "week", "event_type"]


def find_campaign_targets(
    daily_points: DataFrame,
    labels: DataFrame,
    min_days: int = 2,
    radius: float = RADIUS_M,
    event_types: Sequence[int] = EVENT_TYPES,
) -> DataFrame:
    """Find customers near an event type on at least `min_days` days of a week who had no such event that week.

    A first radius join against the distinct event positions selects the few qualifying customers. A second join
    counts their distinct neighbours with that event type.
    """
    points = materialize(daily_points.select(*DAY_KEY, "id", *POSITION_COLUMNS))
    events = labels.filter(F.col("event").isin(*event_types)).select(
        *DAY_KEY, "id", F.col("event").alias("event_type")
    )
    event_points = materialize(points.join(events.distinct(), ["id", *DAY_KEY]))
    exposures = radius_join(points, event_points.drop("id").distinct(), radius, DAY_KEY)
    exposures = (
        exposures.withColumnRenamed("nearby_event_type", "event_type")
        .select(*event_points.columns)
        .distinct()
    )
    customers_with_event = with_week(events).select(*_TARGET_KEY).distinct()
    targets = (
        _build_weekly_positions(exposures)
        .filter(F.col("days") >= min_days)
        .join(customers_with_event, _TARGET_KEY, "left_anti")
    )
    return _count_neighbours(
        materialize(targets), _build_weekly_positions(event_points), radius
    )


def _count_neighbours(
    targets: DataFrame, event_customers: DataFrame, radius: float
) -> DataFrame:
    """Count the distinct `event_customers` near each target per week, without shuffling the pairs.

    Rows on both sides hold the whole week's positions, so pairs already matched on an earlier day can be skipped and
    the distinct count becomes a sum. Event customers with identical weekly positions are pre-aggregated with a count.
    """

    def matched_on_earlier_day(day: int) -> Column:
        offset = (
            F.col(f"{axis}{day}") - F.col(f"nearby_{axis}{day}")
            for axis in POSITION_COLUMNS
        )
        return (F.col("weekday") > day) & DistanceMetric.EUCLIDEAN.within(
            *offset, radius
        )

    trajectory_counts = materialize(
        event_customers.groupBy(*event_customers.drop("id").columns).count()
    )
    new_neighbour_count = F.when(
        reduce(or_, map(matched_on_earlier_day, _WEEKDAYS[:-1])), 0
    ).otherwise(F.col("nearby_count"))
    return (
        radius_join(
            _explode_weekdays(targets),
            _explode_weekdays(trajectory_counts),
            radius,
            ["week", "weekday", "event_type"],
        )
        .groupBy(
            "week",
            F.col("id").alias("customer_id"),
            "event_type",
            F.col("days").alias("exposed_days"),
        )
        .agg(
            F.sum(new_neighbour_count).alias("nearby_customers"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def _build_weekly_positions(daily_points: DataFrame) -> DataFrame:
    """Count `days` and pivot positions into weekday columns (`east0`, etc.) per customer, week and event type."""
    weekday = F.weekday("feed_date")
    positions = (
        F.max(F.when(weekday == day, F.col(axis))).alias(f"{axis}{day}")
        for day in _WEEKDAYS
        for axis in POSITION_COLUMNS
    )
    return (
        with_week(daily_points)
        .groupBy(*_TARGET_KEY)
        .agg(F.count("*").alias("days"), *positions)
    )


def _explode_weekdays(weekly_positions: DataFrame) -> DataFrame:
    """Explode each weekly row into one row per `weekday` that has a position."""
    positions = explode_rows(
        ["weekday", *POSITION_COLUMNS],
        (
            (day, *(F.col(f"{axis}{day}") for axis in POSITION_COLUMNS))
            for day in _WEEKDAYS
        ),
    )
    return weekly_positions.select("*", positions).filter(F.col("east").isNotNull())


def apply_access_grants(points: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one row per audience and point in its granted communes, with restricted columns masked as null.

    Grants for a commune are additive, and a null flag grants nothing. This masks data but does not enforce access.
    """
    permissions = grants.groupBy("audience", "comuna").agg(
        F.bool_or("show_id").alias("show_id"),
        F.bool_or("show_position").alias("show_position"),
    )
    return points.join(broadcast_if_small(permissions), "comuna").select(
        "audience",
        "comuna",
        F.when(F.col("show_id"), F.col("id")).alias("customer_id"),
        *(
            F.when(F.col("show_position"), F.col(axis)).alias(axis)
            for axis in POSITION_COLUMNS
        ),
    )
