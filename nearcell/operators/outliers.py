"""Outlier detection for incorrect positions, including those inside the valid area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.geometry import (
    POSITION_COLUMNS,
    finite_or_null,
    length,
    commune_bounding_box,
)
from nearcell.operators.quantiles import compute_exact_quantiles
from nearcell.operators.skew import broadcast_if_small
from nearcell.sources.workspace import materialize


def compute_commune_fences(points: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Compute Tukey fences per commune and axis: the exact quartiles, widened by `iqr_multiplier` times the IQR."""
    coordinates = points.unpivot("comuna", list(POSITION_COLUMNS), "axis", "value")
    quartiles = compute_exact_quantiles(
        coordinates, ["comuna", "axis"], "value", {"q1": 0.25, "q3": 0.75}
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences = {"low": F.col("q1") - margin, "high": F.col("q3") + margin}
    return quartiles.groupBy("comuna").agg(
        *(
            F.max(F.when(F.col("axis") == axis, fence)).alias(f"{axis}_{side}")
            for axis in POSITION_COLUMNS
            for side, fence in fences.items()
        )
    )


def find_iqr_outliers(
    points: DataFrame, iqr_multiplier: float = 3.0, tolerance: float = 0.001
) -> DataFrame:
    """Return the points more than `tolerance` metres outside their commune's Tukey fences.

    Uses quartiles because they are robust to outliers; a bounding box fitted to the data would never flag any point.
    """
    points = materialize(points.filter(F.col("comuna").isNotNull()))
    fences = broadcast_if_small(compute_commune_fences(points, iqr_multiplier))
    distance_outside = F.greatest(
        *(F.col(f"{axis}_low") - F.col(axis) for axis in POSITION_COLUMNS),
        *(F.col(axis) - F.col(f"{axis}_high") for axis in POSITION_COLUMNS),
    )
    outliers = points.join(fences, "comuna").filter(distance_outside > tolerance)
    return outliers.select(
        F.col("id").alias("customer_id"),
        "comuna",
        *POSITION_COLUMNS,
        *fences.columns[1:],
    )


def find_bounding_box_violations(geo: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the distinct raw rows with finite coordinates outside their declared commune's bounding box.

    `outside_m` is the distance to the box, and `swapped` flags rows that would be inside it with their axes swapped.
    """
    box = commune_bounding_box()
    finite_rows = geo.filter(
        finite_or_null("latitud").isNotNull() & finite_or_null("longitud").isNotNull()
    )
    violations = finite_rows.join(broadcast_if_small(boxes), "comuna").filter(
        ~box.contains("latitud", "longitud")
    )
    return violations.select(
        "seq",
        F.col("id").alias("customer_id"),
        "comuna",
        "latitud",
        "longitud",
        box.distance_from("latitud", "longitud").alias("outside_m"),
        box.contains("longitud", "latitud").alias("swapped"),
    ).distinct()


def find_location_spikes(
    daily_points: DataFrame, threshold_m: float = 100_000.0
) -> DataFrame:
    """Return points over `threshold_m` from both the previous and next point, when those are at most that far apart.

    Each customer has one point per day, so window partition size is bounded by the number of days.
    """
    customer_window = Window.partitionBy("id").orderBy("feed_date")
    current_point = F.struct("feed_date", *POSITION_COLUMNS)
    trajectories = daily_points.select(
        "id",
        current_point.alias("here"),
        F.lag(current_point).over(customer_window).alias("previous"),
        F.lead(current_point).over(customer_window).alias("next"),
    )

    def distance_between(start: str, end: str) -> Column:
        return length(
            *(
                F.col(f"{start}.{axis}") - F.col(f"{end}.{axis}")
                for axis in POSITION_COLUMNS
            )
        )

    from_previous = distance_between("previous", "here")
    to_next = distance_between("here", "next")
    return trajectories.filter(
        (from_previous > threshold_m)
        & (to_next > threshold_m)
        & (distance_between("previous", "next") <= threshold_m)
    ).select(
        F.col("id").alias("customer_id"),
        "here.*",
        F.col("previous.feed_date").alias("previous_date"),
        F.col("next.feed_date").alias("next_date"),
        from_previous.alias("from_previous_m"),
        to_next.alias("to_next_m"),
    )


def find_shared_positions(daily_points: DataFrame, min_customers: int = 5) -> DataFrame:
    """Return exact positions shared by at least `min_customers` on a day, with the 0 m pair count for those days.

    Real customer positions do not coincide to the centimetre. These are fallback locations, such as an antenna's,
    so their pairs are not evidence of proximity.
    """
    shared_positions = (
        daily_points.groupBy(*POSITION_COLUMNS, "feed_date")
        .count()
        .filter(F.col("count") >= min_customers)
    )
    return shared_positions.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("crowded_days"),
        F.max("count").alias("peak_customers"),
        F.sum(F.shiftright(F.col("count") * (F.col("count") - 1), 1)).alias(
            "zero_metre_pairs"
        ),
    )
