"""Anomaly detection for positions that pass the range check but are probably corrupt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.geometry import POSITION_COLUMNS, length
from nearcell.operators.skew import broadcast_if_small
from nearcell.sources.workspace import materialize

# Minimum number of observations needed to estimate a customer or commune baseline.
MIN_OBSERVATIONS = 3

# Lower bound on the spread, in metres, so that ordinary movement across town is not flagged.
MIN_SPREAD_M = 10_000.0

# Distance from the baseline, in multiples of the spread, at which a position scores 0.5.
ANOMALY_THRESHOLD_SPREADS = 4.0


def score_locations(daily_points: DataFrame) -> DataFrame:
    """Return each point's `anomaly_score` (0 to 1), the underlying distances and `is_anomaly` (score above 0.5).

    Baseline positions and spreads use quantiles to be robust to corrupt points. A point must be an outlier for both
    its customer and its commune: a travelling customer still matches the reported commune, and a point with the wrong
    commune still matches the customer's baseline. The score is halved when only one baseline is available.
    """
    points = materialize(_with_customer_baselines(daily_points))
    with_baselines = points.join(
        broadcast_if_small(_compute_commune_baselines(points)), "comuna", "left"
    )
    commune_distance = length(
        F.col("east") - F.col("centre_east"), F.col("north") - F.col("centre_north")
    )
    normalized_distance = F.least(
        F.col("from_usual_m") / F.greatest("customer_spread", F.lit(MIN_SPREAD_M)),
        commune_distance / F.greatest("commune_spread", F.lit(MIN_SPREAD_M)),
    )
    confidence = F.when(
        F.col("from_usual_m").isNull() | commune_distance.isNull(), 0.5
    ).otherwise(1.0)
    score = F.coalesce(
        confidence
        * (1 - 1 / (1 + (normalized_distance / ANOMALY_THRESHOLD_SPREADS) ** 2)),
        F.lit(0.0),
    )
    return with_baselines.select(
        "feed_date",
        F.col("id").alias("customer_id"),
        "comuna",
        *POSITION_COLUMNS,
        "from_usual_m",
        commune_distance.alias("from_commune_m"),
        score.alias("anomaly_score"),
        (score > 0.5).alias("is_anomaly"),
    )


def _with_customer_baselines(daily_points: DataFrame) -> DataFrame:
    """Add `from_usual_m` and `customer_spread`. Window size is bounded because a customer has one point per day."""
    customer_window = Window.partitionBy("id")
    baseline_distance = length(
        *(
            F.col(axis) - F.median(axis).over(customer_window)
            for axis in POSITION_COLUMNS
        )
    )
    with_distance = daily_points.withColumn(
        "from_usual_m",
        F.when(
            F.count("*").over(customer_window) >= MIN_OBSERVATIONS, baseline_distance
        ),
    )
    return with_distance.withColumn(
        "customer_spread", F.median("from_usual_m").over(customer_window)
    )


def _compute_commune_baselines(points: DataFrame) -> DataFrame:
    """Compute each commune's centre and spread using quantile sketches, which keep memory bounded for large communes.

    The spread uses the 5th to 95th percentile range, since a commune often has one town and several remote villages.
    """
    east, north = (
        F.percentile_approx(axis, [0.05, 0.5, 0.95], 1000) for axis in POSITION_COLUMNS
    )
    baselines = (
        points.filter(F.col("comuna") != "")
        .groupBy("comuna")
        .agg(
            F.count("*").alias("sightings"),
            east[1].alias("centre_east"),
            north[1].alias("centre_north"),
            (length(east[2] - east[0], north[2] - north[0]) / 2).alias(
                "commune_spread"
            ),
        )
    )
    return baselines.filter(F.col("sightings") >= MIN_OBSERVATIONS)
