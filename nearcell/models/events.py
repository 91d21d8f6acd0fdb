"""Event type classification and event propensity models. Both rely on events being spatially clustered."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.events import has_event
from nearcell.functions.geometry import POSITION_COLUMNS
from nearcell.models.scoring import (
    AREA_LEVELS,
    fit_logistic_regression,
    compute_base_rate,
    smoothed_rate,
    with_area_totals,
)
from nearcell.operators.cleaning import filter_valid_labels, filter_valid_locations
from nearcell.operators.frames import collect_feed_dates
from nearcell.sources.workspace import materialize


def score_event_types(daily_labelled: DataFrame, cutoff: date) -> DataFrame:
    """Train on days before `cutoff` and predict the probability of a type 1 event for the remaining labelled points.

    The features are leave-one-out type 1 rates in the point's block and district, up to and including its feed
    date. A point whose `is_type1` disagrees with a confident `type1_probability` may be mislabelled.
    """
    points = daily_labelled.select(
        "feed_date",
        "id",
        *POSITION_COLUMNS,
        has_event(1).cast("int").alias("hits"),
        F.lit(1).alias("trials"),
    )
    points = materialize(points)
    is_training = F.col("feed_date") < cutoff
    is_type1 = F.col("hits") == 1
    prior = compute_base_rate(points.filter(is_training))

    def log_odds(area: str) -> Column:
        rate = smoothed_rate(
            F.col(f"{area}_hits") - F.col("hits"),
            F.col(f"{area}_trials") - 1,
            prior,
            weight=3,
        )
        return F.log(rate / (1 - rate))

    features_df = with_area_totals(points, up_to="feed_date")
    probability = fit_logistic_regression(
        features_df.filter(is_training),
        [log_odds(area) for area in AREA_LEVELS],
        is_type1,
    )
    return features_df.filter(~is_training).select(
        "feed_date",
        F.col("id").alias("customer_id"),
        is_type1.alias("is_type1"),
        probability.alias("type1_probability"),
    )


def score_propensity(
    geo: DataFrame, labels: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability of an event in the `horizon_days` from `cutoff` for each customer located before it.

    The model is trained on a snapshot taken one horizon earlier, so no data from `cutoff` onward leaks into the
    predictions. The features are the customer's observation frequency and the event days per observed day at
    customer, block and district level. `had_event` is the actual outcome.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_customer_snapshots(geo, labels, [training_cutoff, cutoff], horizon_days)
    )
    is_training = F.col("as_of") == training_cutoff
    prior = compute_base_rate(snapshots.filter(is_training))

    feed_dates = collect_feed_dates(geo.filter(F.col("feed_date") < cutoff))
    num_feed_days = F.when(
        is_training, sum(day < training_cutoff for day in feed_dates)
    ).otherwise(len(feed_dates))
    rates = [
        smoothed_rate(F.col("trials"), num_feed_days, 1 / 3, weight=3),
        smoothed_rate(F.col("hits"), F.col("trials"), prior, weight=10),
        *(
            smoothed_rate(
                F.col(f"{area}_hits"), F.col(f"{area}_trials"), prior, weight=20
            )
            for area in AREA_LEVELS
        ),
    ]
    features_df = with_area_totals(snapshots, by=["as_of"])
    probability = fit_logistic_regression(
        features_df.filter(is_training),
        [F.log(rate) for rate in rates],
        F.col("had_event"),
    )
    return features_df.filter(~is_training).select(
        F.col("id").alias("customer_id"),
        "had_event",
        probability.alias("event_probability"),
    )


def _build_customer_snapshots(
    geo: DataFrame, labels: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Snapshot each customer located before each as-of date: first position, observed days, event days and outcome."""
    locations_by_id = filter_valid_locations(
        geo.filter(F.col("feed_date") < max(as_of_dates))
    ).groupBy("id")
    location_history = locations_by_id.agg(
        F.min(F.struct("feed_date", "seq", *POSITION_COLUMNS)).alias("first"),
        F.collect_set("feed_date").alias("days_seen"),
    )
    events = (
        filter_valid_labels(labels)
        .groupBy("id")
        .agg(F.collect_set("feed_date").alias("event_days"))
    )
    as_of = F.col("as_of")

    def count_days_before(dates_col: str, end: Column) -> Column:
        return F.coalesce(
            F.array_size(F.filter(dates_col, lambda day: day < end)), F.lit(0)
        )

    past_event_days = count_days_before("event_days", as_of)
    customers = location_history.join(events, "id", "left").withColumn(
        "as_of", F.explode(F.lit(as_of_dates))
    )
    return customers.filter(F.col("first.feed_date") < as_of).select(
        "id",
        "as_of",
        *(f"first.{axis}" for axis in POSITION_COLUMNS),
        count_days_before("days_seen", as_of).alias("trials"),
        past_event_days.alias("hits"),
        (
            count_days_before("event_days", F.date_add(as_of, horizon_days))
            > past_event_days
        ).alias("had_event"),
    )
