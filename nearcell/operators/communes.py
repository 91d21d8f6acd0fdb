"""Commune rankings and comparisons. Window functions run after aggregating to commune level."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.dates import week_start
from nearcell.functions.geometry import length
from nearcell.operators.cleaning import filter_valid_labels
from nearcell.rules import EVENT_TYPES


def with_rank_and_share(
    totals: DataFrame,
    count_col: str,
    by: Sequence[str] = (),
    rank: Callable[[], Column] = F.dense_rank,
) -> DataFrame:
    """Add each commune's `national_rank` by `count_col` and its `pct_of_national_total`."""
    national_window = Window.partitionBy(*by)
    return totals.withColumns(
        {
            "national_rank": rank().over(national_window.orderBy(F.desc(count_col))),
            "pct_of_national_total": 100.0
            * F.col(count_col)
            / F.sum(count_col).over(national_window),
        }
    )


def rank_by_events(
    points: DataFrame, labels: DataFrame, event_type: int = 2, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` communes by event count, including ties. Each event counts once, in its customer's commune."""
    total_col = f"total_type{event_type}_events"
    event_counts = (
        labels.filter(F.col("event") == event_type)
        .groupBy("id")
        .agg(F.count_distinct("seq").alias("n"))
    )
    totals = (
        points.join(event_counts, "id")
        .groupBy("comuna")
        .agg(F.sum("n").alias(total_col))
    )
    ranked = with_rank_and_share(totals, total_col, rank=F.rank).filter(
        F.col("national_rank") <= top_n
    )
    return ranked.withColumn(
        "pct_of_national_total", F.round("pct_of_national_total", 4)
    )


def compute_weekly_trend(
    daily_points: DataFrame, event_types: Sequence[int] = EVENT_TYPES
) -> DataFrame:
    """Count events per commune, week and type, with national rank, share and week-over-week change."""
    counts = (
        daily_points.withColumn("event_type", F.explode("events"))
        .filter(F.col("event_type").isin(*event_types))
        .groupBy(week_start("feed_date").alias("week_start"), "comuna", "event_type")
        .agg(F.count("*").alias("event_count"))
    )
    previous_week_window = (
        Window.partitionBy("comuna", "event_type")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_count = F.coalesce(
        F.sum("event_count").over(previous_week_window), F.lit(0)
    )
    ranked = with_rank_and_share(counts, "event_count", by=["week_start", "event_type"])
    return ranked.withColumn("weekly_change", F.col("event_count") - previous_count)


def spans(points: DataFrame) -> DataFrame:
    """Compute the centroid of each commune's points and the distance between its westernmost and easternmost points."""
    west_to_east = F.struct("east", "north", "id")
    westernmost = F.min(west_to_east)
    easternmost = F.max(west_to_east)
    return points.groupBy("comuna").agg(
        F.count("*").alias("customers"),
        F.avg("east").alias("avg_lat"),
        F.avg("north").alias("avg_lon"),
        westernmost["id"].alias("low_id"),
        easternmost["id"].alias("high_id"),
        (easternmost["east"] - westernmost["east"]).alias("lat_range"),
        length(
            easternmost["east"] - westernmost["east"],
            easternmost["north"] - westernmost["north"],
        ).alias("span_m"),
    )


def measure_join_fanout(geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure the fan-out (rows per customer) of joining the raw feeds on `id`, by commune and event type.

    Avoids running the full join by pre-aggregating locations per id, commune and day, and labels per id and event type.
    """
    event_counts = (
        filter_valid_labels(labels)
        .groupBy("id", "event", "feed_date")
        .count()
        .groupBy("id", F.col("event").alias("event_type"))
        .agg(
            F.sum("count").alias("events"),
            F.map_from_entries(F.collect_list(F.struct("feed_date", "count"))).alias(
                "events_on"
            ),
        )
    )
    location_counts = geo.groupBy("id", "feed_date", "comuna").count()
    same_day_events = F.coalesce(F.try_element_at("events_on", "feed_date"), F.lit(0))
    customer_matches = (
        location_counts.join(event_counts, "id")
        .groupBy("id", "comuna", "event_type")
        .agg(
            F.sum(F.col("count") * F.col("events")).alias("any_day"),
            F.sum(F.col("count") * same_day_events).alias("same_day"),
        )
    )
    return customer_matches.groupBy("comuna", "event_type").agg(
        F.sum("any_day").alias("raw_matches"),
        F.sum("same_day").alias("same_day_matches"),
        F.count("*").alias("customers"),
        (F.sum("any_day") / F.count("*")).alias("inflation"),
    )


def preview(geo: DataFrame, comuna: str | None, num_rows: int = 10) -> DataFrame:
    """Return a commune's first `num_rows` distinct raw rows, ordered by `seq`, without further cleaning."""
    commune_rows = geo.filter(F.col("comuna") == F.lit(comuna)).select(
        "seq", "id", "comuna", "latitud", "longitud", "feed_date"
    )
    return commune_rows.distinct().orderBy("seq").limit(num_rows)
