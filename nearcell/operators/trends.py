"""Recurrence and week-over-week changes in the daily history of customer pairs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.dates import week_start
from nearcell.operators.frames import explode_rows
from nearcell.operators.pairs import PAIR_KEY


def find_recurring_pairs(daily_pairs: DataFrame, min_days: int = 2) -> DataFrame:
    """Return pairs seen on at least `min_days` days, with their longest streak of consecutive calendar days.

    A pair has one row per day, so the number of days bounds each window partition. All three steps share one shuffle.
    """
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = F.date_sub(
        "feed_date",
        F.row_number().over(Window.partitionBy(*PAIR_KEY).orderBy("feed_date")),
    )
    streaks = (
        daily_pairs.withColumn("run", streak_id)
        .groupBy(*PAIR_KEY, "run")
        .agg(
            F.count("*").alias("days"),
            F.min("feed_date").alias("first_date"),
            F.max("feed_date").alias("last_date"),
            F.sum("distance_m").alias("metres"),
        )
    )
    pairs = streaks.groupBy(*PAIR_KEY).agg(
        F.sum("days").alias("days_together"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("days").alias("longest_streak"),
        (F.sum("metres") / F.sum("days")).alias("avg_distance_m"),
    )
    return pairs.filter(F.col("days_together") >= min_days)


def classify_weekly_changes(
    daily_pairs: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Classify pairs as `new`, `kept` or `gone` for each week after that of `first_day` through that of `last_day`.

    Each row is exploded into its own week and the next, so the comparison is one aggregation instead of a self-join.
    """
    week = week_start("feed_date")
    pair_weeks = daily_pairs.select(
        *PAIR_KEY,
        explode_rows(
            ["week_start", "is_current"], [(week, True), (F.date_add(week, 7), False)]
        ),
    )
    rows_in_range = pair_weeks.filter(
        (F.col("week_start") > F.lit(first_day))
        & (F.col("week_start") <= F.lit(last_day))
    )
    status = (
        F.when(F.bool_and("is_current"), "new")
        .when(F.bool_or("is_current"), "kept")
        .otherwise("gone")
    )
    return rows_in_range.groupBy("week_start", *PAIR_KEY).agg(status.alias("status"))
