"""Commune models: imputation of missing communes and forecasting of customer counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.dates import date_range
from nearcell.functions.geometry import CELL_COLUMNS
from nearcell.operators.frames import collect_feed_dates, explode_rows
from nearcell.operators.grid import with_cells
from nearcell.operators.skew import broadcast_if_small
from nearcell.sources.workspace import materialize

# Cell size of the finest voting grid, in metres, and the bit shift for each grid level. The last level is one cell.
_VOTE_CELL_M = 400.0
_GRID_SHIFTS = (0, 2, 4, 6, 9, 63)


def impute_communes(points: DataFrame, min_votes: int = 3) -> DataFrame:
    """Return points with a null or empty commune, adding `predicted_comuna` by plurality vote of nearby points.

    Uses the smallest nested cell in which a commune gets at least `min_votes` votes, so that one mislabelled point
    does not decide the result. Falls back to the smallest cell with any votes.
    """
    gridded = with_cells(materialize(points), _VOTE_CELL_M)
    has_commune = F.coalesce(F.col("comuna") != "", F.lit(False))
    vote_counts = (
        gridded.filter(has_commune)
        .groupBy(*CELL_COLUMNS, "comuna")
        .agg(F.count("*").alias("votes"))
    )
    area_keys = ["shift", "area_x", "area_y"]
    top_communes = (
        _explode_grid_levels(vote_counts)
        .groupBy(*area_keys, "comuna")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*area_keys)
        .agg(
            F.min_by("comuna", F.struct(-F.col("votes"), "comuna")).alias("winner"),
            F.max("votes").alias("votes"),
        )
    )
    missing_commune = gridded.filter(~has_commune).drop("comuna")
    predictions = (
        _explode_grid_levels(missing_commune.select(*CELL_COLUMNS).distinct())
        .join(broadcast_if_small(top_communes), area_keys)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.min_by("winner", F.struct(F.col("votes") < min_votes, "shift")).alias(
                "predicted_comuna"
            )
        )
    )
    return missing_commune.join(
        broadcast_if_small(predictions), list(CELL_COLUMNS), "left"
    ).drop(*CELL_COLUMNS)


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    levels = (
        (shift, *(F.shiftright(index, shift) for index in CELL_COLUMNS))
        for shift in _GRID_SHIFTS
    )
    return cells.select("*", explode_rows(["shift", "area_x", "area_y"], levels))


def forecast_load(
    daily_points: DataFrame, start: date, horizon_days: int = 7, shrinkage: float = 20.0
) -> DataFrame:
    """Return forecast and actual counts of located customers per non-null commune for `horizon_days` from `start`.

    The forecast is the product of the commune's mean before `start`, a national weekday factor and a commune-specific
    weekday factor. The commune factor is shrunk toward 1 by adding `shrinkage` pseudo-observations that follow the
    national pattern. Days without a feed delivery are excluded from the history rather than counted as zeros.
    """
    daily_counts = materialize(daily_points.groupBy("comuna", "feed_date").count())
    history = daily_counts.filter(F.col("feed_date") < start)
    observed_weekdays = [day.weekday() for day in collect_feed_dates(history)]
    forecast_dates = date_range(start, start + timedelta(days=horizon_days - 1))

    def sum_counts_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_history = F.col("feed_date") < start
    forecast_rows = (
        (
            day,
            sum_counts_if(F.col("feed_date") == day),
            sum_counts_if(is_history & (F.weekday("feed_date") == day.weekday())),
            observed_weekdays.count(day.weekday()),
        )
        for day in forecast_dates
    )
    commune_stats = (
        daily_counts.filter(F.col("comuna").isNotNull())
        .groupBy("comuna")
        .agg(
            (sum_counts_if(is_history) / max(len(observed_weekdays), 1)).alias("mean"),
            explode_rows(
                ["forecast_date", "actual_customers", "observed", "weekdays"],
                forecast_rows,
            ),
        )
        .filter(F.col("mean") > 0)
    )
    national_window = Window.partitionBy("forecast_date")
    baseline = F.col("mean") * F.col("weekdays")
    national_factor = (F.sum("observed").over(national_window) + shrinkage) / (
        F.sum(baseline).over(national_window) + shrinkage
    )
    commune_factor = (F.col("observed") + shrinkage) / (
        baseline * national_factor + shrinkage
    )
    forecast = (F.col("mean") * national_factor * commune_factor).alias(
        "forecast_customers"
    )
    return commune_stats.select("comuna", "forecast_date", "actual_customers", forecast)
