"""Staging to analytics: build the daily and weekly pair tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.functions.dates import get_dates_in_weeks, get_iso_weeks
from nearcell.operators.cleaning import drop_null_rows
from nearcell.operators.frames import DAY_KEY, filter_by_dates, with_week
from nearcell.operators.pairs import latest_per_week, build_pair_table
from nearcell.plans.staging import read_staged_points
from nearcell.rules import RADIUS_M
from nearcell.sources.lake import Lake


def build_pairs_from_staging(
    lake: Lake,
    days: Sequence[date],
    radius: float = RADIUS_M,
    points: DataFrame | None = None,
) -> DataFrame:
    """Build the labelled customer pairs for each staged day. Pass `points` to reuse a `read_staged_points` result."""
    labelled_points = (
        read_staged_points(lake, days)
        if points is None
        else drop_null_rows(points, ["events"])
    )
    return build_pair_table(labelled_points, radius, DAY_KEY, pack=["id", "comuna"])


def store_pairs(lake: Lake, daily_pairs: DataFrame, days: Sequence[date]) -> int:
    """Overwrite `days` in the daily pair table and return the new version. Other days are not read or rewritten."""
    return lake.daily_pairs.replace(with_week(daily_pairs), days)


def read_weekly_pairs(lake: Lake, weeks: Sequence[str]) -> DataFrame:
    """Read the daily pairs for the given ISO weeks, scanning only those weeks' files."""
    return lake.daily_pairs.read(get_dates_in_weeks(weeks)).filter(
        F.col("week").isin(list(weeks))
    )


def upsert_weekly_pairs(
    lake: Lake, daily_pairs: DataFrame, days: Sequence[date]
) -> int:
    """Upsert the pairs for `days` into the weekly pair table and return the new version.

    New pairs are inserted and existing pairs are updated unless the stored row has a later date, so the upsert is
    idempotent and days may arrive out of order. It never deletes pairs; use `rebuild_weeks` after a correction.
    """
    return lake.weekly_pairs.merge(
        with_week(filter_by_dates(daily_pairs, days)),
        get_iso_weeks(days),
        latest_per_week,
    )


def rebuild_weeks(lake: Lake, weeks: Sequence[str]) -> int:
    """Rebuild `weeks` in the weekly pair table from the daily pair table and return the new version."""
    return lake.weekly_pairs.replace(
        latest_per_week(read_weekly_pairs(lake, weeks)), weeks
    )
