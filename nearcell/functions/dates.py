"""Helpers for weeks, deadlines and date ranges, independent of the system clock and the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearcell.rules import DEADLINE_HOUR


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.trunc(date_col, "week")


def iso_week(date_col: Column | str) -> Column:
    """Return the ISO week, e.g. 2025-W01. The year comes from the week's Thursday and may differ from the date's."""
    iso_year = F.year(F.date_add(week_start(date_col), 3))
    return F.concat(
        iso_year.cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(date_col).cast("string"), 2, "0"),
    )


def at_hour(date_col: Column | str, hour: Column | int) -> Column:
    """Return the start of the given hour on a date as a timestamp without time zone."""
    return F.make_timestamp_ntz(
        F.year(date_col),
        F.month(date_col),
        F.day(date_col),
        F.lit(hour),
        F.lit(0),
        F.lit(0),
    )


def is_late_arrival(deadline_hour: int = DEADLINE_HOUR) -> Column:
    """Check whether `landed_at` is after the deadline for `feed_date`. Arrival exactly at the deadline is on time."""
    return F.col("landed_at") > at_hour("feed_date", deadline_hour)


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing a Python date, matching `week_start`."""
    return day - timedelta(days=day.weekday())


def get_iso_weeks(dates: Iterable[date]) -> list[str]:
    """Return the sorted, distinct `iso_week` values for the given Python dates."""
    return sorted({f"{day:%G-W%V}" for day in dates})


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def get_dates_in_weeks(weeks: Iterable[str]) -> list[date]:
    """Return all dates in the given ISO weeks, in ascending order."""
    week_starts = sorted({date.fromisoformat(f"{week}-1") for week in weeks})
    return [
        day
        for monday in week_starts
        for day in date_range(monday, monday + timedelta(days=6))
    ]
