"""Tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from nearcell.functions.dates import (
    date_range,
    get_dates_in_weeks,
    iso_week,
    is_late_arrival,
    get_week_start,
    week_start,
    get_iso_weeks,
)
from nearcell.functions.events import format_event_sets, has_event
from nearcell.functions.geometry import (
    POSITION_COLUMNS,
    BoundingBox,
    cell_index,
    finite_or_null,
    z_order,
)
from nearcell.operators.frames import literal_table
from tests.builders import MONDAY, TUESDAY
from tests.comparing import assert_rows


def test_weeks_match_iso_calendar_across_year_boundaries(spark):
    days = [
        day
        for year in range(2020, 2028)
        for day in date_range(date(year, 12, 26), date(year + 1, 1, 6))
    ]
    df = literal_table(spark, [(day,) for day in days], "day date")
    expected = [
        (day, "{}-W{:02d}".format(*day.isocalendar()), get_week_start(day))
        for day in days
    ]
    assert_rows(df.select("day", iso_week("day"), week_start("day")), expected)
    assert get_iso_weeks([date(2024, 12, 30), date(2027, 1, 3)]) == [
        "2025-W01",
        "2026-W53",
    ]
    assert get_dates_in_weeks(["2025-W01"]) == date_range(
        date(2024, 12, 30), date(2025, 1, 5)
    )


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        date_range(TUESDAY, MONDAY)


def test_arrival_at_deadline_is_not_late(spark):
    arrival_times = [
        datetime(2024, 12, 30, 6),
        datetime(2024, 12, 30, 6, 0, 0, 1),
        datetime(2024, 12, 31, 1),
    ]
    df = literal_table(
        spark,
        [(MONDAY, ts) for ts in arrival_times],
        "feed_date date, landed_at timestamp_ntz",
    )
    assert [row[0] for row in df.select(is_late_arrival()).collect()] == [
        False,
        True,
        True,
    ]


def test_finite_or_null_replaces_nan_and_infinity(spark):
    df = literal_table(
        spark,
        [(value,) for value in (1.5, math.nan, math.inf, -math.inf, None)],
        "value double",
    )
    assert_rows(df.select(finite_or_null("value")), [(1.5,), *[(None,)] * 4])


def test_bounding_box_containment_and_distance_with_edges_and_nulls(spark):
    box = BoundingBox(0, 10, 0, 20)
    cases = {
        (0.0, 20.0): (True, 0.0),
        (13.0, 24.0): (False, 5.0),
        (-2.0, 5.0): (False, 2.0),
        (None, 5.0): (None, 0.0),
        (None, 21.0): (False, 1.0),
    }
    df = literal_table(spark, cases, "east double, north double")
    assert_rows(
        df.select(
            box.contains(*POSITION_COLUMNS), box.distance_from(*POSITION_COLUMNS)
        ),
        cases.values(),
    )


def test_cell_index_floors_negative_coordinates(spark):
    df = literal_table(
        spark, [(-50.0,), (-0.01,), (0.0,), (49.99,), (50.0,)], "east double"
    )
    assert [row[0] for row in df.select(cell_index("east", 50)).collect()] == [
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_z_order_keeps_quadrants_contiguous(spark):
    cells = [(float(x), float(y)) for x in range(-4, 4) for y in range(-4, 4)]
    sorted_cells = (
        literal_table(spark, cells, "east double, north double")
        .orderBy(z_order(*POSITION_COLUMNS))
        .collect()
    )
    for side in (2, 4):
        blocks = (
            sorted_cells[start : start + side * side]
            for start in range(0, 64, side * side)
        )
        assert all(
            len({(x // side, y // side) for x, y in block}) == 1 for block in blocks
        )


def test_event_set_membership_and_formatting(spark):
    df = literal_table(spark, [([2, 10],), ([1],), (None,)], "events array<int>")
    assert_rows(
        format_event_sets(df.select("events", has_event(1))),
        [("2,10", False), ("1", True), (None, False)],
    )
    assert df.filter(has_event(F.lit(10))).count() == 1
