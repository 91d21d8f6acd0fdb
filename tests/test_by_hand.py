"""Tests for complex operators on small inputs with hand-computed results."""

from __future__ import annotations

from datetime import timedelta

from nearcell.operators.audiences import find_campaign_targets
from nearcell.operators.coverage import choose_sites
from nearcell.operators.frames import literal_table
from nearcell.operators.neighbourhood import compute_colocation, sweep_radii
from nearcell.operators.summaries import derive_summary_keys
from nearcell.operators.trends import find_recurring_pairs, classify_weekly_changes
from tests.builders import MONDAY, SUNDAY, TUESDAY, WEDNESDAY, make_points_df
from tests.comparing import assert_rows

PAIRS_SCHEMA = (
    "feed_date date, customer_id string, nearby_customer_id string, distance_m double"
)
NEXT_MONDAY = MONDAY + timedelta(days=7)


def create_collinear_points(spark, rows, extra_columns=""):
    return make_points_df(
        spark,
        [(point_id, float(x), 0.0, *rest) for point_id, x, *rest in rows],
        extra_columns,
    )


def test_campaign_targets(spark):
    # t pairs with p at 50 and 30 m and with q once. u is near p on one day only, and v has the event later in the week.
    monday_rows = [("p", 0), ("t", 50), ("u", 10), ("v", 20), ("q", 500)]
    tuesday_rows = [("p", 0), ("t", 30), ("u", 300), ("v", 20), ("q", 80)]
    points = [
        (*row, day)
        for day, rows in ((MONDAY, monday_rows), (TUESDAY, tuesday_rows))
        for row in rows
    ]
    labels = [
        (customer_id, 1, day) for customer_id in "pq" for day in (MONDAY, TUESDAY)
    ] + [("v", 1, WEDNESDAY), ("t", 1, SUNDAY)]
    events_df = literal_table(spark, labels, "id string, event int, feed_date date")
    targets_df = find_campaign_targets(
        create_collinear_points(spark, points, "feed_date date"), events_df
    )
    assert_rows(targets_df, [("2025-W01", "t", 1, 2, 2, 30.0)])


def test_radius_sweep(spark):
    points_df = create_collinear_points(
        spark, [("a", 0, [1]), ("b", 10, [1, 2]), ("c", 40, None)], "events array<int>"
    )
    expected = [
        (10, 1, 2, 2, 10.0),
        (10, 2, 1, 1, 10.0),
        (30, 1, 3, 3, 50 / 3),
        (30, 2, 2, 2, 20.0),
    ]
    assert_rows(sweep_radii(points_df, [10, 30]), expected)


def test_colocation(spark):
    # a, b and c are mutual neighbours. They give 10 directed links, of which 2 start at event type 1 and 8 at type 2.
    rows = [
        ("a", 0, [1, 2], MONDAY),
        ("b", 50, [2], MONDAY),
        ("c", 50, [2], MONDAY),
        ("d", 0, [1], TUESDAY),
    ]
    points_df = create_collinear_points(
        spark, rows, "events array<int>, feed_date date"
    )
    assert_rows(
        compute_colocation(points_df),
        [(1, 2, 2, 20 / 16), (2, 1, 2, 20 / 16), (2, 2, 6, 60 / 64)],
    )


def test_recurring_pairs(spark):
    observations = [(SUNDAY, 10.0), (MONDAY, 20.0), (TUESDAY, 30.0), (NEXT_MONDAY, 0.0)]
    pairs_df = literal_table(
        spark,
        [
            *((day, "a", "b", distance_m) for day, distance_m in observations),
            (MONDAY, "a", "c", 1.0),
        ],
        PAIRS_SCHEMA,
    )
    assert_rows(
        find_recurring_pairs(pairs_df), [("a", "b", 4, SUNDAY, NEXT_MONDAY, 3, 15.0)]
    )


def test_weekly_changes(spark):
    observations = [
        (SUNDAY, "b"),
        (SUNDAY, "c"),
        (MONDAY, "b"),
        (TUESDAY, "b"),
        (TUESDAY, "d"),
        (NEXT_MONDAY, "c"),
    ]
    pairs_df = literal_table(
        spark,
        [(day, "a", nearby_id, 1.0) for day, nearby_id in observations],
        PAIRS_SCHEMA,
    )
    expected = [
        (MONDAY, "a", "b", "kept"),
        (MONDAY, "a", "c", "gone"),
        (MONDAY, "a", "d", "new"),
    ]
    expected += [
        (NEXT_MONDAY, "a", "b", "gone"),
        (NEXT_MONDAY, "a", "c", "new"),
        (NEXT_MONDAY, "a", "d", "gone"),
    ]
    assert_rows(classify_weekly_changes(pairs_df, SUNDAY, NEXT_MONDAY), expected)


def test_summary_keys(spark):
    # b is the largest id in its cell but has d in range. d and e have only neighbours with smaller ids, or none.
    rows = [
        ("a", 0, "c1", [1, 2]),
        ("b", 1, "c1", [2]),
        ("d", 51, "c2", [1]),
        ("c", 90, None, [2]),
    ]
    points_df = create_collinear_points(
        spark, [*rows, ("e", 500, "c1", [1])], "comuna string, events array<int>"
    )
    assert_rows(
        derive_summary_keys(points_df),
        [("a", "c1", 1), ("a", "c1", 2), ("b", "c1", 2), ("c", None, 2)],
    )


def test_site_selection(spark):
    # x and y tie at three customers. Once x is selected, y covers one new customer, z two and w none.
    points = [
        ("a", 0),
        ("b", 60),
        ("b", 61),
        ("c", 70),
        ("d", 130),
        ("e", 900),
        ("f", 910),
        ("a", 905),
    ]
    sites = [
        ("y", 90, "c1", 1),
        ("x", 40, "c1", 2),
        ("z", 950, "c1", None),
        ("w", -40, "c1", 1),
        ("v", 0, None, 1),
    ]
    selected_df = choose_sites(
        create_collinear_points(spark, points),
        create_collinear_points(spark, sites, "comuna string, event int"),
    )
    assert_rows(
        selected_df,
        [
            ("c1", 1, "x", 2, 3, 3, 3),
            ("c1", 2, "z", None, 3, 2, 5),
            ("c1", 3, "y", 1, 3, 1, 6),
        ],
    )
