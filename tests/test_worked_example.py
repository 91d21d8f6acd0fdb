"""Tests against hand-calculated results for a synthetic dataset of eleven locations and eleven labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearcell.operators import cleaning, neighbourhood, profiling, reports
from nearcell.operators.frames import literal_table
from nearcell.operators.pairs import PAIR_KEY, build_pair_table
from nearcell.operators.summaries import summarize_pairs
from nearcell.sources.feeds import COMMUNE_BOXES
from tests.comparing import assert_rows

LOCATIONS = [
    (1, "a", "Z1", 300000.0, 6300000.0),
    (2, "b", "Z1", 300030.0, 6300040.0),  # exactly 50 m from a
    (
        3,
        "c",
        "Z2",
        299997.0,
        6299996.0,
    ),  # in a grid cell diagonal to a's, and in a different commune
    (
        4,
        "d",
        "Z1",
        300000.0,
        6300000.0,
    ),  # same coordinates as a, and the largest id at that location
    (5, "e", "Z1", 300080.25, 6300040.0),  # 50.25 m from b
    (6, "f", "Z1", 300006.0, 6300008.0),  # has no valid label
    (
        7,
        "a",
        "Z1",
        300500.0,
        6300000.0,
    ),  # duplicate id that conflicts with the first row
    (8, "g", "Z3", 34405839.0, 6300000.0),
    (9, None, "Z1", 300001.0, 6300001.0),
    (10, "h", "Z2", None, 6300000.0),
    (11, "i", None, 100000.0, 4500000.0),  # on the corner of the valid bounding box
]
EVENTS = [
    *zip("aaabcdegz", [1, 2, 2, 2, 2, 1, 2, 1, 2], strict=True),
    (None, 1),
    ("f", None),
]


@pytest.fixture(scope="module")
def geo(spark):
    return literal_table(
        spark,
        LOCATIONS,
        "seq long, id string, comuna string, latitud double, longitud double",
    )


@pytest.fixture(scope="module")
def labels(spark):
    return literal_table(spark, EVENTS, "id string, event int")


@pytest.fixture(scope="module")
def pairs(geo, labels):
    return build_pair_table(cleaning.build_labelled_points(geo, labels))


def test_profiles(geo, labels):
    assert_rows(
        profiling.profile_locations(geo),
        [(11, 1, 1, 1, 1, 0, 100000.0, 34405839.0, 4500000.0, 6300040.0, 1)],
    )
    assert_rows(profiling.profile_events(labels), [(11, 2, 1, 1, 4, 6, 0)])
    assert_rows(profiling.id_overlap(geo, labels), [(7, 2, 1, 7 / 9)])


def test_cleaning(geo, labels):
    assert_rows(
        cleaning.clean_geo(geo),
        [row[1:] for row in LOCATIONS if row[0] in (1, 2, 3, 4, 5, 6, 11)],
    )
    event_sets = {
        "a": [1, 2],
        "b": [2],
        "c": [2],
        "d": [1],
        "e": [2],
        "g": [1],
        "z": [2],
    }
    assert_rows(cleaning.clean_labels(labels), event_sets.items())
    assert_rows(cleaning.build_labelled_points(geo, labels).select("id"), zip("abcde"))


def test_pairs(pairs):
    expected = [
        ("a", "b", 50.0),
        ("a", "c", 5.0),
        ("a", "d", 0.0),
        ("b", "d", 50.0),
        ("c", "d", 5.0),
    ]
    assert_rows(pairs.select(*PAIR_KEY, "distance_m"), expected)


def test_bi_table_counts_each_pair_for_smaller_id_only(pairs):
    customer_a_rows = [("a", "Z1", event, 3, 18.33, 0.0) for event in (1, 2)]
    assert_rows(
        summarize_pairs(pairs),
        [*customer_a_rows, ("b", "Z1", 2, 1, 50.0, 50.0), ("c", "Z2", 2, 1, 5.0, 5.0)],
    )


def test_neighbour_summary_counts_each_pair_for_both_ids(geo, labels):
    customer_a_rows = [("a", "Z1", event, 3, 18.33, 0.0) for event in (1, 2)]
    other_rows = [
        ("b", "Z1", 2, 2, 50.0, 50.0),
        ("c", "Z2", 2, 2, 5.0, 5.0),
        ("d", "Z1", 1, 3, 18.33, 0.0),
    ]
    assert_rows(
        neighbourhood.summarize_neighbours(cleaning.build_labelled_points(geo, labels)),
        customer_a_rows + other_rows,
    )


def test_exposure_includes_unlabelled_customers(geo, labels):
    exposure_df = neighbourhood.exposure(cleaning.build_all_points(geo, labels)).filter(
        F.col("customer_id") == "f"
    )
    assert_rows(exposure_df, [("f", 1, 10.0, 2), ("f", 2, 65 / 3, 3)])


def test_quality_checks_and_event_mix_for_single_run(pairs):
    bi_df = summarize_pairs(pairs)
    assert_rows(reports.null_keys(bi_df), [(4, 0, 0, 0)])
    assert_rows(reports.repeated_grain(bi_df), [])
    assert [tuple(row) for row in reports.event_mix(bi_df).collect()] == [
        ("Z1", 1, 2, 2.0),
        ("Z2", 0, 1, None),
    ]


def test_duplicate_join_keys_fan_out_in_raw_feed_reports(geo, labels):
    assert_rows(
        reports.busiest_communes(geo, labels),
        [("Z1", 6, 1, 85.7143), ("Z2", 1, 2, 14.2857)],
    )
    top_commune_df = reports.busiest_communes(geo, labels, event_type=1, top=1)
    assert_rows(
        top_commune_df.select("comuna", "total_type1_events", "pct_of_national_total"),
        [("Z1", 3, 75.0)],
    )


def test_national_mean_averages_commune_means_unless_weighted(geo, labels):
    columns = "comuna", "avg_lat", "event_count", "national_avg_lat", "deviation_pct"
    assert_rows(
        reports.deviating_communes(geo, labels).select(*columns),
        [
            ("Z1", 300166.67, 3, 17353002.83, 98.27),
            ("Z3", 34405839.0, 1, 17353002.83, 98.27),
        ],
    )
    weighted_df = reports.deviating_communes(geo, labels, weighted=True).select(
        *columns
    )
    assert [tuple(row) for row in weighted_df.collect()] == [
        ("Z3", 34405839.0, 1, 8826584.75, 289.8),
        ("Z1", 300166.67, 3, 8826584.75, 96.6),
    ]


def test_out_of_bounds_rows_are_detected_only_with_supplied_bounding_boxes(spark, geo):
    assert_rows(
        reports.rows_outside_box(geo).select("comuna", "rows_outside"),
        [("Z1", 0), ("Z2", 0), ("Z3", 0)],
    )
    boxes_df = literal_table(
        spark, [("Z1", 300000.0, 300100.0, 6300000.0, 6300040.0)], COMMUNE_BOXES.ddl
    )
    assert_rows(
        reports.rows_outside_box(geo, boxes_df).select("rows_checked", "rows_outside"),
        [(7, 1)],
    )
