"""Tests for deduplication, cleaning and data quality thresholds."""

from __future__ import annotations

import math

import pytest

from nearcell.functions.geometry import BoundingBox
from nearcell.operators.cleaning import clean_geo, clean_source, conform_locations
from nearcell.operators.dedup import keep_first, keep_latest, keep_most_frequent
from nearcell.operators.frames import DAY_KEY, literal_table
from nearcell.operators.quality import check_quality_thresholds
from nearcell.sources.feeds import GEO, LABELS
from tests.builders import (
    EAST,
    MONDAY,
    NORTH,
    SUNDAY,
    TUESDAY,
    label,
    make_location_row,
)
from tests.comparing import assert_rows


def test_clean_geo_keeps_first_valid_row(spark):
    geo_df = literal_table(
        spark,
        [
            make_location_row(1, "a", math.nan, 0),
            make_location_row(3, "a", 3, 0),
            make_location_row(2, "a", 2, 0),
        ],
        GEO.ddl,
    )
    assert_rows(clean_geo(geo_df), [("a", "c1", EAST + 2, NORTH)])


def test_clean_geo_supports_per_day_dedup_and_custom_area(spark):
    geo_df = literal_table(
        spark,
        [
            make_location_row(1, "a", 1, 0, MONDAY),
            make_location_row(2, "a", 2, 0, TUESDAY),
        ],
        GEO.ddl,
    )
    assert_rows(
        clean_geo(geo_df, DAY_KEY).select("feed_date", "east"),
        [(MONDAY, EAST + 1), (TUESDAY, EAST + 2)],
    )
    assert_rows(
        clean_geo(geo_df, area=BoundingBox(EAST + 2, EAST + 9, NORTH, NORTH)).select(
            "east"
        ),
        [(EAST + 2,)],
    )


def test_clean_source_does_not_fill_nulls_from_duplicates(spark):
    rows = [(1, "a", None, 1), (2, "a", "named", None), (3, None, "orphan", 3)]
    cleaned_df = clean_source(
        literal_table(spark, rows, "seq long, id string, name string, size int")
    )
    assert_rows(cleaned_df, [("a", 1, None, 1)])
    assert_rows(clean_source(cleaned_df), cleaned_df.collect())


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_orders_by_column_values_without_seq(spark, partitions):
    rows = [("a", 2, 1), ("a", 1, 9), ("a", 1, 8), ("b", None, 5), ("b", 0, 0)]
    df = literal_table(spark, rows, "id string, x int, y int").repartition(partitions)
    assert_rows(keep_first(df, ["id"]), [("a", 1, 8), ("b", None, 5)])
    assert_rows(keep_first(df.select("id"), ["id"]), [("a",), ("b",)])


def test_dedup_strategies_can_select_different_rows(spark):
    duplicates = [make_location_row(1, "a", 1, 0, MONDAY)] * 5
    rows = [
        *duplicates,
        make_location_row(2, "a", 2, 0, MONDAY),
        make_location_row(3, "a", 3, 0, TUESDAY),
        make_location_row(9, "a", 2, 0, SUNDAY),
    ]
    geo_df = literal_table(spark, rows, GEO.ddl)
    assert keep_first(geo_df, ["id"]).first().seq == 1
    assert keep_latest(geo_df, ["id"]).first().seq == 3
    assert_rows(
        keep_most_frequent(geo_df, ["id"], ["latitud"]), [("a", EAST + 2, 2, 4)]
    )


def test_conform_locations_parses_only_well_formed_finite_numbers(spark):
    # Synthetic coordinates, deliberately malformed.
    parseable = {" 300000.5  ": 300000.5, "+3E5": 300000.0, "-1e-2": -0.01}
    unparseable = [
        None,
        "",
        "3,5",
        "3.",
        ".3",
        "3d",
        "0x10",
        "3 m",
        "NaN",
        "Infinity",
        "1e999",
        "3\n",
        "\t3",
        "٣",
    ]
    expected = {**parseable, **dict.fromkeys(unparseable)}
    rows = [
        (seq, "a", None, text, "6300000", MONDAY) for seq, text in enumerate(expected)
    ]
    schema = "seq long, id string, comuna string, latitud string, longitud string, feed_date date"
    conformed = (
        conform_locations(literal_table(spark, rows, schema)).orderBy("seq").collect()
    )
    assert [row.east for row in conformed] == list(expected.values())
    assert [row.status for row in conformed] == [
        "ok",
        "ok",
        "out_of_range",
        *["unreadable"] * len(unparseable),
    ]


@pytest.mark.parametrize(("nulls", "repeats", "passed"), [(5, 1, True), (6, 2, False)])
def test_quality_thresholds_are_inclusive(spark, nulls, repeats, passed):
    rows = [
        label(seq, f"id {max(seq, repeats)}", None if seq < nulls else 1)
        for seq in range(100)
    ]
    checks_df = check_quality_thresholds(
        literal_table(spark, rows, LABELS.ddl), ["event"]
    ).select("check_name", "rate", "passed")
    assert_rows(
        checks_df,
        [("null_event", nulls / 100, passed), ("duplicate_id", repeats / 100, passed)],
    )
