"""Tests for radius joins against a brute-force reference."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearcell.functions.geometry import POSITION_COLUMNS, DistanceMetric
from nearcell.operators.frames import DAY_KEY
from nearcell.operators.neighbourhood import with_neighbour_stats
from nearcell.operators.pairs import build_pair_table
from nearcell.operators.spatial import radius_join, find_pairs_within_radius
from nearcell.operators.summaries import (
    commune_metrics,
    build_weighted_pairs,
    summarize_pairs,
)
from nearcell.sources.workspace import materialize
from tests.brute_force import LAYOUTS, layout, neighbours
from tests.builders import EAST, MONDAY, NORTH, SUNDAY, make_points_df, positions_to_df
from tests.comparing import assert_rows

# Positive and negative coordinates in units of the radius. Many lie on cell boundaries or exactly one radius apart.
_COORDINATE_OFFSETS = st.one_of(
    st.integers(-15, 15).map(lambda fifths: fifths / 5), st.floats(-3, 3)
)


def expected_pairs(points, radius=50.0):
    return [
        (a, b, metres)
        for a, nearby in neighbours(points, radius).items()
        for b, metres in nearby.items()
        if a < b
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(_COORDINATE_OFFSETS, _COORDINATE_OFFSETS), min_size=20, max_size=60
    ),
    st.sampled_from([0.1, 1 / 3, 25.0, 50.0, 7777.7]),
)
def test_pairs_match_brute_force_at_any_radius(spark, offsets, radius):
    points = {f"p{i}": (x * radius, y * radius) for i, (x, y) in enumerate(offsets)}
    result = find_pairs_within_radius(positions_to_df(spark, points), radius).select(
        "id", "nearby_id", "distance_m"
    )
    assert_rows(result, expected_pairs(points, radius))


@pytest.mark.parametrize("name", LAYOUTS)
def test_splitting_dense_cells_preserves_pairs(spark, name):
    points = layout(name)
    result = find_pairs_within_radius(
        positions_to_df(spark, points), block_rows=3
    ).select("id", "nearby_id", "distance_m")
    assert_rows(result, expected_pairs(points))


@pytest.mark.parametrize("block_rows", [None, 4])
def test_radius_join_of_two_tables(spark, block_rows):
    points = layout("towns")
    sites = dict(list(points.items())[::3])
    customers = {
        name: position for name, position in points.items() if name not in sites
    }
    result = radius_join(
        positions_to_df(spark, customers),
        positions_to_df(spark, sites),
        block_rows=block_rows,
    )
    nearby = neighbours(points)
    expected = [
        (name, site, metres)
        for name in customers
        for site, metres in nearby[name].items()
        if site in sites
    ]
    assert_rows(result.select("id", "nearby_id", "distance_m"), expected)


def test_manhattan_distance(spark):
    points = layout("lattice")
    distances = (
        (a, b, abs(p[0] - q[0]) + abs(p[1] - q[1]))
        for (a, p), (b, q) in combinations(points.items(), 2)
    )
    result = find_pairs_within_radius(
        positions_to_df(spark, points), metric=DistanceMetric.MANHATTAN
    ).select("id", "nearby_id", "distance_m")
    assert_rows(result, [pair for pair in distances if pair[2] <= 50])


def test_pairs_preserve_point_columns_and_stay_within_groups(spark):
    rows = [
        ("b", 0.0, 0.0, 1, "west"),
        ("a", 30.0, 0.0, 1, "east"),
        ("c", 0.0, 0.0, 2, "other day"),
    ]
    result = find_pairs_within_radius(
        make_points_df(spark, rows, "day int, note string"), by=["day"]
    )
    assert_rows(result, [(1, "a", 30.0, 0.0, "east", "b", 0.0, 0.0, "west", 30.0)])


def test_null_and_non_finite_positions_match_nothing(spark):
    invalid_rows = [
        (f"odd {i}", value, 0.0)
        for i, value in enumerate([None, math.nan, math.inf, -math.inf] * 2)
    ]
    result = find_pairs_within_radius(
        make_points_df(spark, [("a", 0.0, 0.0), ("b", 0.0, 1.0), *invalid_rows])
    )
    assert_rows(result.select("id", "nearby_id"), [("a", "b")])


@pytest.mark.parametrize("radius", [0, -1, math.nan, math.inf])
def test_rejects_invalid_radius(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        find_pairs_within_radius(make_points_df(spark, []), radius)


def test_colocated_pairs_are_distributed_across_partitions(spark):
    colocated_points = make_points_df(
        spark, [(f"p{i}", EAST, NORTH) for i in range(600)]
    )
    per_partition = (
        find_pairs_within_radius(colocated_points, block_rows=50)
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [row["count"] for row in per_partition.collect()]
    assert sum(pair_counts) == 600 * 599 // 2
    assert max(pair_counts) < sum(pair_counts) / 4


@pytest.mark.parametrize("name", ["towns", "lattice"])
def test_neighbour_stats_exclude_self(spark, name):
    points = layout(name)
    result = with_neighbour_stats(
        positions_to_df(spark, points), {"early": F.col("id") < "p0150"}
    )
    expected = []
    for point, nearby in neighbours(points).items():
        metres = [distance for other, distance in nearby.items() if other < "p0150"]
        expected.append(
            (
                point,
                len(metres),
                sum(metres) / len(metres) if metres else None,
                min(metres, default=None),
            )
        )
    assert_rows(result.drop(*POSITION_COLUMNS), expected)


def test_weighted_pairs_match_full_pair_metrics_with_fewer_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    positions = (
        [(0.0, 0.0)] * 150
        + [(30.0, 40.0)] * 90
        + [(rng.uniform(-70, 70), 0.0) for _ in range(20)]
    )
    rng.shuffle(positions)
    rows = [
        (
            f"p{i}",
            *position,
            rng.choice([None, "", "c1", "c1", "c2"]),
            [1, 2],
            rng.choice([SUNDAY, MONDAY]),
        )
        for i, position in enumerate(positions)
    ]
    points = make_points_df(
        spark, rows, "comuna string, events array<int>, feed_date date"
    )
    all_pairs = build_pair_table(points, by=DAY_KEY)
    weighted_pairs = materialize(
        build_weighted_pairs(points, by=DAY_KEY, stack_rows=10)
    )
    assert weighted_pairs.count() < all_pairs.count() / 3
    assert_rows(
        summarize_pairs(weighted_pairs, DAY_KEY),
        summarize_pairs(all_pairs, DAY_KEY).collect(),
    )
    assert_rows(
        commune_metrics(points, weighted_pairs),
        commune_metrics(points, all_pairs).collect(),
    )
