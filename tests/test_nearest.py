"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest

from nearcell.operators.nearest import nearest_carriers
from tests.brute_force import LAYOUTS, layout, neighbours
from tests.builders import EAST, NORTH, make_points_df
from tests.comparing import assert_rows


def check(spark, points, events):
    expected = []
    for name, distances in neighbours(points, math.inf).items():
        for event_type in (1, 2):
            candidates = [
                (metres, other)
                for other, metres in distances.items()
                if event_type in events.get(other, ())
            ]
            if candidates:
                expected.append(
                    (name, event_type, min(candidates)[1], min(candidates)[0])
                )
    df = make_points_df(
        spark,
        [(name, *pos, events.get(name)) for name, pos in points.items()],
        "events array<int>",
    )
    assert_rows(nearest_carriers(df), expected)


@pytest.mark.parametrize("name", LAYOUTS)
def test_matches_brute_force_for_rare_and_common_events(spark, configure, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    points = layout(name)
    check(
        spark,
        points,
        dict.fromkeys(list(points)[::2], [2])
        | dict.fromkeys(list(points)[::60], [1, 2]),
    )


def test_single_candidate_matches_every_point_except_itself(spark):
    points = {
        "a": (100_000.0, 4_500_000.0),
        "b": (900_000.0, 9_500_000.0),
        "c": (100_000.0, 4_500_000.0),
    }
    check(spark, points, {"a": [1, 7]})


def test_all_points_colocated(spark):
    check(
        spark, dict.fromkeys("abcd", (EAST, NORTH)), {"b": [1], "c": [1, 2], "d": [1]}
    )


def test_many_distinct_positions_within_one_millimetre(spark):
    rng = random.Random(2)
    points = {
        f"p{i}": (EAST + rng.random() / 1000, NORTH + rng.random() / 1000)
        for i in range(400)
    }
    check(
        spark,
        {**points, "far": (900_000.0, 9_500_000.0)},
        dict.fromkeys(points, [1, 2]),
    )
