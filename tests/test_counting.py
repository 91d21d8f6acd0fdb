"""Test bounding-box neighbour counting against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from nearcell.operators.counting import with_neighbour_counts
from tests.builders import EAST, NORTH, make_points_df
from tests.comparing import assert_rows


def test_neighbour_counts_for_uniform_clustered_and_boundary_points(spark):
    rng = np.random.default_rng(0)
    offsets = [rng.uniform(-60, 60, (4000, 2)), rng.normal(20, 0.01, (1500, 2))]
    positions = np.vstack([*offsets, rng.integers(-9, 9, (900, 2)) * 10]) + (
        EAST,
        NORTH,
    )
    is_marked = rng.random(len(positions)) < 0.3
    rows, expected = [], []
    for i, position in enumerate(positions):
        in_range = ((positions - position) ** 2).sum(axis=1) <= 2500
        in_range[i] = False
        rows.append((str(i), *position.tolist(), bool(is_marked[i])))
        expected.append((str(i), int(in_range.sum()), int(is_marked[in_range].sum())))
    group_filters = {"all": F.lit(True), "marked": F.col("mark")}
    counts_df = with_neighbour_counts(
        make_points_df(spark, rows, "mark boolean"), group_filters
    )
    assert_rows(counts_df.select("id", "all_count", "marked_count"), expected)
