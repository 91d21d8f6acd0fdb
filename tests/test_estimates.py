"""Test that estimates match the exact results within their error bounds."""

from __future__ import annotations

import bisect
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearcell.operators import sketches
from nearcell.queries import estimates
from nearcell.queries.definitions import WEEK_START, DAILY_CTES
from tests.builders import TUESDAY, make_points_df
from tests.comparing import assert_rows, connect_duckdb

DATA_DIR_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def folder(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_customer_reach(spark, folder):
    exact_rows = exact(
        folder,
        f"""
        WITH named AS (SELECT *, {WEEK_START} AS week_start FROM geo_data WHERE id IS NOT NULL)
        SELECT 'commune_week', week_start, comuna, count(DISTINCT id) FROM named WHERE comuna IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'week', week_start, NULL, count(DISTINCT id) FROM named GROUP BY week_start
        UNION ALL SELECT 'total', NULL, NULL, count(DISTINCT id) FROM named
        """,
    )
    actual = {
        tuple(row[:3]): row.customers
        for row in estimates.approx_customer_reach(spark, folder).collect()
    }
    assert actual == {
        tuple(row[:3]): pytest.approx(row[3], rel=0.05, abs=2) for row in exact_rows
    }


def test_key_overlap(spark, folder):
    exact_rows = exact(
        folder,
        f"""
        SELECT {WEEK_START}, count(DISTINCT id) FILTER (located), count(DISTINCT id) FILTER (NOT located),
               count(DISTINCT id)
        FROM (SELECT feed_date, id, true AS located FROM geo_data
              UNION ALL SELECT feed_date, id, false FROM labels_data)
        GROUP BY 1
        """,
    )
    # These sets fit within the sketch capacity, so the estimates are exact.
    expected = [
        (week, n_geo, n_labels, n_geo + n_labels - n_union)
        for week, n_geo, n_labels, n_union in exact_rows
    ]
    assert_rows(estimates.approx_key_overlap(spark, folder), expected)


def test_sketch_accuracy_at_high_cardinality(spark):
    def make_ids_df(start, end):
        return spark.range(start, end).select(
            F.col("id").cast("string"), F.lit(TUESDAY).alias("feed_date")
        )

    overlap = sketches.estimate_weekly_overlap(
        make_ids_df(0, 900_000), make_ids_df(800_000, 1_000_000)
    ).first()
    assert (overlap.geo_ids, overlap.label_ids) == pytest.approx(
        (900_000, 200_000), rel=0.05
    )
    assert overlap.shared_ids == pytest.approx(100_000, abs=0.03 * 1_000_000)
    reach_df = sketches.estimate_reach(
        sketches.reach_sketches(
            make_ids_df(0, 900_000).withColumn("comuna", F.lit("c1"))
        )
    )
    assert [row.customers for row in reach_df.collect()] == pytest.approx(
        [900_000] * 3, rel=0.05
    )


def test_commune_quartiles(spark, folder):
    exact_rows = exact(
        folder,
        f"""{DAILY_CTES}
        SELECT comuna, axis, list(value ORDER BY value)
        FROM (SELECT comuna, east, north FROM points WHERE comuna IS NOT NULL) UNPIVOT (value FOR axis IN (east, north))
        GROUP BY ALL
        """,
    )
    actual = {
        (row.comuna, row.axis): row
        for row in estimates.approx_commune_quartiles(spark, folder).collect()
    }
    assert len(actual) == len(exact_rows)
    for comuna, axis, values in exact_rows:
        row, rank_tolerance = actual[comuna, axis], 0.01 * len(values) + 1
        assert row.point_count == len(values)
        for probability, quartile in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            min_rank = bisect.bisect_left(values, quartile) + 1
            max_rank = bisect.bisect_right(values, quartile)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * len(values)
                <= max_rank + rank_tolerance
            )


def test_pair_count(spark, folder):
    exact_rows = exact(
        folder,
        f"""{DAILY_CTES}
        SELECT feed_date, count(DISTINCT id), count(nearby_id) // 2
        FROM points LEFT JOIN neighbours USING (feed_date, id) GROUP BY feed_date
        """,
    )
    actual = sorted(map(tuple, estimates.approx_pair_count(spark, folder).collect()))
    assert actual == [
        (day, point_count, pytest.approx(pair_count, rel=0.15, abs=50))
        for day, point_count, pair_count in sorted(exact_rows)
    ]


def test_pair_count_on_worst_case_distributions_for_sampling(spark):
    rng = random.Random(5)

    def make_cluster(x, y, stddev, count):
        return [(rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(count)]

    def random_position():
        return rng.uniform(0, 3e5), rng.uniform(0, 3e5)

    scenarios = {
        "stacks exactly in range": [(0.0, 0.0)] * 1500 + [(30.0, 40.0)] * 1500,
        "stacks just out of range": [(0.0, 0.0)] * 1500 + [(50.01, 0.0)] * 1500,
        "crowds half in range": make_cluster(0, 0, 1, 2000)
        + make_cluster(50, 0, 1, 2000),
        "one crowd among loners": make_cluster(0, 0, 30, 1500)
        + [random_position() for _ in range(3000)],
        "many villages": [
            point
            for _ in range(900)
            for point in make_cluster(*random_position(), 12, rng.randint(1, 20))
        ],
        "rare couples": [
            point
            for i in range(4000)
            for point in make_cluster(*random_position(), 20, 1 + (i < 600))
        ],
    }
    rows = [
        (f"p{i}", *point, scenario)
        for scenario, points in scenarios.items()
        for i, point in enumerate(points)
    ]
    estimates_df = sketches.estimate_pairs(
        make_points_df(spark, rows, "day string"), ["day"]
    )
    assert estimates_df.count() == len(scenarios)
    for scenario, point_count, estimate in estimates_df.collect():
        points = np.array(scenarios[scenario])
        in_range_count = sum(
            np.count_nonzero(((points - point) ** 2).sum(axis=1) <= 2500)
            for point in points
        )
        pair_count = (in_range_count - len(points)) / 2
        assert (point_count, estimate) == (
            len(points),
            pytest.approx(pair_count, rel=0.05),
        ), scenario
