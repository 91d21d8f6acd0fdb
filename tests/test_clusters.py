"""Test connected components, DBSCAN and hop counts against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nearcell.functions.dates import get_week_start
from nearcell.operators.clusters import (
    dbscan,
    find_proximity_groups,
    track_clusters,
    weekly_clusters,
)
from nearcell.operators.frames import literal_table
from nearcell.operators.graph import connected_components
from nearcell.operators.hops import compute_hops_to_sources
from tests.brute_force import LAYOUTS, components, layout, neighbours
from tests.builders import (
    MONDAY,
    SUNDAY,
    TUESDAY,
    WEDNESDAY,
    make_points_df,
    positions_to_df,
)
from tests.comparing import assert_rows


def test_connected_components_spanning_multiple_chunks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(1)
    chain = [(f"chain {i:03d}", f"chain {i + 1:03d}") for i in range(400)]
    star = [("star centre", f"star {i}") for i in range(150)]
    sparse = [
        (f"node {rng.randrange(300)}", f"node {rng.randrange(300)}") for _ in range(200)
    ]
    edges = chain + star + sparse + [("", "é"), ("loop", "loop")]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    edge_rows = [(*edge, rng.randrange(10**6)) for edge in edges]
    edges_df = literal_table(spark, edge_rows, "src string, dst string, place long")
    assert_rows(
        connected_components(edges_df, batches_per_chunk=1),
        components(adjacency).items(),
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_proximity_groups_match_brute_force(spark, name):
    points = layout(name)
    adjacency = neighbours(points)
    groups = components(adjacency)
    sizes = Counter(groups.values())
    degree_sums = Counter(
        groups[point] for point in adjacency for _ in adjacency[point]
    )
    expected = [
        (point, group, sizes[group], degree_sums[group] // 2)
        for point, group in groups.items()
    ]
    assert_rows(find_proximity_groups(positions_to_df(spark, points)), expected)


@pytest.mark.parametrize(
    ("name", "min_points"), [("towns", 5), ("lattice", 6), ("snake", 3)]
)
def test_dbscan_matches_brute_force(spark, name, min_points):
    points = layout(name)
    adjacency = neighbours(points)
    core_points = {point for point in points if len(adjacency[point]) + 1 >= min_points}
    clusters = components(
        {point: core_points & set(adjacency[point]) for point in core_points}
    )
    expected = [(point, "core", clusters[point]) for point in core_points]
    for point in set(points) - core_points:
        candidates = [
            (distance_m, neighbour)
            for neighbour, distance_m in adjacency[point].items()
            if neighbour in core_points
        ]
        expected.append(
            (point, "border", clusters[min(candidates)[1]])
            if candidates
            else (point, "noise", None)
        )
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_rows(dbscan(positions_to_df(spark, points), min_points=min_points), expected)


@pytest.mark.parametrize(
    ("name", "patch_rows", "every"),
    [
        ("snake", 50_000, 1000),
        ("snake", 200, 250),
        ("towns", 40, 25),
        ("lattice", 150, 9),
    ],
)
def test_hop_counts_match_breadth_first_search(spark, name, patch_rows, every):
    points = layout(name)
    adjacency = neighbours(points)
    sources = list(points)[::every]
    visited = {source: (0, source) for source in sources}
    frontier = sources
    while frontier:
        candidates = sorted(
            (visited[point], neighbour)
            for point in frontier
            for neighbour in adjacency[point]
            if neighbour not in visited
        )
        for (hops, source), neighbour in candidates:
            visited.setdefault(neighbour, (hops + 1, source))
        frontier = {neighbour for _, neighbour in candidates}
    hops_df = compute_hops_to_sources(
        positions_to_df(spark, points), F.col("id").isin(sources), patch_rows=patch_rows
    )
    assert_rows(
        hops_df, [(point, *visited.get(point, (None, None))) for point in points]
    )


def test_weekly_clusters_merge_across_days_and_are_tracked_by_largest_overlap(spark):
    colocated_ids = {
        (SUNDAY, 0): "ab",
        (SUNDAY, 1): "cde",
        (MONDAY, 0): "ac",
        (TUESDAY, 5): "cd",
        (TUESDAY, 0): "xy",
    }
    rows = [
        (point_id, 1000.0 * x_km, 0.0, day)
        for (day, x_km), ids in colocated_ids.items()
        for point_id in ids
    ]
    members_df = weekly_clusters(
        make_points_df(spark, [*rows, ("alone", 0.0, 0.0, WEDNESDAY)], "feed_date date")
    )
    previous_week = get_week_start(SUNDAY)
    assert_rows(
        track_clusters(members_df),
        [
            (previous_week, "a", 2, None, 0),
            (previous_week, "c", 3, None, 0),
            (MONDAY, "a", 3, "c", 2),
            (MONDAY, "x", 2, None, 0),
        ],
    )
