"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from nearcell.functions.events import has_event
from nearcell.operators import clusters, nearest
from nearcell.operators.hops import compute_hops_to_sources
from nearcell.operators.nearest import nearest_carriers
from nearcell.operators.neighbourhood import (
    event_groups,
    exposure,
    with_neighbour_stats,
)
from nearcell.operators.skew import broadcast_if_small
from nearcell.queries import cleaning, lake, profiling, proximity, reports, trends
from tests.builders import EAST, MONDAY, NORTH
from tests.comparing import get_final_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def little_is_skewed(configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        proximity.ds_features,
        proximity.customer_event_pairs,
        proximity.event_exposure,
        reports.top_communes,
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(spark, tiny_dir, query):
    plan = get_final_plan(query(spark, tiny_dir))
    assert "Join" in plan
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


def test_cleaning_pushes_down_filters_and_prunes_columns(spark, tiny_dir):
    plan = get_final_plan(cleaning.clean_geo(spark, tiny_dir).drop("comuna"))
    assert "GreaterThanOrEqual(latitud,100000.0)" in plan
    assert "LessThanOrEqual(longitud,9500000.0)" in plan
    assert "IsNotNull(id)" in plan
    assert (
        "ReadSchema: struct<seq:bigint,id:string,latitud:double,longitud:double>"
        in plan
    )
    assert "partial_min_by" in plan


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("query", [cleaning.join_labels, cleaning.join_labels_left])
def test_label_join_reuses_cleaning_shuffles(spark, tiny_dir, query):
    plan = get_final_plan(query(spark, tiny_dir))
    assert (
        plan.count("Exchange")
        == plan.count("Exchange hashpartitioning")
        == plan.count("FileScan")
        == 2
    )


def test_profiling_scans_table_once(spark, tiny_dir):
    assert get_final_plan(profiling.profile_geo(spark, tiny_dir)).count("FileScan") == 1


def test_hotspots_apply_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_final_plan(trends.capacity_hotspots(spark, tiny_dir)),
    )


def test_single_week_read_uses_partition_pruning(spark, tiny_dir):
    assert re.search(
        r"PartitionFilters: \[[^]]*week#\d+ = 2025-W01",
        get_final_plan(lake.history_week(spark, tiny_dir)),
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_byte_limit(spark, limit, join):
    lookup = spark.range(20).withColumn("text", F.repeat(F.lit("x"), 1000))
    joined = spark.range(100).join(broadcast_if_small(lookup, limit), "id")
    assert join in get_final_plan(joined)
    assert joined.count() == 20


@pytest.mark.usefixtures("nothing_is_small", "little_is_skewed")
@pytest.mark.parametrize(
    "operator",
    [
        exposure,
        nearest_carriers,
        lambda points: with_neighbour_stats(points, event_groups()),
        lambda points: compute_hops_to_sources(points, has_event(1)),
    ],
    ids=["exposure", "nearest", "neighbours", "hops"],
)
def test_hot_position_triggers_skew_join_when_results_are_joined_back(spark, operator):
    points = spark.range(0, 5000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id"),
        (F.least("id", F.lit(100)) * 30.0).alias("east"),
        (F.least("id", F.lit(100)) * 1.0).alias("north"),
        F.array(F.lit(1)).alias("events"),
    )
    assert "skew=true" in get_final_plan(operator(points))


@pytest.mark.usefixtures("nothing_is_small", "little_is_skewed")
@pytest.mark.parametrize(
    ("operator", "module", "step"),
    [
        (clusters.weekly_clusters, clusters, "connected_components"),
        (lambda points: nearest_carriers(points, [1]), nearest, "materialize"),
    ],
    ids=["weekly clusters", "nearest"],
)
def test_hot_grid_cell_triggers_skew_join(
    spark, configure, monkeypatch, operator, module, step
):
    plans = []

    def capture_plan(df, original_step=getattr(module, step)):
        plans.append(get_final_plan(df))
        return original_step(df)

    # AQE splits skewed partitions by map task, and an input this small would be coalesced into a single task.
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(module, step, capture_plan)
    dense_points = spark.range(0, 10_000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("id"),
        (EAST + F.col("id") % 100 / 100).alias("east"),
        (NORTH + F.col("id") / 10_000).alias("north"),
        F.array(F.when(F.col("id") == 0, 1).otherwise(2)).alias("events"),
        F.lit(MONDAY).alias("feed_date"),
    )
    operator(dense_points)
    assert any(re.search(r"Join\(skew=true\) \[cell_x", plan) for plan in plans)
