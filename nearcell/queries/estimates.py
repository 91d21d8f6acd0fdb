"""Approximate queries that trade a small, bounded error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcell.operators import sketches
from nearcell.operators.frames import DAY_KEY, collect_feed_dates
from nearcell.queries import inputs
from nearcell.sources.feeds import GEO


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily commune sketches and estimate distinct customers per commune and week, per week, and overall."""
    lake = inputs.create_lake(spark, data_dir)
    geo = GEO.load(spark, data_dir)
    lake.reach_sketches.replace(sketches.reach_sketches(geo), collect_feed_dates(geo))
    return sketches.estimate_reach(lake.reach_sketches.read())


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct ids in each feed and in their intersection, to help choose a join strategy."""
    return sketches.estimate_weekly_overlap(*inputs.feeds(spark, data_dir))


def approx_commune_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinate quartiles per commune over all days, as expected ranges for outlier checks."""
    return sketches.estimate_commune_quartiles(
        inputs.load_points(spark, data_dir, DAY_KEY)
    )


def approx_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily number of customer pairs within 50 m, to size the output before computing it."""
    return sketches.estimate_pairs(
        inputs.load_points(spark, data_dir, DAY_KEY), DAY_KEY
    )
