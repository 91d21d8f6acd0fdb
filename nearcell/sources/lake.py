"""Data lake layout: table paths and partitioning.

raw/<feed>          every delivered row, append-only, by date
staging/<feed>      cleaned and deduplicated, by date
analytics/<table>   pairs by ISO week, versioned; customers, site matches, points and sketches, by date
curated/<table>     flat summaries for SQL, by ISO week
operations/<table>  stream checkpoints, staging progress, input profiles and alerts
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearcell.sources.dated import (
    DatePartitionedTable,
    WeekPartitionedDailyTable,
    WeeklyTable,
)
from nearcell.sources.feeds import GEO, LABELS, POI, Feed
from nearcell.sources.layout import Layout, balanced, clustered_by_position
from nearcell.sources.raw import RawTable
from nearcell.sources.versioned import VersionedTable

_STAGED_SCHEMAS = {
    GEO: "feed_date date, id string, comuna string, east double, north double",
    LABELS: "feed_date date, id string, events array<int>",
    POI: "feed_date date, id string, comuna string, east double, north double, event int, poi_name string",
}
_CUSTOMERS_SCHEMA = (
    "feed_date date, id string, comuna string, events array<int>, week string"
)
_SITE_MATCHES_SCHEMA = "feed_date date, customer_id string, poi_id string, event_type int, distance_m double, week string"
_SKETCHES_SCHEMA = "feed_date date, comuna string, sketch binary"
_SUMMARY_SCHEMA = (
    "feed_date date, commune string, event_type int, customer_count bigint, proximity_events bigint, week string, "
    "commune_name string"
)
_METRICS_SCHEMA = (
    "week string, comuna string, customers bigint, labelled_customers bigint, pair_count bigint, "
    "cross_commune_pairs bigint, avg_distance_m double"
)
_FEED_ALERTS_SCHEMA = (
    "feed string, feed_date date, alert string, observed double, allowed double"
)


class Lake:
    """The tables under a data lake root. `pair_layout` sets the file layout of the daily and weekly pair tables."""

    def __init__(self, spark: SparkSession, root: str, pair_layout: Layout = balanced):
        self.spark = spark
        self.root = root
        self._staging: dict[Feed, DatePartitionedTable] = {}
        self.daily_pairs = VersionedTable(
            spark, f"{root}/analytics/daily_pairs", "feed_date", ["week"], pair_layout
        )
        self.weekly_pairs = VersionedTable(
            spark, f"{root}/analytics/weekly_pairs", "week", ["week"], pair_layout
        )
        self.daily_customers = WeekPartitionedDailyTable(
            spark, f"{root}/analytics/daily_customers", _CUSTOMERS_SCHEMA
        )
        self.poi_customers = WeekPartitionedDailyTable(
            spark, f"{root}/analytics/poi_customers", _SITE_MATCHES_SCHEMA
        )
        self.points_by_position = DatePartitionedTable(
            spark,
            f"{root}/analytics/points",
            _STAGED_SCHEMAS[GEO],
            clustered_by_position,
        )
        self.reach_sketches = DatePartitionedTable(
            spark, f"{root}/analytics/reach_sketches", _SKETCHES_SCHEMA
        )
        self.proximity_summary = WeeklyTable(
            spark,
            f"{root}/curated/proximity_summary",
            _SUMMARY_SCHEMA,
            ["commune", "event_type"],
        )
        self.commune_metrics = WeeklyTable(
            spark, f"{root}/curated/commune_metrics", _METRICS_SCHEMA
        )
        self.caught_up = DatePartitionedTable(
            spark, f"{root}/operations/caught_up", "feed_date date, raw_rows bigint"
        )
        self.feed_alerts = DatePartitionedTable(
            spark, f"{root}/operations/feed_alerts", _FEED_ALERTS_SCHEMA
        )
        self.profiles = DatePartitionedTable(
            spark,
            f"{root}/operations/profiles",
            "feed string, metric string, metric_value double, feed_date date",
        )
        self.alerts = DatePartitionedTable(
            spark,
            f"{root}/operations/alerts",
            "check_name string, rate double, max_rate double, feed_date date",
        )

    def raw_path(self, feed: Feed) -> str:
        """Return the path of a feed's raw table."""
        return f"{self.root}/raw/{feed.name}"

    def raw_table(self, feed: Feed) -> RawTable:
        """Return a feed's raw table."""
        return RawTable(self.spark, self.raw_path(feed), feed)

    def raw(self, feed: Feed, days: Sequence[date] | None = None) -> DataFrame:
        """Read a feed's raw rows. If `days` is given, only the files in those partitions are listed."""
        return self.raw_table(feed).read(days)

    def staging(self, feed: Feed) -> DatePartitionedTable:
        """Return a feed's staging table."""
        if feed not in self._staging:
            schema = _STAGED_SCHEMAS.get(feed, feed.dated_ddl)
            self._staging[feed] = DatePartitionedTable(
                self.spark, f"{self.root}/staging/{feed.name}", schema
            )
        return self._staging[feed]

    def operations_path(self, step: str, feed: Feed) -> str:
        """Return the path where a pipeline step stores its progress for a feed."""
        return f"{self.root}/operations/{step}/{feed.name}"
