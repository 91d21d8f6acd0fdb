"""Data quality alerts for raw feed deliveries, so that missing or corrupt data does not go unnoticed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.functions.dates import date_range, is_late_arrival
from nearcell.operators.frames import (
    collect_feed_dates,
    literal_table,
    union_all,
    union_tagged,
)
from nearcell.operators.quality import check_quality_thresholds
from nearcell.plans.staging import read_raw_with_duplicate_flags
from nearcell.sources.feeds import DAILY_FEEDS, LANDED_FILES, Feed
from nearcell.sources.lake import Lake
from nearcell.sources.workspace import materialize

_DELIVERY_KEYS = ["feed", "feed_date"]


def record_feed_alerts(
    lake: Lake,
    days: Sequence[date] | None = None,
    raw_feeds: Mapping[Feed, DataFrame] | None = None,
) -> DataFrame:
    """Check both feeds for `days`, overwrite those days in `lake.feed_alerts`, and return their alerts.

    `days` defaults to every date from the first to the last with raw data. A feed with no rows triggers
    `missing_feed`, files arriving after the deadline trigger `late_feed`, and each exceeded null or duplicate
    threshold triggers an alert named after the check. Late arrivals are detected only if file notifications are also
    ingested into the lake. Pass `raw_feeds` to reuse the output of `read_raw_with_duplicate_flags` for the same days.
    """
    if days is None:
        feed_dates = collect_feed_dates(*(lake.raw(feed) for feed in DAILY_FEEDS))
        days = date_range(feed_dates[0], feed_dates[-1]) if feed_dates else []
    raw_feeds = raw_feeds or read_raw_with_duplicate_flags(lake, days)
    checks_by_feed = {
        feed.name: check_quality_thresholds(raw_feeds[feed], feed.key_fields)
        for feed in DAILY_FEEDS
    }
    checks = materialize(union_tagged("feed", checks_by_feed))
    expected_deliveries = literal_table(
        lake.spark,
        [(feed, day) for feed in checks_by_feed for day in days],
        "feed string, feed_date date",
    )
    late_files = lake.raw(LANDED_FILES, days).filter(
        is_late_arrival() & F.col("feed").isin(*checks_by_feed)
    )
    late_deliveries = late_files.groupBy(*_DELIVERY_KEYS).agg(
        F.count_distinct("file_id").cast("double").alias("files")
    )
    alerts = [
        checks.filter(~F.col("passed")).select(
            *_DELIVERY_KEYS, "check_name", "rate", "max_rate"
        ),
        late_deliveries.select(
            *_DELIVERY_KEYS, F.lit("late_feed"), "files", F.lit(0.0)
        ),
        expected_deliveries.join(checks, _DELIVERY_KEYS, "left_anti").select(
            *_DELIVERY_KEYS, F.lit("missing_feed"), F.lit(None), F.lit(None)
        ),
    ]
    lake.feed_alerts.replace(
        union_all(
            df.toDF(*_DELIVERY_KEYS, "alert", "observed", "allowed") for df in alerts
        ),
        days,
    )
    return lake.feed_alerts.read(days)
