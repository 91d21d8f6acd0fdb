"""Onboard a new source into the lake without source-specific code."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date

from nearcell.operators.profiling import profile_columns
from nearcell.plans.staging import stage_feed
from nearcell.sources.feeds import LAKE_FEEDS, Feed
from nearcell.sources.lake import Lake
from nearcell.streaming.ingest import ingest

log = logging.getLogger(__name__)


def onboard(
    lake: Lake,
    name: str,
    landing_path: str,
    key: str,
    order: str,
    day: str,
    days: Sequence[date] | None = None,
) -> Feed:
    """Ingest a source's new files, log a profile, stage `days` (default: all), and register the `staged_<name>` view.

    The schema is inferred from the source files. The raw layer keeps every row. Staging deduplicates on `day` and
    non-null `key`, keeping the entire first row by `order`, and rewrites only the days that have new rows. Returns the
    `Feed` used to access the source's raw and staging tables in the lake.
    """
    if not re.fullmatch("[a-z][a-z0-9_]*", name) or name in (
        feed.name for feed in LAKE_FEEDS
    ):
        raise ValueError(
            f"{name!r} is taken, or is not made of small letters, digits and underscores"
        )
    feed = Feed.discover(lake.spark, name, landing_path, key, order, day)
    ingest(lake, {feed: landing_path})
    for column_profile in profile_columns(lake.raw(feed, days), key).collect():
        log.info("profile of %s: %s", name, column_profile.asDict())
    stage_feed(lake, feed, days)
    lake.staging(feed).read().createOrReplaceTempView(f"staged_{name}")
    return feed
