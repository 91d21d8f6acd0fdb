"""Raw to staging: clean the raw feeds and apply the staging retention policy."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.functions.digests import pack_string, unpacked
from nearcell.operators.cleaning import (
    attach_events,
    clean_delivered_labels,
    clean_deliveries,
    clean_source,
)
from nearcell.operators.frames import (
    CUSTOMER_DAY_KEY,
    DAY_KEY,
    literal_table,
    filter_by_dates,
    union_all,
    union_tagged,
)
from nearcell.operators.sieve import BloomFilter, mark_repeats, reduce_duplicates
from nearcell.parallel import run_concurrently
from nearcell.rules import RETENTION_DAYS
from nearcell.sources.feeds import DAILY_FEEDS, GEO, LABELS, Feed
from nearcell.sources.files import Folder
from nearcell.sources.lake import Lake
from nearcell.sources.layout import as_computed, balanced
from nearcell.sources.workspace import materialize

log = logging.getLogger(__name__)

_CLEANERS = {GEO: clean_deliveries, LABELS: clean_delivered_labels}
_PROGRESS_SCHEMA = "feed_date date, raw_rows bigint"


def read_raw_with_duplicate_flags(
    lake: Lake, days: Sequence[date]
) -> dict[Feed, DataFrame]:
    """Read `days` from both raw daily feeds, flagging each day's duplicate ids once for reuse by downstream steps."""
    tasks = (
        partial(mark_repeats, lake.raw(feed, days), CUSTOMER_DAY_KEY)
        for feed in DAILY_FEEDS
    )
    return dict(zip(DAILY_FEEDS, run_concurrently(lake.spark, *tasks), strict=True))


def stage_feed(
    lake: Lake,
    feed: Feed,
    days: Sequence[date] | None = None,
    force: bool = False,
    raw: DataFrame | None = None,
) -> list[date]:
    """Clean a feed's raw rows for `days` (default: all), write them to staging, and return the days written.

    Each completed day is recorded with its raw row count. The raw layer is append-only, so a day is skipped while its
    count is unchanged: an interrupted run resumes where it stopped, and late-arriving files trigger reprocessing.

    Feeds without a dedicated cleaner are deduplicated to the entire first row per key and day. Pass `raw` to reuse
    raw rows already read for these days.
    """
    staging_table = lake.staging(feed)
    raw = lake.raw(feed, days) if raw is None else raw
    row_counts = {tuple(row) for row in raw.groupBy("feed_date").count().collect()}
    if not force:
        staged_days = set(staging_table.days())
        row_counts -= {
            (day, row_count)
            for day, row_count in _get_completed_days(lake, feed)
            if day in staged_days
        }
    pending_days = sorted(day for day, _ in row_counts)
    if pending_days:
        clean = _CLEANERS.get(feed, partial(_deduplicate_feed, feed))
        staging_table.replace(
            clean(filter_by_dates(raw, pending_days), DAY_KEY),
            pending_days,
            as_computed,
        )
        progress = filter_by_dates(
            literal_table(lake.spark, row_counts, _PROGRESS_SCHEMA),
            staging_table.days(),
        )
        progress.write.mode("append").parquet(lake.operations_path("staged", feed))
    log.info("staged %d days of %s", len(pending_days), feed.name)
    return pending_days


def stage_daily_feeds(
    lake: Lake,
    days: Sequence[date] | None = None,
    force: bool = False,
    raw: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Run `stage_feed` for both daily feeds concurrently."""
    run_concurrently(
        lake.spark,
        *(
            partial(stage_feed, lake, feed, days, force, (raw or {}).get(feed))
            for feed in DAILY_FEEDS
        ),
    )


def read_staged_points(
    lake: Lake, days: Sequence[date], how: str = "inner"
) -> DataFrame:
    """Read the staged points for `days`, joined to their events. A left join also keeps the unlabelled points.

    A Bloom filter limits the join to points that may have events. The joined rows are partitioned by day and
    materialized, so the join runs only once.
    """
    points, event_sets = (lake.staging(feed).read(days) for feed in (GEO, LABELS))
    candidates, unlabelled = BloomFilter.of(event_sets, CUSTOMER_DAY_KEY).split(
        points, CUSTOMER_DAY_KEY
    )
    candidates = candidates.withColumns(
        {name: pack_string(name) for name in ("id", "comuna")}
    )
    joined = attach_events(
        candidates, event_sets.withColumn("id", pack_string("id")), DAY_KEY, how
    )
    joined = materialize(balanced(joined, DAY_KEY)).withColumns(
        {name: unpacked(name) for name in ("id", "comuna")}
    )
    return union_all([joined, unlabelled]) if how == "left" else joined


def apply_retention(
    lake: Lake, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire staged days at least `retention_days` old, and return each day's stored row count before and after.

    Retained days are not modified. See `DatedTable.expire` for how expired files are handled: a day that could only
    be marked as expired still counts in `rows_after`, since its rows remain visible to any Parquet reader.
    """
    days_by_feed = {feed: lake.staging(feed).days() for feed in DAILY_FEEDS}

    def count_stored_rows(count_column: str) -> DataFrame:
        feed_dfs = {
            feed.name: lake.staging(feed).read_stored(days).select("feed_date")
            for feed, days in days_by_feed.items()
        }
        return (
            union_tagged("feed", feed_dfs)
            .groupBy("feed", "feed_date")
            .agg(F.count("*").alias(count_column))
        )

    counts_before = materialize(count_stored_rows("rows_before"))
    cutoff_date = as_of - timedelta(days=retention_days)
    for feed in DAILY_FEEDS:
        table = lake.staging(feed)
        table.expire(day for day in table.days() if day <= cutoff_date)

    age_days = F.datediff(F.lit(as_of), "feed_date")
    return (
        union_all([counts_before, count_stored_rows("rows_after")])
        .groupBy(
            "feed",
            "feed_date",
            age_days.alias("age_days"),
            (age_days >= retention_days).alias("expired"),
        )
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("rows_before", "rows_after")
            )
        )
    )


def _deduplicate_feed(feed: Feed, rows: DataFrame, by: Sequence[str]) -> DataFrame:
    clean = partial(clean_source, by=by, key=feed.key, order=[feed.order])
    return reduce_duplicates(
        rows.filter(F.col(feed.key).isNotNull()), [feed.key, *by], clean, by
    )


def _get_completed_days(lake: Lake, feed: Feed) -> set[tuple[date, int]]:
    """Return each fully staged day with its raw row count at the time it was staged."""
    path = lake.operations_path("staged", feed)
    if not Folder(lake.spark, path).exists():
        return set()
    return {
        tuple(row)
        for row in lake.spark.read.schema(_PROGRESS_SCHEMA).parquet(path).collect()
    }
