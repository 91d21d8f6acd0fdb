"""End-to-end lake pipelines: the standard run, the quality-gated run, and the backfill.

Each processes any number of days in the same few Spark jobs, since `feed_date` is part of every key.
All are safe to rerun, and resume from the days already staged after an interruption.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.functions.dates import date_range, get_iso_weeks
from nearcell.functions.geometry import POSITION_COLUMNS
from nearcell.operators.frames import (
    DAY_KEY,
    collect_feed_dates,
    literal_table,
    filter_by_dates,
    union_all,
    union_tagged,
    with_week,
)
from nearcell.operators.profiling import (
    unpivot_profiles,
    profile_events,
    profile_locations,
)
from nearcell.operators.quality import check_quality_thresholds
from nearcell.operators.summaries import summarize_pairs
from nearcell.parallel import run_concurrently
from nearcell.plans.alerts import record_feed_alerts
from nearcell.plans.analytics import (
    upsert_weekly_pairs,
    build_pairs_from_staging,
    rebuild_weeks,
    store_pairs,
)
from nearcell.plans.curated import (
    register_curated_views,
    refresh_metrics,
    refresh_summary,
)
from nearcell.plans.staging import (
    read_raw_with_duplicate_flags,
    stage_daily_feeds,
    read_staged_points,
)
from nearcell.rules import RADIUS_M
from nearcell.sources.feeds import DAILY_FEEDS, GEO, LABELS, Feed
from nearcell.sources.lake import Lake
from nearcell.sources.layout import as_computed
from nearcell.sources.workspace import materialize
from nearcell.streaming.ingest import ingest

log = logging.getLogger(__name__)


def list_raw_days(lake: Lake) -> list[date]:
    """Return the days for which either daily feed has raw rows."""
    return collect_feed_dates(*(lake.raw(feed) for feed in DAILY_FEEDS))


def run(
    lake: Lake,
    days: Sequence[date] | None = None,
    landings: Mapping[Feed, str] | None = None,
    radius: float = RADIUS_M,
) -> None:
    """Ingest new files from `landings`, then process `days` (default: all raw days) through to the curated layer."""
    days = _ingest_and_validate(lake, days, landings)
    stage_daily_feeds(lake, days)
    points = read_staged_points(lake, days, how="left")
    publish(
        lake,
        build_pairs_from_staging(lake, days, radius, points),
        days,
        (),
        False,
        points,
    )


def catch_up(
    lake: Lake, landings: Mapping[Feed, str] | None = None, radius: float = RADIUS_M
) -> list[date]:
    """Incrementally `run` the days with new raw rows since their last completed catch-up, and return those days."""
    ingest(lake, landings or {})
    raw_df = union_all(lake.raw(feed).select("feed_date") for feed in DAILY_FEEDS)
    row_counts = materialize(
        raw_df.groupBy("feed_date").agg(F.count("*").alias("raw_rows"))
    )
    days = collect_feed_dates(row_counts.subtract(lake.caught_up.read()))
    if days or not lake.daily_pairs.latest_version():
        run(lake, days, radius=radius)
        lake.caught_up.replace(row_counts, days)
    return days


def backfill(lake: Lake, start: date, end: date, radius: float = RADIUS_M) -> None:
    """Reprocess `start` through `end` from the raw layer, e.g. after late-arriving files. Other days are unchanged.

    Tables derived from the daily pairs are refreshed only if they already exist.
    """
    days = _ingest_and_validate(lake, date_range(start, end))
    stage_daily_feeds(lake, days, force=True)
    points = read_staged_points(lake, days, how="left")
    publish(
        lake,
        build_pairs_from_staging(lake, days, radius, points),
        days,
        only_existing=True,
        points=points,
    )


def run_with_quality_gate(
    lake: Lake,
    days: Sequence[date] | None = None,
    landings: Mapping[Feed, str] | None = None,
    radius: float = RADIUS_M,
) -> DataFrame:
    """Like `run`, but profile the inputs first and publish only the days whose BI rows meet the quality thresholds.

    A failing day is excluded from the analytics and curated layers, and is retracted if it was already published.
    Its failed checks go to `lake.alerts` and are cleared once it passes. Raw feed issues go to `lake.feed_alerts` and
    do not block publishing. Returns each day's `bi_rows`, `null_rate`, `duplicate_rate` and `published`.
    """
    requested_days, days = days, _ingest_and_validate(lake, days, landings)
    raw_by_feed = read_raw_with_duplicate_flags(lake, days)
    record_feed_alerts(lake, requested_days, raw_by_feed)
    profiles = {
        GEO.name: profile_locations(raw_by_feed[GEO], by=DAY_KEY),
        LABELS.name: profile_events(raw_by_feed[LABELS], by=DAY_KEY),
    }
    lake.profiles.replace(unpivot_profiles(profiles, by=DAY_KEY), days)

    stage_daily_feeds(lake, days, raw=raw_by_feed)
    points = read_staged_points(lake, days, how="left")
    pairs = materialize(build_pairs_from_staging(lake, days, radius, points))
    bi = summarize_pairs(pairs, DAY_KEY)
    checks = materialize(
        check_quality_thresholds(
            bi,
            ["customer_id", "comuna", "event_type"],
            key=["customer_id", "event_type"],
        )
    )
    failed_checks = checks.filter(~F.col("passed"))
    lake.alerts.replace(failed_checks.drop("passed", "rows"), days)
    failed_days = collect_feed_dates(failed_checks)
    for day in failed_days:
        log.error("%s breaches the quality limits and is not published", day)

    retracted_days = [day for day in failed_days if str(day) in lake.daily_pairs.keys()]
    publish(
        lake,
        pairs,
        [day for day in days if day not in failed_days],
        retracted_days,
        points=points,
    )
    return _summarize_gate_checks(checks, days)


def publish(
    lake: Lake,
    daily_pairs: DataFrame,
    days: Sequence[date],
    retracted_days: Sequence[date] = (),
    only_existing: bool = False,
    points: DataFrame | None = None,
) -> None:
    """Write the pairs and staged customers for `days`, clear `retracted_days`, and refresh the derived tables.

    New days are upserted into their weeks. A republished day may have lost pairs, so its week is rebuilt.
    Pass `points` to reuse the left-joined `read_staged_points` result for these days.
    """
    changed_days = [*days, *retracted_days]
    weeks = get_iso_weeks(changed_days)
    overwritten_days = set(map(str, changed_days)) & set(lake.daily_pairs.keys())
    write_tasks = [
        partial(store_pairs, lake, filter_by_dates(daily_pairs, days), changed_days)
    ]
    if not only_existing or lake.commune_metrics.weeks():
        points = (
            read_staged_points(lake, days, how="left")
            if points is None
            else filter_by_dates(points, days)
        )
        write_tasks.append(
            partial(
                lake.daily_customers.replace,
                with_week(points.drop(*POSITION_COLUMNS)),
                changed_days,
                as_computed,
            )
        )
    run_concurrently(lake.spark, *write_tasks)

    def upsert_new_days() -> None:
        upsert_weekly_pairs(lake, lake.daily_pairs.read(days), days)

    _refresh_derived_tables(
        lake,
        weeks,
        partial(rebuild_weeks, lake, weeks) if overwritten_days else upsert_new_days,
        only_existing,
    )
    log.info("published %d days", len(days))


def restore_pairs(lake: Lake, version: int) -> int:
    """Restore the daily pair table to `version`, rebuild the affected weeks, and return the new version.

    Daily customers are not versioned, so the commune metrics use the most recently published customers.
    """
    previous_version = lake.daily_pairs.latest_version()
    new_version = lake.daily_pairs.restore(version)
    weeks = get_iso_weeks(
        map(
            date.fromisoformat,
            lake.daily_pairs.changed_keys(previous_version, new_version),
        )
    )
    _refresh_derived_tables(
        lake, weeks, partial(rebuild_weeks, lake, weeks), only_existing=True
    )
    return new_version


def build_inventory(lake: Lake) -> DataFrame:
    """Return the stored `row_count` per `dataset` and `period` (a date or an ISO week) for each layer."""
    day = F.col("feed_date").cast("string").alias("period")
    week = F.col("week").alias("period")
    periods_by_dataset = {
        **{f"raw_{feed.name}": lake.raw(feed).select(day) for feed in DAILY_FEEDS},
        **{
            f"staging_{feed.name}": lake.staging(feed).read().select(day)
            for feed in DAILY_FEEDS
        },
        "analytics": lake.weekly_pairs.read().select(week),
        "curated": lake.proximity_summary.read().select(week),
    }
    return (
        union_tagged("dataset", periods_by_dataset)
        .groupBy("dataset", "period")
        .agg(F.count("*").alias("row_count"))
    )


def _refresh_derived_tables(
    lake: Lake,
    weeks: Sequence[str],
    refresh_weekly_pairs: Callable[[], object],
    only_existing: bool,
) -> None:
    refresh_tasks = [
        (lake.weekly_pairs.latest_version(), refresh_weekly_pairs),
        (lake.proximity_summary.weeks(), partial(refresh_summary, lake, weeks)),
        (lake.commune_metrics.weeks(), partial(refresh_metrics, lake, weeks)),
    ]
    run_concurrently(
        lake.spark,
        *(refresh for exists, refresh in refresh_tasks if exists or not only_existing),
    )
    register_curated_views(lake)


def _ingest_and_validate(
    lake: Lake, days: Sequence[date] | None, landings: Mapping[Feed, str] | None = None
) -> Sequence[date]:
    """Ingest, validate the schema of all raw files for `days` (even external ones), and return the days to process."""
    ingest(lake, landings or {})
    run_concurrently(
        lake.spark, *(partial(lake.raw_table(feed).check, days) for feed in DAILY_FEEDS)
    )
    return list_raw_days(lake) if days is None else days


def _summarize_gate_checks(checks: DataFrame, days: Sequence[date]) -> DataFrame:
    """Aggregate the check results to one row per day. A day without BI rows has no checks and passes by default."""
    dates_df = literal_table(
        checks.sparkSession, [(day,) for day in days], "feed_date date"
    )
    is_null_check = F.col("check_name").startswith("null_")
    return (
        union_all([dates_df, checks])
        .groupBy("feed_date")
        .agg(
            F.coalesce(F.max("rows"), F.lit(0)).alias("bi_rows"),
            F.coalesce(F.max(F.when(is_null_check, F.col("rate"))), F.lit(0.0)).alias(
                "null_rate"
            ),
            F.coalesce(F.max(F.when(~is_null_check, F.col("rate"))), F.lit(0.0)).alias(
                "duplicate_rate"
            ),
            F.coalesce(F.bool_and("passed"), F.lit(True)).alias("published"),
        )
    )
