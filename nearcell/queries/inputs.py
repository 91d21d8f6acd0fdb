"""Input loaders and setup helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearcell.functions.geometry import POSITION_COLUMNS
from nearcell.operators.cleaning import (
    build_all_points,
    clean_geo,
    build_labelled_points,
)
from nearcell.operators.frames import DAY_KEY, collect_feed_dates
from nearcell.operators.pairs import build_pair_table, with_processing_date
from nearcell.operators.summaries import build_weighted_pairs, summarize_pairs
from nearcell.plans.proximity_etl import ProximityOutput
from nearcell.sources.feeds import GEO, LABELS, Feed
from nearcell.sources.files import build_exact_glob
from nearcell.sources.lake import Lake
from nearcell.sources.workspace import new_scratch_path
from nearcell.streaming.ingest import ingest

# Processing date for full-table runs, and the start of the last week, which is the models' holdout period.
RUN_DATE = date(2025, 1, 12)
LAST_WEEK = date(2025, 1, 6)


def feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw location and label feeds."""
    return GEO.load(spark, data_dir), LABELS.load(spark, data_dir)


def days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the dates on which either feed has rows."""
    return collect_feed_dates(*feeds(spark, data_dir))


def load_points(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Load the cleaned points without joining events."""
    return clean_geo(GEO.load(spark, data_dir), by)


def points(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Load the cleaned points with their events, which are null for unlabelled points."""
    return build_all_points(*feeds(spark, data_dir), by)


def labelled(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Load the cleaned points that have at least one event."""
    return build_labelled_points(*feeds(spark, data_dir), by)


def daily_pairs(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ("comuna", "events")
) -> DataFrame:
    """Build daily pairs of labelled customers, including the `carry` columns from both sides."""
    return build_pair_table(
        labelled(spark, data_dir, DAY_KEY).select(
            *DAY_KEY, "id", *POSITION_COLUMNS, *carry
        ),
        by=DAY_KEY,
    )


def load_daily_weighted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily weighted pairs of labelled customers, for queries that only need aggregates."""
    return build_weighted_pairs(labelled(spark, data_dir, DAY_KEY), by=DAY_KEY)


def get_landing_paths(data_dir: str, *raw_feeds: Feed) -> dict[Feed, str]:
    """Map each feed to the glob for its landing path in `data_dir`."""
    return {feed: build_exact_glob(feed.path_in(data_dir)) for feed in raw_feeds}


def create_lake(spark: SparkSession, data_dir: str, *raw_feeds: Feed) -> Lake:
    """Create a scratch lake and ingest the given feeds from `data_dir` into its raw layer."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    ingest(lake, get_landing_paths(data_dir, *raw_feeds))
    return lake


def save_bi_history(spark: SparkSession, data_dir: str) -> ProximityOutput:
    """Write daily BI snapshots to a new proximity output directory. Pairs are aggregated but not stored."""
    output = ProximityOutput(spark, new_scratch_path(spark, "history"))
    output.bi.replace(
        with_processing_date(
            summarize_pairs(load_daily_weighted_pairs(spark, data_dir), DAY_KEY)
        ),
        days(spark, data_dir),
    )
    return output
