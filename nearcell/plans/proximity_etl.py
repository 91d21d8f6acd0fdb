"""Proximity ETL job: build the pair and BI tables from the two raw feeds, keeping a run history."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearcell.operators.cleaning import build_labelled_points
from nearcell.operators.frames import DAY_KEY, filter_by_dates
from nearcell.operators.pairs import (
    FEATURE_COLUMNS,
    build_pair_table,
    with_processing_date,
)
from nearcell.operators.profiling import profile_events, profile_locations
from nearcell.operators.summaries import summarize_pairs
from nearcell.parallel import run_concurrently
from nearcell.rules import RADIUS_M
from nearcell.sources.dated import RunHistory
from nearcell.sources.feeds import GEO, LABELS

log = logging.getLogger(__name__)

PAIR_SCHEMA = (
    "customer_id string, east_m double, north_m double, comuna string, customer_events array<int>, "
    "nearby_customer_id string, nearby_events array<int>, distance_m double, processing_date date, week_start date"
)
BI_SCHEMA = (
    "customer_id string, comuna string, event_type int, nearby_count bigint, avg_distance_m double, "
    "min_distance_m double, processing_date date, week_start date"
)


class ProximityOutput:
    """The job's output directory: the pair table in `ds/` for data scientists, the BI table in `bi/` for analysts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.pairs = RunHistory(spark, f"{folder}/ds", PAIR_SCHEMA)
        self.bi = RunHistory(spark, f"{folder}/bi", BI_SCHEMA)

    def save(self, dated_pairs: DataFrame, run_dates: Sequence[date]) -> None:
        """Overwrite the partitions for `run_dates` in both tables.

        The BI rows are aggregated from the stored pairs, so the proximity search runs once without caching and the two
        tables stay consistent.
        """
        partition_columns = RunHistory.partition_by
        self.pairs.replace(
            dated_pairs.select(*FEATURE_COLUMNS, *partition_columns), run_dates
        )
        self.bi.replace(
            summarize_pairs(self.pairs.read(run_dates), partition_columns), run_dates
        )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    radius: float = RADIUS_M,
    geo_folder: str = GEO.name,
    labels_folder: str = LABELS.name,
) -> ProximityOutput:
    """Profile, clean and pair all rows in the two Parquet input directories, and save the result under `run_date`.

    An unreadable input or a schema mismatch fails the run before anything is written.
    """
    geo = GEO.read_checked(spark, f"{input_dir}/{geo_folder}")
    labels = LABELS.read_checked(spark, f"{input_dir}/{labels_folder}")
    profiles = run_concurrently(
        spark, profile_locations(geo).first, profile_events(labels).first
    )
    for feed, profile in zip((GEO, LABELS), profiles, strict=True):
        log.info("profile of %s: %s", feed.name, profile.asDict())

    output = ProximityOutput(spark, output_dir)
    output.save(
        with_processing_date(
            build_pair_table(build_labelled_points(geo, labels), radius), run_date
        ),
        [run_date],
    )
    log.info("saved the run of %s in %s", run_date, output_dir)
    return output


def run_days(
    geo: DataFrame,
    labels: DataFrame,
    output: ProximityOutput,
    days: Sequence[date],
    radius: float = RADIUS_M,
) -> None:
    """Process each day's feed data and save it as that day's run. All days are handled in a single Spark job."""
    points = build_labelled_points(
        filter_by_dates(geo, days), filter_by_dates(labels, days), DAY_KEY
    )
    output.save(with_processing_date(build_pair_table(points, radius, DAY_KEY)), days)
