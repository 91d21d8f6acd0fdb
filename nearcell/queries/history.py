"""Queries that run the proximity job and read its run history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearcell.plans import proximity_etl
from nearcell.queries import inputs
from nearcell.queries.definitions import WEEK_START, DAILY_CTES
from nearcell.queries.inputs import RUN_DATE
from nearcell.queries.proximity import BI_SUMMARY_SQL
from nearcell.sources.feeds import GEO, LABELS
from nearcell.sources.workspace import new_scratch_path

AS_OF_DATES = (
    date(2024, 12, 1),
    date(2024, 12, 25),
    date(2025, 1, 5),
    date(2025, 2, 1),
)


def proximity_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the proximity job end to end on both feeds and return the saved BI table."""
    output = proximity_etl.run(
        spark,
        data_dir,
        new_scratch_path(spark, "proximity"),
        RUN_DATE,
        geo_folder=GEO.file_name,
        labels_folder=LABELS.file_name,
    )
    return output.bi.read()


SAVED_BI_TABLE_SQL = BI_SUMMARY_SQL


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily BI snapshots and read them all back, including the partition columns."""
    return inputs.save_bi_history(spark, data_dir).bi.read()


BI_HISTORY_SQL = f"""{DAILY_CTES}
SELECT * EXCLUDE (feed_date), feed_date AS processing_date, {WEEK_START} AS week_start FROM bi
"""


def history_as_of(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Write daily BI snapshots and return the latest snapshot as of each given date."""
    snapshots = inputs.save_bi_history(spark, data_dir).bi.as_of(dates)
    return snapshots.select(
        "as_of_date",
        "processing_date",
        "customer_id",
        "event_type",
        "comuna",
        "nearby_count",
        "min_distance_m",
    )


BI_AS_OF_SQL = f"""{DAILY_CTES}
SELECT as_of_date, feed_date AS processing_date, customer_id, event_type, comuna, nearby_count, min_distance_m
FROM unnest(['2024-12-01', '2024-12-25', '2025-01-05', '2025-02-01']::DATE[]) AS asked (as_of_date)
JOIN bi ON feed_date <= as_of_date
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY as_of_date)
"""
