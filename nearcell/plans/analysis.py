"""Analyst jobs: input profiling, SQL reports, and access-restricted views for each audience."""

from __future__ import annotations

import hashlib
import logging
import re
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.operators import reports
from nearcell.operators.audiences import apply_access_grants
from nearcell.operators.profiling import summarize_feeds
from nearcell.parallel import run_concurrently
from nearcell.plans.proximity_etl import ProximityOutput
from nearcell.sources.feeds import GEO, LABELS
from nearcell.sources.files import Folder

log = logging.getLogger(__name__)

BI_VIEW = "bi_data"


def profile_inputs(spark: SparkSession, geo_path: str, labels_path: str) -> DataFrame:
    """Log the source schema of both feeds and return their `summarize_feeds` profile. Paths may be glob patterns."""
    feed_dfs = []
    for feed, path in ((GEO, geo_path), (LABELS, labels_path)):
        raw_df = spark.read.parquet(path)
        log.info("columns of %s: %s", feed.name, dict(raw_df.dtypes))
        feed_dfs.append(feed.conform(raw_df))
    return summarize_feeds(*feed_dfs)


def register_source_views(
    spark: SparkSession,
    geo_path: str,
    labels_path: str,
    output_dir: str,
    run_date: date | None = None,
) -> None:
    """Create or replace temp views for both raw feeds and the proximity job's BI table (all runs, or `run_date`)."""
    GEO.read_checked(spark, geo_path).createOrReplaceTempView(GEO.table)
    LABELS.read_checked(spark, labels_path).createOrReplaceTempView(LABELS.table)
    ProximityOutput(spark, output_dir).bi.read(
        run_date and [run_date]
    ).createOrReplaceTempView(BI_VIEW)


def run_reports(spark: SparkSession, reports_dir: str) -> dict[str, DataFrame]:
    """Run the three data quality checks and three commune reports on the registered views.

    Each call creates the next `run-<number>` directory under `reports_dir`, so retries are safe, and writes each full
    report to a subdirectory named after it. Returns the saved reports, keyed by name.
    """
    previous_runs = Folder(spark, reports_dir).find("run-" + "[0-9]" * 6)
    run_dir = f"{reports_dir}/run-{int(previous_runs[-1].removeprefix('run-')) + 1 if previous_runs else 1:06d}"
    geo, labels, bi = (spark.table(view) for view in (GEO.table, LABELS.table, BI_VIEW))
    builders = {
        "dq_null_keys": partial(reports.null_keys, bi),
        "dq_duplicate_grain": partial(reports.repeated_grain, bi),
        "bbox_check": partial(reports.rows_outside_box, geo),
        "top_communes": partial(reports.busiest_communes, geo, labels),
        "commune_deviation": partial(reports.deviating_communes, geo, labels),
        "event_ratio": partial(reports.event_mix, bi),
    }

    def write_report(name: str) -> DataFrame:
        report = builders[name]()
        report.write.parquet(f"{run_dir}/{name}")
        return spark.read.schema(report.schema).parquet(f"{run_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *(partial(write_report, name) for name in builders)
            ),
            strict=True,
        )
    )


def register_audience_views(points: DataFrame, grants: DataFrame) -> DataFrame:
    """Register a temp view per audience with the points it may access, and return the rows for all audiences."""
    authorized_df = apply_access_grants(points, grants)
    for row in grants.select("audience").distinct().toLocalIterator():
        authorized_df.filter(F.col("audience") == row.audience).createOrReplaceTempView(
            audience_view_name(row.audience)
        )
    return authorized_df


def audience_view_name(audience: str) -> str:
    """Return an audience's view name. SQL identifiers ignore case, so names that need sanitizing get a hash suffix."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", audience.lower())
    suffix = (
        ""
        if sanitized == audience
        else "_" + hashlib.sha256(audience.encode()).hexdigest()[:12]
    )
    return f"audience_{sanitized}{suffix}"
