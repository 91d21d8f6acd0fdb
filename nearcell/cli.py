"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nearcell import queries
from nearcell.operators.frames import collect_feed_dates
from nearcell.plans import (
    alerts,
    analysis,
    audit,
    curated,
    lake_run,
    onboarding,
    poi,
    proximity_etl,
    staging,
)
from nearcell.rules import RADIUS_M, RETENTION_DAYS
from nearcell.session import build_session
from nearcell.sources.feeds import (
    DAILY_FEEDS,
    UNBOUNDED_DAYS,
    GEO,
    LABELS,
    LAKE_FEEDS,
    LANDED_FILES,
    POI,
    Feed,
)
from nearcell.sources.lake import Lake
from nearcell.streaming.customers import CustomerState, DailyPairs, LocationStaging
from nearcell.streaming.ingest import ingest
from nearcell.streaming.matches import LabelledLocations, PoiVisits
from nearcell.streaming.monitor import QualityMonitor

log = logging.getLogger(__name__)

# Exit code used when the quality gate blocks a date or an audit fails, so a scheduler can raise an alert.
QUALITY_FAILURE_EXIT_CODE = 3

_MAX_DISPLAY_ROWS = 100
_QUERY_HELPER_MODULES = ("definitions", "inputs")
_RAW_FEEDS = {feed.name: feed for feed in LAKE_FEEDS}
_VERSIONED_TABLES = ("daily_pairs", "weekly_pairs")

# Streaming job name -> (job class, static table required in addition to its feeds).
_STREAMS = {
    "staging": (LocationStaging, None),
    "customers": (CustomerState, None),
    "pairs": (DailyPairs, None),
    "labelled-locations": (LabelledLocations, None),
    "poi-visits": (PoiVisits, POI),
    "quality": (QualityMonitor, LANDED_FILES),
}

_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder that holds the Parquet folders geo/ and labels/",
    },
    "--output": {"required": True, "help": "folder of the job's tables"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the run to save (default: today in UTC) or read (all)",
    },
    "--radius": {
        "type": float,
        "default": RADIUS_M,
        "help": "in metres (default: %(default)s)",
    },
    "--geo": {
        "required": True,
        "help": "Parquet folder or file pattern of the locations",
    },
    "--labels": {
        "required": True,
        "help": "Parquet folder or file pattern of the labels",
    },
    "--reports": {
        "required": True,
        "help": "folder in which each run of the reports gets one of its own",
    },
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--landing": {
        "required": True,
        "help": "folder in which files land, in a subfolder per feed",
    },
    "--ingest-from": {
        "metavar": "LANDING",
        "help": "first ingest what is new in this folder's geo/ and labels/",
    },
    "--feeds": {
        "nargs": "+",
        "choices": list(_RAW_FEEDS),
        "default": [feed.name for feed in DAILY_FEEDS],
    },
    "--plain": {
        "action": "store_true",
        "help": "the files lack the delivery columns and lie in date=YYYY-MM-DD/",
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "days to run (default: all in the raw layer)",
    },
    "--start": {"required": True, "type": date.fromisoformat},
    "--end": {"required": True, "type": date.fromisoformat},
    "--as-of": {"required": True, "type": date.fromisoformat},
    "--keep-days": {"type": int, "default": RETENTION_DAYS},
    "--table": {"required": True, "choices": _VERSIONED_TABLES},
    "--version": {"required": True, "type": int},
    "job": {"choices": list(_STREAMS)},
    "--static": {
        "help": "Parquet path of the points of interest (poi-visits) or the file notices (quality)"
    },
    "--every": {
        "help": "keep running at this interval, like '1 minute' (default: catch up and stop)"
    },
    "--memory-days": {
        "type": int,
        "default": UNBOUNDED_DAYS,
        "help": "forget, and also skip, files last changed this long before the newest (default: never)",
    },
    "statement": {"help": "a query on proximity_summary and commune_metrics"},
    "source": {"help": "name of the source, and of its folder in the landing"},
    "--key": {
        "default": "id",
        "help": "column that identifies what a row is about (default: %(default)s)",
    },
    "--order": {
        "default": "seq",
        "help": "column of the sending order (default: %(default)s)",
    },
    "--day": {
        "default": "feed_date",
        "help": "column of the date (default: %(default)s)",
    },
    "name": {"help": "see the subcommand queries"},
    "--data": {
        "required": True,
        "help": "folder that holds the tables as <table>.parquet",
    },
    "--save": {
        "help": "new folder for the whole result (default: show its first rows)"
    },
}


def run_proximity(spark: SparkSession, options: Namespace) -> None:
    """Profile and clean both feeds, find proximity pairs, and write the pair and BI tables."""
    run_date = options.run_date or datetime.now(UTC).date()
    output = proximity_etl.run(
        spark, options.input, options.output, run_date, options.radius
    )
    for table in (output.pairs, output.bi):
        table.read([run_date]).show(5)


def run_profile(spark: SparkSession, options: Namespace) -> None:
    """Show row counts, nulls, coordinate statistics, duplicate IDs and ID overlap for both feeds."""
    _show(analysis.profile_inputs(spark, options.geo, options.labels))


def run_analyze(spark: SparkSession, options: Namespace) -> None:
    """Run the SQL checks and commune reports on the raw feeds and the proximity job's output."""
    feed_paths = (f"{options.input}/{feed.name}" for feed in (GEO, LABELS))
    analysis.register_source_views(spark, *feed_paths, options.output, options.run_date)
    for name, report_df in analysis.run_reports(spark, options.reports).items():
        print(name)
        _show(report_df)


def run_audit(spark: SparkSession, options: Namespace) -> int:
    """Reconcile each saved run's BI table with its pairs. On a mismatch, output the keys and exit with code 3."""
    output = proximity_etl.ProximityOutput(spark, options.output)
    _show(audit.audit_runs(output, options.run_date).orderBy("processing_date"))
    violations_df = audit.find_key_violations(output, options.run_date)
    _write_or_show(violations_df, options.save)
    return 0 if violations_df.isEmpty() else QUALITY_FAILURE_EXIT_CODE


def run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Append newly landed files to the raw layer."""
    feeds = (
        _RAW_FEEDS[name].plain() if options.plain else _RAW_FEEDS[name]
        for name in options.feeds
    )
    landing_paths = {feed: f"{options.landing}/{feed.name}" for feed in feeds}
    ingest(Lake(spark, options.lake), landing_paths, options.every)


def run_lake(spark: SparkSession, options: Namespace) -> None:
    """Process daily raw data through the staging, analytics and curated layers."""
    lake_run.run(
        Lake(spark, options.lake),
        options.dates,
        _get_landing_paths(options),
        options.radius,
    )


def run_catch_up(spark: SparkSession, options: Namespace) -> None:
    """Run the lake job only for dates with new raw files, including files written directly to the raw layer."""
    lake_run.catch_up(
        Lake(spark, options.lake), _get_landing_paths(options), options.radius
    )


def run_alerts(spark: SparkSession, options: Namespace) -> None:
    """Record alerts for raw deliveries that are missing, late or outside the quality thresholds."""
    _show(
        alerts.record_feed_alerts(Lake(spark, options.lake), options.dates).orderBy(
            "feed_date", "feed", "alert"
        )
    )


def run_onboard(spark: SparkSession, options: Namespace) -> None:
    """Load a new source into the raw and staging layers."""
    lake = Lake(spark, options.lake)
    landing_path = f"{options.landing}/{options.source}"
    onboarding.onboard(
        lake,
        options.source,
        landing_path,
        options.key,
        options.order,
        options.day,
        options.dates,
    )


def run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against the curated tables."""
    _write_or_show(curated.answer(spark, options.lake, options.statement), options.save)


def run_publish(spark: SparkSession, options: Namespace) -> int:
    """Run the lake job, publishing only dates that pass the quality gate. Exit with code 3 if any date fails."""
    gate_results_df = lake_run.run_with_quality_gate(
        Lake(spark, options.lake),
        options.dates,
        _get_landing_paths(options),
        options.radius,
    )
    _show(gate_results_df.orderBy("feed_date"))
    return (
        0
        if gate_results_df.filter("NOT published").isEmpty()
        else QUALITY_FAILURE_EXIT_CODE
    )


def run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Reprocess a date range from the raw layer."""
    lake_run.backfill(
        Lake(spark, options.lake), options.start, options.end, options.radius
    )


def run_poi(spark: SparkSession, options: Namespace) -> None:
    """Stage the points of interest and store the customers near each."""
    lake = Lake(spark, options.lake)
    feed_dates = options.dates or collect_feed_dates(lake.raw(GEO))
    staging.stage_feed(lake, GEO, feed_dates)
    poi.stage_sites(lake)
    poi.match_customers(lake, feed_dates, options.radius)


def run_retention(spark: SparkSession, options: Namespace) -> None:
    """Expire old staging partitions and list the directories that can now be deleted."""
    lake = Lake(spark, options.lake)
    _show(
        staging.apply_retention(lake, options.as_of, options.keep_days).orderBy(
            "feed", "feed_date"
        )
    )
    for table in map(lake.staging, DAILY_FEEDS):
        for expired_date in table.expired_days():
            print(table.path_of(expired_date))


def run_restore(spark: SparkSession, options: Namespace) -> None:
    """Restore a pair table to an earlier version and refresh its downstream tables."""
    lake = Lake(spark, options.lake)
    restore = (
        partial(lake_run.restore_pairs, lake)
        if options.table == "daily_pairs"
        else lake.weekly_pairs.restore
    )
    log.info(
        "version %d of %s restores version %d",
        restore(options.version),
        options.table,
        options.version,
    )


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table incrementally as files arrive. Optionally save the full table once the job has caught up."""
    job_class, static_feed = _STREAMS[options.job]
    if static_feed and not options.static:
        raise SystemExit(
            f"the job {options.job} needs --static, the path of {static_feed.table}"
        )
    static_readers = (
        [partial(static_feed.read, spark, options.static)] if static_feed else []
    )
    job = job_class(spark, options.landing, options.output, *static_readers)
    job.memory_days = options.memory_days
    job.start(options.every).awaitTermination()
    if options.save:
        job.result().write.parquet(options.save)


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data directory."""
    available_queries = discover_queries()
    if options.name not in available_queries:
        raise SystemExit(
            f"there is no query {options.name}; the subcommand queries lists them"
        )
    _write_or_show(available_queries[options.name](spark, options.data), options.save)


_COMMANDS = {
    "proximity": (run_proximity, "--input --output --run-date --radius"),
    "profile": (run_profile, "--geo --labels"),
    "analyze": (run_analyze, "--input --output --reports --run-date"),
    "audit": (run_audit, "--output --run-date --save"),
    "ingest": (run_ingest, "--lake --landing --feeds --plain --every"),
    "lake": (run_lake, "--lake --ingest-from --dates --radius"),
    "catch-up": (run_catch_up, "--lake --ingest-from --radius"),
    "alerts": (run_alerts, "--lake --dates"),
    "onboard": (run_onboard, "source --lake --landing --key --order --day --dates"),
    "sql": (run_sql, "statement --lake --save"),
    "publish": (run_publish, "--lake --ingest-from --dates --radius"),
    "backfill": (run_backfill, "--lake --start --end --radius"),
    "poi": (run_poi, "--lake --dates --radius"),
    "retention": (run_retention, "--lake --as-of --keep-days"),
    "restore": (run_restore, "--lake --table --version"),
    "stream": (
        run_stream,
        "job --landing --output --static --every --memory-days --save",
    ),
    "query": (run_query, "name --data --save"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in `nearcell.queries`, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name not in _QUERY_HELPER_MODULES
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code. If no session is given, create one and stop it afterwards."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nearcell").setLevel(logging.INFO)
    if spark is not None:
        return options.run(spark, options) or 0
    with build_session(f"nearcell {options.command}", dict(options.conf)) as session:
        return options.run(session, options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearcell",
        description="Customer proximity and data-quality jobs on Spark.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_landing_paths(options: Namespace) -> dict[Feed, str]:
    return (
        {feed: f"{options.ingest_from}/{feed.name}" for feed in DAILY_FEEDS}
        if options.ingest_from
        else {}
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=64)
