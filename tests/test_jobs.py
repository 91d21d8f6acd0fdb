"""Integration tests for the batch jobs in isolated directories, mostly run through the CLI."""

from __future__ import annotations

import logging
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from nearcell.cli import QUALITY_FAILURE_EXIT_CODE, main
from nearcell.operators.frames import collect_feed_dates, literal_table
from nearcell.operators.pairs import PAIR_KEY
from nearcell.plans import analysis, analytics, audit, curated, lake_run, staging
from nearcell.plans.proximity_etl import ProximityOutput
from nearcell.sources.feeds import (
    AUDIENCE_GRANTS,
    DAILY_FEEDS,
    GEO,
    LABELS,
    POI,
    SchemaError,
)
from nearcell.sources.lake import Lake
from nearcell.streaming.ingest import ingest
from tests.builders import (
    EAST,
    MONDAY,
    NORTH,
    SUNDAY,
    TUESDAY,
    WEDNESDAY,
    label,
    write_parquet_file,
    make_location_row,
    parquet_files,
    make_points_df,
)
from tests.comparing import assert_rows, get_final_plan

DAYS = [SUNDAY, MONDAY, TUESDAY]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def landing(tmp_path):
    """Write three days of feeds across two ISO weeks. a and b are 30 m apart, c is far away, and all have events."""
    for i, day in enumerate(DAYS):
        customers = [
            (10 * i + seq, customer_id, x)
            for seq, customer_id, x in [(5, "a", 0), (6, "b", 30), (7, "c", 900)]
        ]
        write_parquet_file(
            tmp_path / "landing/geo",
            GEO.columns,
            [
                make_location_row(seq, customer_id, x, 0, day)
                for seq, customer_id, x in customers
            ],
        )
        write_parquet_file(
            tmp_path / "landing/labels",
            LABELS.columns,
            [label(seq, customer_id, 2, day) for seq, customer_id, _ in customers],
        )
    return tmp_path / "landing"


@pytest.fixture
def lake(spark, tmp_path, landing):
    lake = Lake(spark, str(tmp_path / "lake"))
    ingest_daily_feeds(lake, landing)
    return lake


def ingest_daily_feeds(lake, landing, *late_locations):
    if late_locations:
        write_parquet_file(landing / "geo", GEO.columns, late_locations)
    ingest(lake, {feed: str(landing / feed.name) for feed in DAILY_FEEDS})


def stored_pairs(table):
    return sorted(
        tuple(row) for row in table.read().select("feed_date", *PAIR_KEY).collect()
    )


class TestProximityJob:
    def test_rerun_overwrites_only_its_own_partition(
        self, spark, run, landing, tmp_path, caplog
    ):
        caplog.set_level(logging.INFO, "nearcell")
        job_args = (
            "proximity",
            "--input",
            landing,
            "--output",
            tmp_path / "out",
            "--run-date",
        )
        output = ProximityOutput(spark, str(tmp_path / "out"))
        for day in (SUNDAY, TUESDAY, TUESDAY):
            assert run(*job_args, day) == 0
        assert "profile of geo: {'total': 9, 'duplicates': 6" in caplog.text
        assert_rows(
            output.pairs.read([TUESDAY]),
            [("a", EAST, NORTH, "c1", [2], "b", [2], 30.0, TUESDAY, MONDAY)],
        )
        assert_rows(
            output.bi.read([TUESDAY]), [("a", "c1", 2, 1, 30.0, 30.0, TUESDAY, MONDAY)]
        )

        sunday_partitions = [
            tmp_path / "out" / name / "week_start=2024-12-23/processing_date=2024-12-29"
            for name in ("ds", "bi")
        ]
        files_before = list(map(parquet_files, sunday_partitions))
        run(*job_args, TUESDAY, "--radius", 10)
        assert all(files_before)
        assert list(map(parquet_files, sunday_partitions)) == files_before
        for table in (output.pairs, output.bi):
            assert_rows(table.read().select("processing_date"), [(SUNDAY,)])

    def test_jobs_accept_exports_without_delivery_columns(
        self, spark, run, tmp_path, capsys
    ):
        columns = {
            "ID": "string",
            "comuna": "string",
            "latitud": "double",
            "longitud": "double",
        }
        write_parquet_file(
            tmp_path / "in/geo",
            columns,
            [("a", "c1", EAST, NORTH), *[("b", "c1", EAST + 5, NORTH)] * 2],
        )
        write_parquet_file(
            tmp_path / "in/labels",
            {"ID": "string", "event": "bigint"},
            [("a", 1), ("a", 2), ("b", 2)],
        )
        path_args = "--input", tmp_path / "in", "--output", tmp_path / "out"
        run(
            "profile",
            "--geo",
            tmp_path / "in/geo",
            "--labels",
            tmp_path / "in/labels/*",
        )
        assert "id_overlap" in capsys.readouterr().out
        run("proximity", *path_args)
        run("analyze", *path_args, "--reports", tmp_path / "reports")
        assert len(list((tmp_path / "reports/run-000001").iterdir())) == 6
        assert_rows(
            spark.read.parquet(str(tmp_path / "reports/run-000001/event_ratio")),
            [("c1", 1, 1, 1.0)],
        )
        assert_rows(
            spark.read.parquet(str(tmp_path / "reports/run-000001/top_communes")),
            [("c1", 3, 1, 100.0)],
        )
        assert (
            spark.sql(
                "SELECT * FROM bi_data JOIN labels_data ON customer_id = ID"
            ).count()
            == 4
        )

    def test_single_run_can_be_reanalyzed_and_audited(
        self, spark, run, landing, tmp_path
    ):
        path_args = ("--input", landing, "--output", tmp_path / "out")
        reports_dir = tmp_path / "reports"
        for day in (SUNDAY, MONDAY):
            run("proximity", *path_args, "--run-date", day)
        run("analyze", *path_args, "--reports", reports_dir)
        run("analyze", *path_args, "--reports", reports_dir, "--run-date", MONDAY)
        assert [
            spark.read.parquet(f"{reports_dir}/run-00000{n}/dq_duplicate_grain").count()
            for n in (1, 2)
        ] == [1, 0]

        output = ProximityOutput(spark, str(tmp_path / "out"))
        orphans_df = literal_table(
            spark, [("z", "c1", 1, 1, 1.0, 1.0, MONDAY, MONDAY)] * 2, output.bi.schema
        )
        output.bi.replace(orphans_df, [MONDAY])
        assert_rows(
            audit.audit_runs(output),
            [(SUNDAY, 1, 1, 0, 0, 0, True), (MONDAY, 1, 2, 1, 1, 1, False)],
        )
        Path(output.bi.path_of(SUNDAY), "broken.parquet").write_text(
            "made up, and not Parquet"
        )
        assert (
            run(
                "audit",
                *path_args[2:],
                "--run-date",
                MONDAY,
                "--save",
                tmp_path / "keys",
            )
            == QUALITY_FAILURE_EXIT_CODE
        )
        expected_violations = [
            (MONDAY, "a", 2, 0, ["missing"]),
            (MONDAY, "z", 1, 2, ["duplicated", "orphan"]),
        ]
        assert_rows(spark.read.parquet(str(tmp_path / "keys")), expected_violations)
        assert output.bi.as_of([TUESDAY]).count() == 2

    def test_read_error_fails_run_before_any_write(self, run, tmp_path):
        write_parquet_file(
            tmp_path / "in/geo", GEO.columns, [make_location_row(1, "a", 0, 0)]
        )
        with pytest.raises(AnalysisException, match="labels"):
            run("proximity", "--input", tmp_path / "in", "--output", tmp_path / "out")
        assert not (tmp_path / "out").exists()


class TestLakeRun:
    def test_interrupted_run_resumes_and_reruns_are_idempotent(
        self, spark, run, lake, tmp_path, monkeypatch
    ):
        def raise_interrupted(*args):
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(lake_run, "publish", raise_interrupted)
            with pytest.raises(InterruptedError):
                lake_run.run(lake, DAYS)
        staged_files = parquet_files(tmp_path / "lake/staging")

        run("lake", "--lake", lake.root)
        layers = ("raw_geo", "raw_labels", "staging_geo", "staging_labels")
        weekly_rows = [("analytics", "2024-W52", 1), ("analytics", "2025-W01", 1)]
        weekly_rows += [("curated", "2024-W52", 1), ("curated", "2025-W01", 2)]
        expected = [
            (layer, str(day), 3) for layer in layers for day in DAYS
        ] + weekly_rows
        assert_rows(lake_run.build_inventory(lake), expected)

        run(
            "lake",
            "--lake",
            lake.root,
            "--ingest-from",
            tmp_path / "landing",
            "--dates",
            TUESDAY,
        )
        assert_rows(lake_run.build_inventory(lake), expected)
        assert parquet_files(tmp_path / "lake/staging") == staged_files
        assert list(
            tmp_path.glob(
                "lake/curated/proximity_summary/week=2025-W01/commune=c1/event_type=2/*.parquet"
            )
        )
        assert (
            spark.sql("SELECT * FROM proximity_summary WHERE week = '2024-W52'").count()
            == 1
        )
        metrics_df = spark.sql(
            "SELECT week, customers, pair_count FROM commune_metrics"
        )
        assert_rows(metrics_df, [("2024-W52", 3, 1), ("2025-W01", 3, 2)])

    def test_schema_mismatch_fails_fast(self, spark, landing, tmp_path):
        lake = Lake(spark, str(tmp_path / "lake"))
        drifted_path = write_parquet_file(
            landing / "labels",
            {**LABELS.columns, "event": "string"},
            [(1, "a", "two", MONDAY, 1)],
        )
        with pytest.raises(SchemaError, match="event"):
            ingest(lake, {GEO: str(landing / "geo"), LABELS: drifted_path})
        assert not (tmp_path / "lake").exists()

        write_parquet_file(
            f"{lake.raw_path(GEO)}/feed_date={MONDAY}",
            {"seq": "bigint", "id": "string"},
            [(1, "a")],
        )
        with pytest.raises(SchemaError, match="latitud"):
            lake_run.run(lake, DAYS)
        assert not (tmp_path / "lake/staging").exists()

    def test_backfill_updates_only_its_range_and_can_be_rolled_back(
        self, run, lake, landing
    ):
        for days in (DAYS[:2], DAYS[2:]):
            lake_run.run(lake, days)
        assert stored_pairs(lake.weekly_pairs) == [
            (SUNDAY, "a", "b"),
            (TUESDAY, "a", "b"),
        ]
        version_before_backfill = lake.daily_pairs.latest_version()
        ingest_daily_feeds(
            lake,
            landing,
            *(make_location_row(seq, "b", 890, 0, day) for seq, day in enumerate(DAYS)),
        )
        run("backfill", "--lake", lake.root, "--start", SUNDAY, "--end", MONDAY)
        corrected_pairs = [(SUNDAY, "b", "c"), (MONDAY, "b", "c"), (TUESDAY, "a", "b")]
        assert (
            stored_pairs(lake.daily_pairs)
            == stored_pairs(lake.weekly_pairs)
            == corrected_pairs
        )
        assert staging.stage_feed(lake, GEO) == [TUESDAY]

        run(
            "restore",
            "--lake",
            lake.root,
            "--table",
            "daily_pairs",
            "--version",
            version_before_backfill,
        )
        assert stored_pairs(lake.daily_pairs) == [(day, "a", "b") for day in DAYS]
        assert stored_pairs(lake.weekly_pairs) == [
            (SUNDAY, "a", "b"),
            (TUESDAY, "a", "b"),
        ]
        assert_rows(
            lake.commune_metrics.read().select("avg_distance_m"), [(30.0,), (30.0,)]
        )

    def test_quality_gate_blocks_failing_day_until_corrected(self, run, lake, landing):
        ingest_daily_feeds(
            lake,
            landing,
            make_location_row(2, "a", 0, 0, TUESDAY, comuna=None),
            make_location_row(3, "d", 5000, 0, TUESDAY),
        )
        assert run("publish", "--lake", lake.root) == QUALITY_FAILURE_EXIT_CODE
        assert_rows(lake.alerts.read(), [("null_comuna", 1.0, 0.05, TUESDAY)])
        assert_rows(
            lake.profiles.read([TUESDAY])
            .filter("metric = 'total'")
            .select("metric_value"),
            [(5.0,), (3.0,)],
        )
        assert (
            collect_feed_dates(
                lake.daily_pairs.read(),
                lake.weekly_pairs.read(),
                lake.proximity_summary.read(),
            )
            == DAYS[:2]
        )
        assert_rows(
            lake.commune_metrics.read(["2025-W01"]).select("comuna", "customers"),
            [("c1", 3)],
        )

        ingest_daily_feeds(lake, landing, make_location_row(1, "a", 0, 0, TUESDAY))
        assert run("publish", "--lake", lake.root, "--dates", TUESDAY) == 0
        assert lake.alerts.read().count() == 0
        assert collect_feed_dates(lake.proximity_summary.read()) == DAYS

    def test_quality_gate_unpublishes_day_that_fails_on_rerun(
        self, spark, lake, landing
    ):
        lake_run.run_with_quality_gate(lake, [MONDAY])
        ingest_daily_feeds(
            lake,
            landing,
            make_location_row(1, "a", 0, 0, comuna=None),
            make_location_row(2, "d", 5000, 0, comuna="rejected"),
        )
        gate_results_df = lake_run.run_with_quality_gate(
            lake, [MONDAY, TUESDAY, WEDNESDAY]
        )
        assert_rows(
            gate_results_df.select("feed_date", "published"),
            [(MONDAY, False), (TUESDAY, True), (WEDNESDAY, True)],
        )
        tables = (
            lake.daily_pairs,
            lake.weekly_pairs,
            lake.daily_customers,
            lake.proximity_summary,
        )
        assert collect_feed_dates(*(table.read() for table in tables)) == [TUESDAY]
        assert_rows(
            lake.commune_metrics.read().select("comuna", "customers", "pair_count"),
            [("c1", 3, 1)],
        )
        assert spark.read.parquet(lake.proximity_summary.path).count() == 1
        expected_alerts = [
            ("geo", MONDAY, "null_comuna", 0.2, 0.05),
            ("geo", MONDAY, "duplicate_id", 0.2, 0.01),
        ]
        expected_alerts += [
            (feed, WEDNESDAY, "missing_feed", None, None) for feed in ("geo", "labels")
        ]
        assert_rows(lake.feed_alerts.read(), expected_alerts)

    def test_curated_queries_prune_partitions_and_do_not_write(
        self, spark, run, lake, landing, capsys
    ):
        path_unsafe_commune = "Ñuñoa/" + "x" * 300
        ingest_daily_feeds(
            lake,
            landing,
            make_location_row(1, "a", 0, 0, TUESDAY, comuna=path_unsafe_commune),
        )
        lake_run.run(lake)
        paths_before = sorted(Path(lake.root).rglob("*"))
        analyst_session = spark.newSession()
        analyst_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
        for column, value, expected_count in (
            ("week", "2025-W01", 2),
            ("commune", "c1", 2),
        ):
            result_df = curated.answer(
                analyst_session,
                lake.root,
                f"SELECT * FROM proximity_summary WHERE {column} = '{value}'",
            )
            assert re.search(
                rf"PartitionFilters: \[[^]]*{column}#\d+ = {value}",
                get_final_plan(result_df),
            )
            assert result_df.count() == expected_count
        run(
            "sql",
            f"SELECT feed_date FROM proximity_summary WHERE commune = '{path_unsafe_commune}'",
            "--lake",
            lake.root,
        )
        assert str(TUESDAY) in capsys.readouterr().out
        assert sorted(Path(lake.root).rglob("*")) == paths_before

    def test_plain_files_written_directly_to_raw_are_validated_and_processed(
        self, run, lake
    ):
        assert lake_run.catch_up(lake) == DAYS
        sunday_files = {
            path: mtime
            for path, mtime in parquet_files(lake.root).items()
            if re.search("12-29|W52", path)
        }
        columns = {
            "ID": "string",
            "comuna": "string",
            "latitud": "double",
            "longitud": "double",
        }
        rows = [
            ("d", "c1", EAST + 990, NORTH),
            ("d", None, EAST + 910, NORTH),
            ("a", "c1", EAST - 500, NORTH),
        ]
        write_parquet_file(f"{lake.raw_path(GEO)}/date={MONDAY}", columns, rows)
        write_parquet_file(
            f"{lake.raw_path(LABELS)}/feed_date={MONDAY}",
            {"ID": "string", "event": "bigint"},
            [("d", 1)],
        )
        run("catch-up", "--lake", lake.root)
        assert stored_pairs(lake.daily_pairs) == sorted(
            [*((day, "a", "b") for day in DAYS), (MONDAY, "c", "d")]
        )
        assert sunday_files.items() < parquet_files(lake.root).items()
        assert lake_run.catch_up(lake) == []

        Path(lake.raw_path(GEO), f"feed_date={SUNDAY}", "broken.parquet").write_text(
            "made up, and not Parquet"
        )
        assert lake.raw(GEO, [MONDAY]).count() == 6
        write_parquet_file(
            f"{lake.raw_path(LABELS)}/date={TUESDAY}",
            {"ID": "string", "kind": "int"},
            [("d", 1)],
        )
        with pytest.raises(SchemaError, match="event"):
            lake_run.backfill(lake, MONDAY, TUESDAY)

    def test_plain_exports_are_ingested_from_date_partitions(
        self, spark, run, tmp_path
    ):
        columns = {
            "ID": "string",
            "comuna": "string",
            "latitud": "double",
            "longitud": "double",
        }
        for day in (MONDAY, TUESDAY):
            write_parquet_file(
                tmp_path / f"in/geo/date={day}",
                columns,
                [("a", "c1", EAST, NORTH), ("b", "c1", EAST + 5, NORTH)],
            )
            write_parquet_file(
                tmp_path / f"in/labels/date={day}",
                {"ID": "string", "event": "bigint"},
                [("a", 1), ("b", 2)],
            )
            run(
                "ingest",
                "--lake",
                tmp_path / "plain",
                "--landing",
                tmp_path / "in",
                "--plain",
            )
        lake = Lake(spark, str(tmp_path / "plain"))
        lake_run.run(lake)
        assert stored_pairs(lake.daily_pairs) == [
            (MONDAY, "a", "b"),
            (TUESDAY, "a", "b"),
        ]

    def test_retention_reports_remaining_row_counts(self, spark, lake):
        staging.stage_daily_feeds(lake)
        report = (
            staging.apply_retention(Lake(spark, lake.root), date(2025, 1, 29))
            .filter("feed = 'geo'")
            .collect()
        )
        assert sum(row.expired for row in report) == 2
        assert (
            sum(row.rows_after for row in report)
            == spark.read.parquet(lake.staging(GEO).path).count()
        )
        assert lake.staging(GEO).days() == [TUESDAY]

    def test_onboarding_supports_custom_sources_and_schema_evolution(
        self, spark, run, lake, landing
    ):
        existing_files = parquet_files(lake.root)
        columns = {"Mast": "string", "n": "int", "date": "date", "load.pct": "double"}
        job_args = (
            "onboard",
            "masts",
            "--lake",
            lake.root,
            "--landing",
            landing,
            "--key",
            "Mast",
            "--order",
            "n",
        )
        write_parquet_file(
            landing / "masts",
            columns,
            [("m", 2, MONDAY, 0.2), ("m", 1, MONDAY, None), (None, 3, MONDAY, 0.3)],
        )
        run(*job_args, "--day", "date")
        monday_files = parquet_files(f"{lake.root}/staging/masts")
        write_parquet_file(
            landing / "masts",
            {**columns, "note": "string"},
            [("m", 4, TUESDAY, 0.4, "new")],
        )
        run(*job_args, "--day", "date")
        staged_df = spark.sql(
            "SELECT Mast, n, date, `load.pct`, note FROM staged_masts"
        )
        assert_rows(
            staged_df, [("m", 1, MONDAY, None, None), ("m", 4, TUESDAY, 0.4, "new")]
        )
        assert (existing_files | monday_files).items() < parquet_files(
            lake.root
        ).items()

    def test_retention_preserves_unexpired_partitions_and_historical_metrics(
        self, run, lake, capsys
    ):
        lake_run.run(lake, DAYS)
        retained_files = parquet_files(lake.staging(GEO).path_of(TUESDAY))
        metrics_before = lake.commune_metrics.read().collect()
        run("retention", "--lake", lake.root, "--as-of", "2025-01-29")
        assert lake.staging(LABELS).path_of(MONDAY) in capsys.readouterr().out
        rerun_report_df = staging.apply_retention(lake, date(2025, 1, 29))
        assert_rows(
            rerun_report_df,
            [(feed, TUESDAY, 29, False, 3, 3) for feed in ("geo", "labels")],
        )
        assert parquet_files(lake.staging(GEO).path_of(TUESDAY)) == retained_files

        lake_run.run(lake, [TUESDAY])
        assert_rows(lake.commune_metrics.read(), metrics_before)
        assert staging.stage_feed(lake, GEO) == [SUNDAY, MONDAY]

    def test_new_source_does_not_modify_existing_files(
        self, run, lake, landing, tmp_path
    ):
        staging.stage_daily_feeds(lake)
        existing_files = parquet_files(lake.root)
        poi_row = (1, "kiosk", "c1", EAST + 940, NORTH, 1, "Kiosk", MONDAY)
        duplicate_id_row = (2, "kiosk", "c1", EAST, NORTH, 2, "Kiosk", SUNDAY)
        write_parquet_file(landing / "poi", POI.columns, [poi_row, duplicate_id_row])
        run("ingest", "--lake", lake.root, "--landing", landing, "--feeds", "poi")
        run("poi", "--lake", lake.root)
        assert_rows(
            lake.poi_customers.read(),
            [(day, "c", "kiosk", 1, 40.0, "2025-W01") for day in (MONDAY, TUESDAY)],
        )
        assert existing_files.items() < parquet_files(lake.root).items()


def test_upsert_keeps_latest_record_per_pair_with_out_of_order_days(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    nearby_ids_by_day = {SUNDAY: "b", MONDAY: "bc", TUESDAY: "bd", WEDNESDAY: "d"}
    pairs_df = literal_table(
        spark,
        [
            (day, "a", nearby_id)
            for day, nearby_ids in nearby_ids_by_day.items()
            for nearby_id in nearby_ids
        ],
        "feed_date date, customer_id string, nearby_customer_id string",
    )
    analytics.upsert_weekly_pairs(lake, pairs_df, [SUNDAY])
    previous_week_files = lake.weekly_pairs.read(["2024-W52"]).inputFiles()
    for day in (TUESDAY, MONDAY, WEDNESDAY, MONDAY):
        analytics.upsert_weekly_pairs(lake, pairs_df, [day])
    expected = [
        (SUNDAY, "a", "b"),
        (MONDAY, "a", "c"),
        (TUESDAY, "a", "b"),
        (WEDNESDAY, "a", "d"),
    ]
    assert stored_pairs(lake.weekly_pairs) == expected
    assert lake.weekly_pairs.read(["2024-W52"]).inputFiles() == previous_week_files


def test_audience_names_differing_only_in_case_get_separate_views(spark):
    grants = [
        ("sales", "c1", True, None),
        ("sales", "c1", False, False),
        ("Sales", "c1", None, True),
    ]
    points_df = make_points_df(
        spark, [("a", 1.0, 2.0, "c1"), ("b", 3.0, 4.0, "c2")], "comuna string"
    )
    analysis.register_audience_views(
        points_df, literal_table(spark, grants, AUDIENCE_GRANTS.ddl)
    )
    assert_rows(spark.table("audience_sales"), [("sales", "c1", "a", None, None)])
    assert_rows(
        spark.table(analysis.audience_view_name("Sales")),
        [("Sales", "c1", None, 1.0, 2.0)],
    )


def test_queries_can_be_listed_and_saved(spark, run, tiny_dir, tmp_path, capsys):
    run("queries")
    assert "top_communes: The 20 communes" in capsys.readouterr().out
    run("query", "profile_labels", "--data", tiny_dir, "--save", tmp_path / "profile")
    assert (
        spark.read.parquet(str(tmp_path / "profile")).first().total
        == LABELS.load(spark, tiny_dir).count()
    )
    with pytest.raises(SystemExit, match="no query"):
        run("query", "nothing", "--data", tiny_dir)
