"""Compare every exact-result query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from nearcell.cli import discover_queries
from nearcell.queries import (
    campaigns,
    cleaning,
    clusters,
    estimates,
    history,
    lake,
    models,
    profiling,
    proximity,
    quality,
    reports,
    streams,
    trends,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    history.proximity_etl_job: history.SAVED_BI_TABLE_SQL,
    history.scan_history: history.BI_HISTORY_SQL,
    history.history_as_of: history.BI_AS_OF_SQL,
    proximity.ds_features: proximity.PAIR_FEATURES_SQL,
    proximity.bi_summary: proximity.BI_SUMMARY_SQL,
    proximity.bi_summary_symmetric: proximity.TWO_SIDED_SUMMARY_SQL,
    proximity.all_customer_pairs: proximity.ALL_PAIRS_SQL,
    proximity.proximity_manhattan: proximity.MANHATTAN_PAIRS_SQL,
    proximity.customer_event_pairs: proximity.EVENTS_NEARBY_SQL,
    proximity.event_exposure: proximity.EVENT_EXPOSURE_SQL,
    proximity.customer_feature_table: proximity.CUSTOMER_FEATURES_SQL,
    proximity.nearest_events: proximity.NEAREST_EVENTS_SQL,
    proximity.radius_sweep: proximity.RADIUS_SWEEP_SQL,
    proximity.grid_cells: proximity.GRID_CELLS_SQL,
    proximity.grid_density: proximity.GRID_DENSITY_SQL,
    proximity.pair_estimate: proximity.PAIR_WORKLOAD_SQL,
    trends.proximity_pairs: trends.DAILY_PAIRS_SQL,
    trends.recurring_pairs: trends.RECURRING_PAIRS_SQL,
    trends.weekly_pair_changes: trends.WEEKLY_PAIR_CHANGES_SQL,
    trends.weekly_commune_trend: trends.WEEKLY_COMMUNE_TREND_SQL,
    trends.event_colocation: trends.EVENT_COLOCATION_SQL,
    trends.campaign_audience: trends.CAMPAIGN_TARGETS_SQL,
    trends.capacity_hotspots: trends.CAPACITY_HOTSPOTS_SQL,
    campaigns.campaign_site_selection: campaigns.CHOSEN_SITES_SQL,
    profiling.scan_parquet: profiling.RAW_LOCATIONS_SQL,
    profiling.scan_glob: profiling.RAW_LABELS_SQL,
    profiling.coordinate_summary: profiling.COORDINATE_SUMMARY_SQL,
    profiling.input_profiling_job: profiling.INPUT_PROFILE_SQL,
    profiling.profile_geo: profiling.LOCATION_PROFILE_SQL,
    profiling.profile_labels: profiling.LABEL_PROFILE_SQL,
    profiling.profile_generic: profiling.COLUMN_PROFILE_SQL,
    profiling.schema_report: profiling.SCHEMA_REPORT_SQL,
    profiling.schema_validation: profiling.SCHEMA_VALIDATION_SQL,
    profiling.coordinate_system: profiling.COORDINATE_KINDS_SQL,
    profiling.duplicate_keys: profiling.REPEATED_IDS_SQL,
    profiling.key_overlap: profiling.ID_OVERLAP_SQL,
    cleaning.filter_bounds: cleaning.ROWS_IN_AREA_SQL,
    cleaning.drop_null_keys: cleaning.COMPLETE_LABELS_SQL,
    cleaning.clean_geo: cleaning.FIRST_LOCATIONS_SQL,
    cleaning.clean_labels: cleaning.EVENT_SETS_SQL,
    cleaning.dedup_by_key: cleaning.FIRST_SITE_ROWS_SQL,
    cleaning.dedup_latest: cleaning.LATEST_LOCATIONS_SQL,
    cleaning.dedup_most_frequent: cleaning.MOST_FREQUENT_LOCATIONS_SQL,
    cleaning.join_labels: cleaning.LABELLED_POINTS_SQL,
    cleaning.join_labels_left: cleaning.ALL_POINTS_SQL,
    cleaning.event_counts: cleaning.EVENT_COUNTS_SQL,
    cleaning.conform_drifted_feed: cleaning.CONFORMED_LOCATIONS_SQL,
    cleaning.dedup_strategy_comparison: cleaning.DEDUP_COMPARISON_SQL,
    cleaning.repaired_locations: cleaning.REPAIRED_LOCATIONS_SQL,
    cleaning.id_spellings: cleaning.ID_SPELLINGS_SQL,
    quality.cleaning_audit: quality.CLEANING_AUDIT_SQL,
    quality.quality_gate: quality.DELIVERY_CHECKS_SQL,
    quality.dq_incomplete_rows: quality.INCOMPLETE_ROWS_SQL,
    quality.late_arrivals: quality.DELIVERY_STATUS_SQL,
    quality.commune_outliers: quality.FENCE_OUTLIERS_SQL,
    quality.commune_box_violations: quality.BOX_VIOLATIONS_SQL,
    quality.location_jumps: quality.LOCATION_JUMPS_SQL,
    quality.shared_positions: quality.SHARED_POSITIONS_SQL,
    quality.delivery_volumes: quality.DELIVERY_VOLUMES_SQL,
    reports.dq_null_keys: reports.NULL_KEYS_SQL,
    reports.dq_duplicate_grain: reports.REPEATED_GRAIN_SQL,
    reports.event_ratio: reports.EVENT_MIX_SQL,
    reports.commune_bbox: reports.COMMUNE_EXTENTS_SQL,
    reports.bbox_check: reports.ROWS_OUTSIDE_BOX_SQL,
    reports.top_communes: reports.BUSIEST_COMMUNES_SQL,
    reports.top_communes_rank: reports.RANKED_COMMUNES_SQL,
    reports.commune_stats: reports.EVENT_GEOGRAPHY_SQL,
    reports.commune_deviation: reports.DEVIATING_COMMUNES_SQL,
    reports.commune_span: reports.COMMUNE_SPAN_SQL,
    reports.raw_join_inflation: reports.JOIN_INFLATION_SQL,
    reports.commune_lookup: reports.COMMUNE_PREVIEW_SQL,
    reports.sql_analysis_job: reports.REPORT_CONTROLS_SQL,
    reports.restricted_view: reports.VISIBLE_POINTS_SQL,
    lake.staging_geo: lake.STAGED_LOCATIONS_SQL,
    lake.staging_labels: lake.STAGED_LABELS_SQL,
    lake.staging_retention: lake.RETENTION_REPORT_SQL,
    lake.analytics_weekly_upsert: lake.WEEKLY_PAIRS_SQL,
    lake.history_week: lake.ONE_WEEK_OF_PAIRS_SQL,
    lake.schema_evolution: lake.EVOLVED_PAIRS_SQL,
    lake.curated_proximity_summary: lake.PROXIMITY_SUMMARY_SQL,
    lake.curated_commune_metrics: lake.COMMUNE_METRICS_SQL,
    lake.layered_lake_job: lake.LAKE_INVENTORY_SQL,
    lake.curated_sql_job: lake.WEEKLY_RATES_SQL,
    lake.feed_alert_job: lake.FEED_ALERTS_SQL,
    lake.source_onboarding_job: lake.STAGED_SOURCES_SQL,
    lake.gated_publish_job: lake.GATE_VERDICTS_SQL,
    lake.backfill_date_range: lake.BACKFILLED_PAIRS_SQL,
    lake.poi_source_job: lake.SITE_CUSTOMERS_SQL,
    lake.clustered_customer_lookup: lake.BUSIEST_CUSTOMERS_PAIRS_SQL,
    lake.clustered_spatial_window: lake.BUSIEST_BOX_POINTS_SQL,
    streams.raw_ingest_stream: streams.RAW_LAYER_COUNTS_SQL,
    streams.stream_staging_geo: streams.FIRST_DAILY_LOCATIONS_SQL,
    streams.stream_customer_state: streams.CUSTOMER_STATE_SQL,
    streams.stream_quality_monitor: streams.HOURLY_QUALITY_SQL,
    streams.stream_labelled_locations: streams.LABELLED_LOCATIONS_SQL,
    streams.stream_poi_visits: streams.SITE_VISITS_SQL,
    streams.stream_daily_pairs: streams.CURRENT_PAIRS_SQL,
    clusters.proximity_components: clusters.PROXIMITY_GROUPS_SQL,
    clusters.density_clusters: clusters.DENSITY_CLUSTERS_SQL,
    clusters.hops_to_type1: clusters.HOPS_TO_TYPE1_SQL,
    clusters.weekly_cluster_tracking: clusters.TRACKED_CLUSTERS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_result.__name__
    ]

    def compare(query, data_dir):
        return assert_matches_sql(
            query(spark.newSession(), data_dir), SQL_BY_QUERY[query], data_dir
        )

    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_result(comparisons, query, tables):
    row_count = comparisons[query, tables].result()
    assert row_count > 0 or tables == "empty_dir"


def test_all_exact_queries_have_reference_sql():
    approximate_modules = {estimates.__name__, models.__name__}
    assert set(SQL_BY_QUERY) == {
        query
        for query in discover_queries().values()
        if query.__module__ not in approximate_modules
    }
