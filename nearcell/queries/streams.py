"""Queries that replay the feeds through the streaming jobs. Each job stops halfway and is restarted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.functions.events import format_event_sets
from nearcell.operators.frames import union_tagged
from nearcell.operators.profiling import null_count
from nearcell.queries.cleaning import LATEST_LOCATIONS_SQL
from nearcell.queries.definitions import (
    IN_AREA_PREDICATE,
    SITES,
    SQUARED_DISTANCE,
    VALID_LOCATION_PREDICATE,
    DAILY_CTES,
)
from nearcell.sources.feeds import DAILY_FEEDS, LANDED_FILES, POI, Feed
from nearcell.sources.lake import Lake
from nearcell.sources.workspace import new_scratch_path
from nearcell.streaming.customers import CustomerState, DailyPairs, LocationStaging
from nearcell.streaming.ingest import ingest
from nearcell.streaming.job import StreamJob
from nearcell.streaming.matches import LabelledLocations, PoiVisits
from nearcell.streaming.monitor import QualityMonitor
from nearcell.streaming.replay import replay


def _replay_stream_job(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob], *static_feeds: Feed
) -> DataFrame:
    readers = (partial(feed.load, spark, data_dir) for feed in static_feeds)
    job = job_class(
        spark,
        new_scratch_path(spark, "landing"),
        new_scratch_path(spark, "stream"),
        *readers,
    )
    replay(
        spark,
        {job.landing_path(feed): feed.load(spark, data_dir) for feed in job.feeds},
        job.catch_up,
    )
    return job.result()


def raw_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds into the raw layer across a restart and return counts per feed and day."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    landing_dir = new_scratch_path(spark, "landing")
    landing_paths = {feed: f"{landing_dir}/{feed.name}" for feed in DAILY_FEEDS}
    source_dfs = {
        path: feed.load(spark, data_dir) for feed, path in landing_paths.items()
    }
    replay(spark, source_dfs, partial(ingest, lake, landing_paths))
    raw_df = union_tagged("feed", {feed.name: lake.raw(feed) for feed in DAILY_FEEDS})
    file_stats = raw_df.groupBy("feed", "feed_date", "file_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("seq").alias("seqs"),
        null_count("id").alias("nulls"),
    )
    return file_stats.groupBy("feed", "feed_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum("seqs").alias("distinct_seqs"),
        F.count("*").alias("file_count"),
        F.sum("nulls").alias("null_ids"),
    )


RAW_LAYER_COUNTS_SQL = """
SELECT feed, feed_date, count(*) AS row_count, count(DISTINCT seq) AS distinct_seqs,
       count(DISTINCT file_id) AS file_count, count(*) FILTER (id IS NULL) AS null_ids
FROM (SELECT 'geo' AS feed, * FROM geo_data UNION ALL BY NAME SELECT 'labels' AS feed, * FROM labels_data)
GROUP BY ALL
"""


def stream_staging_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first valid location per day, updated incrementally as files arrive."""
    return _replay_stream_job(spark, data_dir, LocationStaging)


FIRST_DAILY_LOCATIONS_SQL = (
    f"{DAILY_CTES} SELECT feed_date, id, seq, comuna, east, north FROM points"
)


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current state from both streams: the latest position and all event types seen."""
    return format_event_sets(_replay_stream_job(spark, data_dir, CustomerState))


CUSTOMER_STATE_SQL = f"""
SELECT id, feed_date AS last_seen_date, comuna, east, north, events, last_event_date
FROM ({LATEST_LOCATIONS_SQL})
FULL JOIN (
    SELECT id, array_to_string(list_sort(list(DISTINCT event)), ',') AS events, max(feed_date) AS last_event_date
    FROM labels_data WHERE id IS NOT NULL AND event IS NOT NULL GROUP BY id
) USING (id)
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the location stream's null keys, invalid coordinates and late rows per arrival hour, and flag breaches."""
    return _replay_stream_job(spark, data_dir, QualityMonitor, LANDED_FILES)


HOURLY_QUALITY_SQL = f"""
SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (id IS NULL) AS null_ids, count(*) FILTER (comuna IS NULL) AS null_comunas,
       count(*) - count(*) FILTER ({IN_AREA_PREDICATE}) AS bad_coordinates,
       count(*) FILTER (landed_at > feed_date + INTERVAL 6 HOUR) AS late_rows,
       20 * null_ids > row_count OR 20 * null_comunas > row_count AS breach
FROM geo_data JOIN (SELECT DISTINCT file_id, landed_at FROM landed_files) USING (file_id)
GROUP BY hour_start
"""


def stream_labelled_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and location streams on customer and day, regardless of arrival order."""
    return _replay_stream_job(spark, data_dir, LabelledLocations)


LABELLED_LOCATIONS_SQL = f"""
SELECT DISTINCT g.seq AS geo_seq, l.seq AS label_seq, id, feed_date, event, comuna, latitud AS east, longitud AS north
FROM geo_data g JOIN labels_data l USING (id, feed_date)
WHERE {VALID_LOCATION_PREDICATE} AND event IS NOT NULL
"""


def stream_poi_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct customers within 50 m of each point of interest per day."""
    return _replay_stream_job(spark, data_dir, PoiVisits, POI)


SITE_VISITS_SQL = f"""
SELECT b.id AS poi_id, a.feed_date, b.event AS event_type, count(DISTINCT a.id) AS visitors,
       min(sqrt({SQUARED_DISTANCE})) AS min_distance_m
FROM (SELECT id, feed_date, latitud AS east, longitud AS north FROM geo_data WHERE {VALID_LOCATION_PREDICATE}) a
JOIN {SITES} b ON {SQUARED_DISTANCE} <= 2500
GROUP BY ALL
"""


def stream_daily_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pair table, updated incrementally from both feeds and corrected for late-arriving files."""
    return format_event_sets(_replay_stream_job(spark, data_dir, DailyPairs))


CURRENT_PAIRS_SQL = f"""{DAILY_CTES}
SELECT feed_date, customer_id, nearby_customer_id, customer_events, nearby_events, distance_m FROM pairs
"""
