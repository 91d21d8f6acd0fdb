"""Data profiling queries for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcell.operators import profiling
from nearcell.operators.frames import DAY_KEY, union_tagged
from nearcell.plans.analysis import profile_inputs
from nearcell.queries import inputs
from nearcell.queries.definitions import FINITE_GEO, IN_AREA_PREDICATE
from nearcell.sources.feeds import DAILY_FEEDS, GEO, GEO_DRIFT, LABELS, POI
from nearcell.sources.files import build_exact_glob


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw location rows, validating the stored schema."""
    return GEO.read_checked(spark, GEO.path_in(data_dir))


RAW_LOCATIONS_SQL = (
    "SELECT seq, id, comuna, latitud, longitud, feed_date, file_id FROM geo_data"
)


def scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw label rows from the files matching a glob pattern."""
    return LABELS.read_checked(spark, build_exact_glob(LABELS.path_in(data_dir)))


RAW_LABELS_SQL = "SELECT seq, id, event, feed_date, file_id FROM labels_data"


def coordinate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of the raw coordinates, to distinguish metres from degrees."""
    return profiling.compute_coordinate_statistics(GEO.load(spark, data_dir))


COORDINATE_SUMMARY_SQL = f"""
SELECT min(latitud) AS min_latitud, max(latitud) AS max_latitud,
       avg(latitud) AS mean_latitud, stddev_samp(latitud) AS stddev_latitud,
       min(longitud) AS min_longitud, max(longitud) AS max_longitud,
       avg(longitud) AS mean_longitud, stddev_samp(longitud) AS stddev_longitud
FROM {FINITE_GEO}
"""


def input_profiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both raw feeds: row counts, null counts, coordinate statistics, duplicate ids and id overlap."""
    return profile_inputs(
        spark, GEO.path_in(data_dir), build_exact_glob(LABELS.path_in(data_dir))
    )


INPUT_PROFILE_SQL = f"""
WITH geo AS (
    SELECT count(*) AS row_count, count(*) - count(id) AS null_id, count(*) - count(comuna) AS null_comuna,
           count(*) - count(latitud) AS null_latitud, count(*) - count(longitud) AS null_longitud,
           (SELECT count(*) FROM (SELECT id FROM geo_data GROUP BY id HAVING count(*) > 1)) AS duplicated_ids
    FROM geo_data
),
labels AS (
    SELECT count(*) AS row_count, count(*) - count(id) AS null_id, count(*) - count(event) AS null_event,
           (SELECT count(*) FROM (SELECT id FROM labels_data GROUP BY id HAVING count(*) > 1)) AS duplicated_ids
    FROM labels_data
)
SELECT 'geo' AS feed, * FROM ({COORDINATE_SUMMARY_SQL}) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'geo', * FROM geo UNPIVOT (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'labels', * FROM labels UNPIVOT (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'both', 'id_overlap', count(DISTINCT id) FROM geo_data WHERE id IN (SELECT id FROM labels_data)
"""


def profile_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw locations in one row: total, duplicate id, null and out-of-range counts, and coordinate range."""
    return profiling.profile_locations(GEO.load(spark, data_dir))


LOCATION_PROFILE_SQL = f"""
SELECT count(*) AS total, count(*) - count(DISTINCT [id]) AS duplicates,
       count(*) - count(id) AS null_id, count(*) - count(comuna) AS null_comuna,
       count(*) - count(latitud) AS null_latitud, count(*) - count(longitud) AS null_longitud,
       min(latitud) FILTER (isfinite(latitud)) AS lat_min, max(latitud) FILTER (isfinite(latitud)) AS lat_max,
       min(longitud) FILTER (isfinite(longitud)) AS lon_min, max(longitud) FILTER (isfinite(longitud)) AS lon_max,
       count(*) FILTER (NOT ({IN_AREA_PREDICATE})) AS out_of_range_coords
FROM geo_data
"""


def profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw labels in one row: total, duplicate id and null counts, and the event type distribution."""
    return profiling.profile_events(LABELS.load(spark, data_dir))


LABEL_PROFILE_SQL = """
SELECT count(*) AS total, count(*) - count(DISTINCT [id]) AS duplicates,
       count(*) - count(id) AS null_id, count(*) - count(event) AS null_event,
       count(*) FILTER (event = 1) AS event_type1, count(*) FILTER (event = 2) AS event_type2,
       count(*) FILTER (event NOT IN (1, 2)) AS event_other
FROM labels_data
"""


def profile_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates by id and nulls per column in the additional sources, regardless of schema."""
    tables = {
        feed.table: spark.read.parquet(feed.path_in(data_dir))
        for feed in (POI, GEO_DRIFT)
    }
    return union_tagged(
        "table_name",
        {name: profiling.profile_columns(df) for name, df in tables.items()},
    )


def _null_counts_sql(table: str) -> str:
    return f"(SELECT count(*) - count(COLUMNS(*)) FROM {table}) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))"


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS total,
           (SELECT count(*) - count(DISTINCT [id]) FROM {table}) AS duplicates, null_count
    FROM {_null_counts_sql(table)}
    """ for table in ("poi_data", "geo_drift"))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored name, data type and null count of every column in both feeds."""
    tables = {
        feed.table: spark.read.parquet(feed.path_in(data_dir)) for feed in DAILY_FEEDS
    }
    return union_tagged(
        "table_name",
        {name: profiling.describe_columns(df) for name, df in tables.items()},
    )


def _stored_types_sql(table: str) -> str:
    return f"""(
        SELECT lower(column_name) AS column_name,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    ELSE lower(column_type) END AS kind
        FROM (DESCRIBE {table})
    )"""


SCHEMA_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, kind AS data_type, (SELECT count(*) FROM {table}) AS total, null_count
    FROM {_stored_types_sql(table)} JOIN (SELECT * FROM {_null_counts_sql(table)}) USING (column_name)
    """ for table in ("geo_data", "labels_data"))


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming feed against its expected schema, marking columns as missing, extra, mistyped or ok."""
    checks = {
        feed.table: profiling.compare_schema(
            spark.read.parquet(feed.path_in(data_dir)), feed
        )
        for feed in (GEO, LABELS, GEO_DRIFT)
    }
    return union_tagged("table_name", checks)


_LOCATION_COLUMNS = (
    "('comuna', 'string'), ('latitud', 'double'), ('longitud', 'double')"
)

SCHEMA_VALIDATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, expected_type, kind AS actual_type,
           CASE WHEN kind IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
                WHEN kind <> expected_type THEN 'mistyped' ELSE 'ok' END AS status
    FROM (VALUES ('seq', 'bigint'), ('id', 'string'), ('feed_date', 'date'), ('file_id', 'bigint'), {feed_columns})
         AS expected (column_name, expected_type)
    FULL JOIN {_stored_types_sql(table)} USING (column_name)
    """
    for table, feed_columns in {
        "geo_data": _LOCATION_COLUMNS,
        "geo_drift": _LOCATION_COLUMNS,
        "labels_data": "('event', 'int')",
    }.items()
)


def coordinate_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw positions per day by inferred coordinate type: UTM, swapped axes, degrees, zero, missing or other."""
    return profiling.profile_coordinate_systems(GEO.load(spark, data_dir))


COORDINATE_KINDS_SQL = f"""
SELECT feed_date, kind, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feed_date) AS share
FROM (
    SELECT feed_date,
           CASE WHEN coalesce(isnan(latitud), true) OR coalesce(isnan(longitud), true) THEN 'missing'
                WHEN {IN_AREA_PREDICATE} THEN 'utm'
                WHEN longitud BETWEEN 100000 AND 900000 AND latitud BETWEEN 4500000 AND 9500000 THEN 'swapped'
                WHEN latitud = 0 AND longitud = 0 THEN 'zero'
                WHEN abs(latitud) <= 90 AND abs(longitud) <= 180 THEN 'degrees'
                ELSE 'other' END AS kind
    FROM geo_data
)
GROUP BY feed_date, kind
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids per feed and day, with counts that distinguish redelivered rows from conflicting ones."""
    geo, labels = inputs.feeds(spark, data_dir)
    duplicates_by_feed = {
        GEO.name: profiling.find_duplicate_ids(
            geo, content=["comuna", "latitud", "longitud"]
        ),
        LABELS.name: profiling.find_duplicate_ids(labels, content=["event"]),
    }
    return union_tagged("feed", duplicates_by_feed)


REPEATED_IDS_SQL = """
SELECT 'geo' AS feed, feed_date, id, count(*) AS occurrences, count(DISTINCT seq) AS captures,
       count(DISTINCT row(comuna, latitud, longitud)) AS variants
FROM geo_data GROUP BY feed_date, id HAVING count(*) > 1
UNION ALL
SELECT 'labels', feed_date, id, count(*), count(DISTINCT seq), count(DISTINCT [event])
FROM labels_data GROUP BY feed_date, id HAVING count(*) > 1
"""


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily id overlap between the raw feeds, showing what an inner join would drop from each side."""
    return profiling.id_overlap(*inputs.feeds(spark, data_dir), by=DAY_KEY)


ID_OVERLAP_SQL = """
SELECT coalesce(g.feed_date, l.feed_date) AS feed_date,
       count(g.id) FILTER (l.id IS NOT NULL) AS shared_ids,
       count(g.id) FILTER (l.id IS NULL) AS geo_only_ids,
       count(l.id) FILTER (g.id IS NULL) AS label_only_ids,
       shared_ids / nullif(count(g.id), 0) AS labelled_share
FROM (SELECT DISTINCT feed_date, id FROM geo_data) g
FULL JOIN (SELECT DISTINCT feed_date, id FROM labels_data) l ON g.feed_date = l.feed_date AND g.id = l.id
GROUP BY 1
"""
