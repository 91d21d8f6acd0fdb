"""Queries that clean, deduplicate and join the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from nearcell.functions.events import format_event_sets
from nearcell.functions.geometry import POSITION_COLUMNS
from nearcell.operators import cleaning, repairs
from nearcell.operators.dedup import keep_latest, keep_most_frequent
from nearcell.queries import inputs
from nearcell.queries.definitions import (
    IN_AREA_PREDICATE,
    SQUARED_DISTANCE,
    VALID_LOCATION_PREDICATE,
    RUN_CTES,
)
from nearcell.sources.feeds import COMMUNE_BOXES, GEO, GEO_DRIFT, LABELS, POI

log = logging.getLogger(__name__)


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw location rows whose coordinates are within the valid area."""
    return cleaning.filter_to_area(GEO.load(spark, data_dir))


ROWS_IN_AREA_SQL = f"SELECT seq, id, comuna, latitud, longitud, feed_date, file_id FROM geo_data WHERE {IN_AREA_PREDICATE}"


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw label rows with a non-null id and event."""
    return cleaning.filter_valid_labels(LABELS.load(spark, data_dir))


COMPLETE_LABELS_SQL = """
SELECT seq, id, event, feed_date, file_id FROM labels_data WHERE id IS NOT NULL AND event IS NOT NULL
"""


def clean_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first valid location across all days."""
    return inputs.load_points(spark, data_dir)


FIRST_LOCATIONS_SQL = f"{RUN_CTES} SELECT id, comuna, east, north FROM points"


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct event types across all days."""
    return format_event_sets(cleaning.clean_labels(LABELS.load(spark, data_dir)))


EVENT_SETS_SQL = (
    f"{RUN_CTES} SELECT id, array_to_string(events, ',') AS events FROM event_sets"
)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the points of interest with the generic source cleaner, keeping the entire first row per id."""
    return cleaning.clean_source(POI.load(spark, data_dir))


FIRST_SITE_ROWS_SQL = """
SELECT id, seq, comuna, latitud, longitud, event, poi_name, feed_date FROM poi_data WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest valid location by `feed_date`, breaking ties by the highest `seq`."""
    latest = keep_latest(
        cleaning.filter_valid_locations(GEO.load(spark, data_dir)), ["id"]
    )
    return latest.select("id", "seq", "feed_date", "comuna", *POSITION_COLUMNS)


LATEST_LOCATIONS_SQL = f"""
SELECT id, seq, feed_date, comuna, latitud AS east, longitud AS north FROM geo_data WHERE {VALID_LOCATION_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_date DESC, seq DESC) = 1
"""


def dedup_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent valid commune and position, with its occurrence count."""
    return keep_most_frequent(
        cleaning.filter_valid_locations(GEO.load(spark, data_dir)),
        ["id"],
        ["comuna", *POSITION_COLUMNS],
    )


MOST_FREQUENT_LOCATIONS_SQL = f"""
SELECT id, comuna, latitud AS east, longitud AS north, count(*) AS variant_rows,
       (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS valid_rows
FROM (SELECT DISTINCT * FROM geo_data WHERE {VALID_LOCATION_PREDICATE})
GROUP BY id, comuna, latitud, longitud
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, min(seq)) = 1
"""


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with both a valid location and an event. These are the ones the proximity job pairs."""
    return format_event_sets(inputs.labelled(spark, data_dir))


LABELLED_POINTS_SQL = f"{RUN_CTES} SELECT id, comuna, east, north, array_to_string(events, ',') AS events FROM labelled"


def join_labels_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with a valid location, along with their event types (null if unlabelled)."""
    return format_event_sets(inputs.points(spark, data_dir))


ALL_POINTS_SQL = f"{RUN_CTES} SELECT id, comuna, east, north, array_to_string(events, ',') AS events FROM points"


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type for each customer with a location, including the repeated events that event sets drop."""
    return inputs.load_points(spark, data_dir).join(
        cleaning.count_events(LABELS.load(spark, data_dir)), "id"
    )


EVENT_COUNTS_SQL = f"""{RUN_CTES}
SELECT id, comuna, east, north, count(*) FILTER (event = 1) AS type1_count, count(*) FILTER (event = 2) AS type2_count,
       count(*) FILTER (event NOT IN (1, 2)) AS other_count
FROM points JOIN (SELECT DISTINCT seq, id, event FROM labels_data WHERE event IS NOT NULL) USING (id)
GROUP BY ALL
"""


def conform_drifted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the schema-drifted location feed to the standard types, with a status column that flags unusable rows.

    Coordinate columns may have any type. Every deviation from the expected schema is logged, and the run fails if any
    other required column is missing or has the wrong type.
    """
    drifted_df = spark.read.parquet(GEO_DRIFT.path_in(data_dir))
    for check in GEO_DRIFT.compare(drifted_df.schema):
        if check.status != "ok":
            log.info("column %s of %s is %s", check.name, GEO_DRIFT.name, check.status)
    GEO_DRIFT.require(
        drifted_df.schema,
        ["seq", "id", "comuna", "feed_date"],
        of_any_type=list(cleaning.AXIS_COLUMN_MAP),
    )
    return cleaning.conform_locations(drifted_df)


def _parse_number_sql(column: str) -> str:
    is_numeric = (
        f"regexp_full_match({column}, ' *[-+]?[0-9]+([.][0-9]+)?([Ee][-+]?[0-9]+)? *')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"


CONFORMED_LOCATIONS_SQL = f"""
SELECT seq, id, comuna, feed_date, latitud AS east, longitud AS north,
       CASE WHEN id IS NULL THEN 'null_id' WHEN latitud IS NULL OR longitud IS NULL THEN 'unreadable'
            WHEN {IN_AREA_PREDICATE} THEN 'ok' ELSE 'out_of_range' END AS status
FROM (SELECT DISTINCT * REPLACE ({_parse_number_sql("latitud")} AS latitud, {_parse_number_sql("longitud")} AS longitud) FROM geo_drift)
"""


def dedup_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers would move, and how far, if the latest or most frequent location replaced the first."""
    return repairs.compare_dedup_strategies(GEO.load(spark, data_dir))


DEDUP_COMPARISON_SQL = f"""
SELECT strategy, count(*) AS customers, count(*) FILTER ({SQUARED_DISTANCE} > 0) AS moved,
       count(*) FILTER (sqrt({SQUARED_DISTANCE}) > 50) AS moved_beyond_radius,
       count(*) FILTER (a.comuna IS DISTINCT FROM b.comuna) AS changed_commune, avg(sqrt({SQUARED_DISTANCE})) AS avg_shift_m
FROM ({FIRST_LOCATIONS_SQL}) a
JOIN (
    SELECT 'latest' AS strategy, * FROM ({LATEST_LOCATIONS_SQL})
    UNION ALL BY NAME SELECT 'most_frequent' AS strategy, * FROM ({MOST_FREQUENT_LOCATIONS_SQL})
) b USING (id)
GROUP BY strategy
"""


def repaired_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range locations corrected for swapped axes or centimetre units, validated by commune bounds."""
    return repairs.repair_positions(
        GEO.load(spark, data_dir), COMMUNE_BOXES.load(spark, data_dir)
    )


REPAIRED_LOCATIONS_SQL = f"""
SELECT seq, feed_date, id, comuna, repair, east, north
FROM geo_data JOIN commune_boxes USING (comuna), LATERAL (
    VALUES (1, 'swapped', longitud, latitud), (2, 'east_in_cm', latitud / 100, longitud),
           (3, 'north_in_cm', latitud, longitud / 100), (4, 'both_in_cm', latitud / 100, longitud / 100)
) AS attempts (turn, repair, east, north)
WHERE id IS NOT NULL AND NOT ({IN_AREA_PREDICATE}) AND east BETWEEN min_lat AND max_lat AND north BETWEEN min_lon AND max_lon
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY turn) = 1
"""


def id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uppercase or padded id variants, which count as separate customers, with affected row counts per feed."""
    return repairs.find_id_variants(*inputs.feeds(spark, data_dir))


ID_SPELLINGS_SQL = """
SELECT lower(trim(id, ' ' || chr(65279))) AS plain_id, count(DISTINCT id) AS spellings,
       count(*) FILTER (located) AS geo_rows, count(*) FILTER (NOT located) AS label_rows
FROM (SELECT id, true AS located FROM geo_data UNION ALL SELECT id, false FROM labels_data)
WHERE id <> plain_id
GROUP BY plain_id
"""
