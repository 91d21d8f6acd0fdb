"""Data quality queries that validate deliveries and detect location anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcell.operators import outliers, quality
from nearcell.operators.cleaning import AXIS_COLUMN_MAP, is_in_area
from nearcell.operators.frames import DAY_KEY, union_tagged
from nearcell.queries import inputs
from nearcell.queries.definitions import IN_AREA_PREDICATE, DAILY_CTES, RUN_CTES
from nearcell.sources.feeds import COMMUNE_BOXES, DAILY_FEEDS, GEO, LABELS, LANDED_FILES


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per daily delivery that cleaning retains or drops as null, out of range or duplicate."""
    geo, labels = inputs.feeds(spark, data_dir)
    audits = {
        GEO.name: quality.audit_cleaning(geo, ["id", *AXIS_COLUMN_MAP], is_in_area()),
        LABELS.name: quality.audit_cleaning(labels, LABELS.key_fields),
    }
    return union_tagged("feed", audits)


CLEANING_AUDIT_SQL = f"""
SELECT feed, feed_date, count(*) AS rows_in,
       count(*) FILTER (fate = 'null') AS dropped_null, count(*) FILTER (fate = 'range') AS dropped_range,
       count(*) FILTER (fate = 'usable') - count(DISTINCT id) FILTER (fate = 'usable') AS dropped_duplicate,
       count(DISTINCT id) FILTER (fate = 'usable') AS rows_out
FROM (
    SELECT 'geo' AS feed, feed_date, id,
           CASE WHEN id IS NULL OR latitud IS NULL OR longitud IS NULL THEN 'null'
                WHEN {IN_AREA_PREDICATE} THEN 'usable' ELSE 'range' END AS fate
    FROM geo_data
    UNION ALL
    SELECT 'labels', feed_date, id, if(id IS NULL OR event IS NULL, 'null', 'usable') FROM labels_data
)
GROUP BY ALL
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw daily delivery against the thresholds for null key fields and duplicate ids."""
    checks = {
        feed.name: quality.check_quality_thresholds(
            feed.load(spark, data_dir), feed.key_fields
        )
        for feed in DAILY_FEEDS
    }
    return union_tagged("feed", checks).drop("rows")


DELIVERY_CHECKS_SQL = """
WITH rates AS (
    SELECT 'geo' AS feed, feed_date, (count(*) - count(DISTINCT [id])) / count(*) AS duplicate_id,
           count(*) FILTER (id IS NULL) / count(*) AS null_id,
           count(*) FILTER (comuna IS NULL) / count(*) AS null_comuna,
           count(*) FILTER (latitud IS NULL) / count(*) AS null_latitud,
           count(*) FILTER (longitud IS NULL) / count(*) AS null_longitud
    FROM geo_data GROUP BY feed_date
    UNION ALL BY NAME
    SELECT 'labels' AS feed, feed_date, (count(*) - count(DISTINCT [id])) / count(*) AS duplicate_id,
           count(*) FILTER (id IS NULL) / count(*) AS null_id, count(*) FILTER (event IS NULL) / count(*) AS null_event
    FROM labels_data GROUP BY feed_date
)
SELECT *, if(check_name = 'duplicate_id', 0.01, 0.05)::DOUBLE AS max_rate, rate <= max_rate AS passed
FROM rates UNPIVOT (rate FOR check_name IN (COLUMNS(* EXCLUDE (feed, feed_date))))
"""


def dq_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with null key fields, listing which fields are null."""
    incomplete_rows = {
        feed.name: quality.find_incomplete_rows(
            feed.load(spark, data_dir), feed.key_fields
        )
        for feed in DAILY_FEEDS
    }
    return union_tagged("feed", incomplete_rows)


INCOMPLETE_ROWS_SQL = """
SELECT *, count(*) AS copies
FROM (
    SELECT 'geo' AS feed, seq, feed_date, id,
           concat_ws(',', if(id IS NULL, 'id', NULL), if(comuna IS NULL, 'comuna', NULL),
                     if(latitud IS NULL, 'latitud', NULL), if(longitud IS NULL, 'longitud', NULL)) AS null_fields
    FROM geo_data
    UNION ALL
    SELECT 'labels', seq, feed_date, id, concat_ws(',', if(id IS NULL, 'id', NULL), if(event IS NULL, 'event', NULL))
    FROM labels_data
)
WHERE null_fields <> ''
GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether files landed by the deadline for each feed and day, including days with no files."""
    return quality.get_delivery_status(
        LANDED_FILES.load(spark, data_dir), [feed.name for feed in DAILY_FEEDS]
    )


DELIVERY_STATUS_SQL = """
SELECT feed, feed_date, count(file_id) AS file_count,
       count(*) FILTER (landed_at > feed_date + INTERVAL 6 HOUR) AS late_files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CASE WHEN file_count = 0 THEN 'missing' WHEN late_files = file_count THEN 'late'
            WHEN late_files > 0 THEN 'partial' ELSE 'on_time' END AS status
FROM (
    SELECT unnest(['geo', 'labels']) AS feed, day::DATE AS feed_date
    FROM (SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY)) AS day FROM landed_files)
)
LEFT JOIN (SELECT DISTINCT * FROM landed_files) USING (feed, feed_date)
GROUP BY feed, feed_date
"""


def commune_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers more than three interquartile ranges outside their commune's quartiles on either axis."""
    return outliers.find_iqr_outliers(inputs.load_points(spark, data_dir))


FENCE_OUTLIERS_SQL = f"""{RUN_CTES},
fences AS (
    SELECT comuna, e[1] - 3 * (e[2] - e[1]) AS east_low, e[2] + 3 * (e[2] - e[1]) AS east_high,
           n[1] - 3 * (n[2] - n[1]) AS north_low, n[2] + 3 * (n[2] - n[1]) AS north_high
    FROM (
        SELECT comuna, quantile_cont(east, [0.25, 0.75]) AS e, quantile_cont(north, [0.25, 0.75]) AS n
        FROM points GROUP BY comuna
    )
)
SELECT id AS customer_id, comuna, east, north, east_low, east_high, north_low, north_high
FROM points JOIN fences USING (comuna)
WHERE east < east_low - 0.001 OR east > east_high + 0.001 OR north < north_low - 0.001 OR north > north_high + 0.001
"""


def commune_box_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw locations outside their declared commune's reference bounding box and flag swapped axes."""
    return outliers.find_bounding_box_violations(
        GEO.load(spark, data_dir), COMMUNE_BOXES.load(spark, data_dir)
    )


BOX_VIOLATIONS_SQL = """
SELECT DISTINCT seq, id AS customer_id, comuna, latitud, longitud,
       sqrt(greatest(0, min_lat - latitud, latitud - max_lat) ** 2
            + greatest(0, min_lon - longitud, longitud - max_lon) ** 2) AS outside_m,
       longitud BETWEEN min_lat AND max_lat AND latitud BETWEEN min_lon AND max_lon AS swapped
FROM geo_data JOIN commune_boxes USING (comuna)
WHERE isfinite(latitud) AND isfinite(longitud)
  AND NOT (latitud BETWEEN min_lat AND max_lat AND longitud BETWEEN min_lon AND max_lon)
"""


def location_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range location spikes, where a customer moves over 100 km for one day and then returns."""
    return outliers.find_location_spikes(inputs.load_points(spark, data_dir, DAY_KEY))


LOCATION_JUMPS_SQL = f"""{DAILY_CTES},
track AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_date) AS n FROM points)
SELECT p.id AS customer_id, p.feed_date, p.east, p.north, a.feed_date AS previous_date, b.feed_date AS next_date,
       sqrt((p.east - a.east) ** 2 + (p.north - a.north) ** 2) AS from_previous_m,
       sqrt((p.east - b.east) ** 2 + (p.north - b.north) ** 2) AS to_next_m
FROM track p JOIN track a ON a.id = p.id AND a.n = p.n - 1 JOIN track b ON b.id = p.id AND b.n = p.n + 1
WHERE from_previous_m > 100000 AND to_next_m > 100000
  AND sqrt((a.east - b.east) ** 2 + (a.north - b.north) ** 2) <= 100000
"""


def shared_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact positions shared by five or more customers on a day: fallback coordinates, not real colocation."""
    return outliers.find_shared_positions(inputs.load_points(spark, data_dir, DAY_KEY))


SHARED_POSITIONS_SQL = f"""{DAILY_CTES}
SELECT east, north, count(*) AS crowded_days, max(n) AS peak_customers,
       sum(n * (n - 1) // 2)::BIGINT AS zero_metre_pairs
FROM (SELECT feed_date, east, north, count(*) AS n FROM points GROUP BY ALL) WHERE n >= 5
GROUP BY ALL
"""


def delivery_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily row count with the same weekday in previous weeks to detect partial deliveries."""
    volumes = {
        feed.name: quality.check_delivery_volumes(feed.load(spark, data_dir))
        for feed in DAILY_FEEDS
    }
    return union_tagged("feed", volumes)


DELIVERY_VOLUMES_SQL = """
WITH counts AS (
    SELECT 'geo' AS feed, feed_date, count(*) AS n FROM geo_data GROUP BY ALL
    UNION ALL SELECT 'labels', feed_date, count(*) FROM labels_data GROUP BY feed_date
),
calendar AS (
    SELECT feed, min(feed_date) + unnest(range(max(feed_date) - min(feed_date) + 1))::INT AS feed_date
    FROM counts GROUP BY feed
)
SELECT c.feed, c.feed_date, coalesce(today.n, 0) AS row_count, median(earlier.n) AS usual_rows,
       CASE WHEN today.n IS NULL THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
            WHEN today.n < 0.75 * usual_rows THEN 'low' WHEN today.n > 1.25 * usual_rows THEN 'high'
            ELSE 'usual' END AS status
FROM calendar c
LEFT JOIN counts today USING (feed, feed_date)
LEFT JOIN counts earlier ON earlier.feed = c.feed AND c.feed_date - earlier.feed_date IN (7, 14, 21, 28)
GROUP BY c.feed, c.feed_date, today.n
"""
