"""Shared DuckDB SQL fragments that define points, events, pairs and BI rows for the SQL queries."""

IN_AREA_PREDICATE = (
    "latitud BETWEEN 100000 AND 900000 AND longitud BETWEEN 4500000 AND 9500000"
)
VALID_LOCATION_PREDICATE = f"id IS NOT NULL AND {IN_AREA_PREDICATE}"
SQUARED_DISTANCE = "((a.east - b.east) * (a.east - b.east) + (a.north - b.north) * (a.north - b.north))"
ISO_WEEK = "strftime(feed_date, '%G-W%V')"
WEEK_START = "date_trunc('week', feed_date)::DATE"
RUN_DATE_COLUMNS = (
    "DATE '2025-01-12' AS processing_date, DATE '2025-01-06' AS week_start"
)
FINITE_GEO = """(
    SELECT * REPLACE (if(isfinite(latitud), latitud, NULL) AS latitud,
                      if(isfinite(longitud), longitud, NULL) AS longitud)
    FROM geo_data
)"""
SITES = f"""(
    SELECT id, comuna, latitud AS east, longitud AS north, event, feed_date FROM poi_data WHERE {VALID_LOCATION_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)"""


def round_half_up_sql(expr: str, scale: int) -> str:
    """Return SQL that rounds a double half up using its decimal representation, matching Spark."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


def definitions(
    daily: bool = False, geo_table: str = "geo_data", labels_table: str = "labels_data"
) -> str:
    """Build a WITH clause that defines `event_sets`, `points`, `labelled`, `neighbours`, `pairs` and `bi`.

    If `daily` is false, all rows are assigned the same feed date.
    """
    date_expr = "feed_date" if daily else "DATE '2025-01-12'"
    return f"""
WITH RECURSIVE event_sets AS (
    SELECT {date_expr} AS feed_date, id, list_sort(list(DISTINCT event)) AS events
    FROM {labels_table} WHERE id IS NOT NULL AND event IS NOT NULL GROUP BY 1, 2
),
points AS (
    SELECT * FROM (
        SELECT {date_expr} AS feed_date, id, seq, comuna, latitud AS east, longitud AS north FROM {geo_table} WHERE {VALID_LOCATION_PREDICATE}
        QUALIFY row_number() OVER (PARTITION BY {date_expr}, id ORDER BY seq) = 1
    ) LEFT JOIN event_sets USING (feed_date, id)
),
labelled AS (SELECT * FROM points WHERE events IS NOT NULL),
neighbours AS (
    SELECT a.*, b.id AS nearby_id, b.events AS nearby_events, sqrt({SQUARED_DISTANCE}) AS distance_m
    FROM points a JOIN points b ON a.feed_date = b.feed_date AND {SQUARED_DISTANCE} <= 2500 AND a.id <> b.id
),
pairs AS (
    SELECT a.feed_date, a.id AS customer_id, a.east AS east_m, a.north AS north_m, a.comuna, a.events,
           b.id AS nearby_customer_id, b.comuna AS nearby_comuna, b.events AS nearby_event_set,
           array_to_string(a.events, ',') AS customer_events, array_to_string(b.events, ',') AS nearby_events,
           {SQUARED_DISTANCE} AS squared, sqrt({SQUARED_DISTANCE}) AS distance_m
    FROM labelled a JOIN labelled b ON a.feed_date = b.feed_date AND {SQUARED_DISTANCE} <= 2500 AND a.id < b.id
),
bi AS (
    SELECT feed_date, customer_id, comuna, event_type, count(*) AS nearby_count,
           {round_half_up_sql("avg(distance_m)", 2)} AS avg_distance_m, {round_half_up_sql("min(distance_m)", 2)} AS min_distance_m
    FROM (SELECT *, unnest(events) AS event_type FROM pairs) GROUP BY 1, 2, 3, 4
)"""


RUN_CTES = definitions()
DAILY_CTES = definitions(daily=True)
