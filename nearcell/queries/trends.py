"""Daily and weekly trend queries for customers, pairs and communes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.functions.events import format_event_sets
from nearcell.operators import trends
from nearcell.operators.audiences import find_campaign_targets
from nearcell.operators.communes import compute_weekly_trend
from nearcell.operators.frames import DAY_KEY
from nearcell.operators.grid import find_hotspots
from nearcell.operators.neighbourhood import compute_colocation
from nearcell.operators.pairs import FEATURE_COLUMNS
from nearcell.queries import inputs
from nearcell.queries.definitions import (
    ISO_WEEK,
    SQUARED_DISTANCE,
    WEEK_START,
    DAILY_CTES,
)
from nearcell.sources.feeds import GEO, LABELS


def proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of labelled customers within 50 m of each other for each day."""
    return format_event_sets(
        inputs.daily_pairs(spark, data_dir).select(*DAY_KEY, *FEATURE_COLUMNS)
    )


DAILY_PAIRS_SQL = f"""{DAILY_CTES}
SELECT feed_date, customer_id, east_m, north_m, comuna, customer_events, nearby_customer_id, nearby_events, distance_m
FROM pairs
"""


def recurring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labelled customer pairs that occur on multiple days, with their day count and longest streak."""
    return trends.find_recurring_pairs(inputs.daily_pairs(spark, data_dir, carry=()))


RECURRING_PAIRS_SQL = f"""{DAILY_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, nearby_customer_id ORDER BY feed_date) AS n FROM pairs
),
streaks AS (
    SELECT customer_id, nearby_customer_id, max(b.n - a.n + 1) AS longest_streak
    FROM numbered a JOIN numbered b USING (customer_id, nearby_customer_id)
    WHERE b.feed_date - a.feed_date = b.n - a.n GROUP BY ALL
)
SELECT customer_id, nearby_customer_id, count(*) AS days_together, min(feed_date) AS first_date,
       max(feed_date) AS last_date, longest_streak, avg(distance_m) AS avg_distance_m
FROM pairs JOIN streaks USING (customer_id, nearby_customer_id)
GROUP BY ALL HAVING count(*) >= 2
"""


def weekly_pair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pairs week over week as `new`, `kept` or `gone`, across the location feed's date range."""
    first_day, last_day = (
        GEO.load(spark, data_dir).agg(F.min("feed_date"), F.max("feed_date")).first()
    )
    return trends.classify_weekly_changes(
        inputs.daily_pairs(spark, data_dir, carry=()), first_day, last_day
    )


WEEKLY_PAIR_CHANGES_SQL = f"""{DAILY_CTES},
held AS (SELECT DISTINCT {WEEK_START} AS week_start, customer_id, nearby_customer_id, true AS present FROM pairs)
SELECT week_start, customer_id, nearby_customer_id,
       CASE WHEN earlier.present IS NULL THEN 'new' WHEN held.present IS NULL THEN 'gone' ELSE 'kept' END AS status
FROM held
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM held) earlier
    USING (week_start, customer_id, nearby_customer_id)
WHERE week_start BETWEEN (SELECT min({WEEK_START}) + 7 FROM geo_data) AND (SELECT max({WEEK_START}) FROM geo_data)
"""


def weekly_commune_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly events by commune and type, with national rank, share and week-over-week change."""
    return compute_weekly_trend(inputs.labelled(spark, data_dir, DAY_KEY))


WEEKLY_COMMUNE_TREND_SQL = f"""{DAILY_CTES},
counts AS (
    SELECT {WEEK_START} AS week_start, comuna, event_type, count(*) AS event_count
    FROM (SELECT *, unnest(events) AS event_type FROM labelled) WHERE event_type IN (1, 2) GROUP BY ALL
)
SELECT a.*, (dense_rank() OVER (nation ORDER BY a.event_count DESC))::INT AS national_rank,
       100 * a.event_count / sum(a.event_count) OVER nation AS pct_of_national_total,
       a.event_count - coalesce(b.event_count, 0) AS weekly_change
FROM counts a LEFT JOIN counts b
    ON b.week_start + 7 = a.week_start AND b.event_type = a.event_type AND b.comuna IS NOT DISTINCT FROM a.comuna
WINDOW nation AS (PARTITION BY a.week_start, a.event_type)
"""


def event_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute colocation lift (observed over expected co-occurrence) for each pair of event types."""
    return compute_colocation(inputs.labelled(spark, data_dir, DAY_KEY))


EVENT_COLOCATION_SQL = f"""{DAILY_CTES},
directed AS (
    SELECT unnest(events) AS event_type, nearby_event_set AS others FROM pairs
    UNION ALL SELECT unnest(nearby_event_set), events FROM pairs
)
SELECT *, links * sum(links) OVER ()
          / (sum(links) OVER (PARTITION BY event_type) * sum(links) OVER (PARTITION BY nearby_event_type)) AS lift
FROM (
    SELECT *, count(*) AS links FROM (SELECT event_type, unnest(others) AS nearby_event_type FROM directed) GROUP BY ALL
)
"""


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly campaign targets: customers exposed on multiple days to an event type they did not have that week."""
    return find_campaign_targets(
        inputs.load_points(spark, data_dir, DAY_KEY), LABELS.load(spark, data_dir)
    )


CAMPAIGN_TARGETS_SQL = f"""{DAILY_CTES},
exposures AS (
    SELECT {ISO_WEEK} AS week, feed_date, a.id, b.id AS nearby_id, unnest(b.events) AS event, sqrt({SQUARED_DISTANCE}) AS metres
    FROM points a JOIN labelled b USING (feed_date) WHERE a.seq <> b.seq AND {SQUARED_DISTANCE} <= 2500
)
SELECT week, id AS customer_id, event AS event_type, count(DISTINCT feed_date) AS exposed_days,
       count(DISTINCT nearby_id) AS nearby_customers, min(metres) AS min_distance_m
FROM exposures ANTI JOIN (SELECT {ISO_WEEK} AS week, id, event FROM labels_data) USING (week, id, event)
WHERE event IN (1, 2)
GROUP BY ALL HAVING exposed_days >= 2
"""


def capacity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's top five 50 m grid cells by peak daily customer count, for network planning."""
    return find_hotspots(inputs.load_points(spark, data_dir, DAY_KEY))


CAPACITY_HOTSPOTS_SQL = f"""{DAILY_CTES},
loads AS (
    SELECT comuna, floor(east / 50)::BIGINT AS cell_x, floor(north / 50)::BIGINT AS cell_y, feed_date, count(*) AS n
    FROM points WHERE comuna IS NOT NULL GROUP BY ALL
)
SELECT comuna, (row_number() OVER (PARTITION BY comuna ORDER BY -max(n), -sum(n), cell_x, cell_y))::INT AS hotspot_rank,
       cell_x, cell_y, max(n) AS peak_customers, first(feed_date ORDER BY n DESC, feed_date) AS peak_date,
       sum(n)::BIGINT AS customer_days, count(*) AS active_days
FROM loads GROUP BY comuna, cell_x, cell_y
QUALIFY hotspot_rank <= 5
"""
