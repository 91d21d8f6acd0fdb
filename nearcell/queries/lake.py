"""Queries that populate and maintain the layers of a new data lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.functions.dates import get_iso_weeks
from nearcell.functions.events import format_event_sets
from nearcell.functions.geometry import POSITION_COLUMNS, BoundingBox
from nearcell.operators.cleaning import clean_geo, build_labelled_points, drop_null_rows
from nearcell.operators.frames import (
    DAY_KEY,
    collect_feed_dates,
    most_frequent,
    quoted,
    union_tagged,
)
from nearcell.operators.pairs import PAIR_KEY, build_pair_table
from nearcell.operators.quality import get_landing_times, filter_on_time_rows
from nearcell.operators.summaries import build_weighted_pairs
from nearcell.parallel import run_concurrently
from nearcell.plans import (
    alerts,
    analytics,
    curated,
    lake_run,
    onboarding,
    poi,
    staging,
)
from nearcell.queries import inputs
from nearcell.queries.definitions import (
    ISO_WEEK,
    SITES,
    SQUARED_DISTANCE,
    DAILY_CTES,
    definitions,
)
from nearcell.queries.inputs import LAST_WEEK, RUN_DATE
from nearcell.sources.feeds import (
    COMMUNE_BOXES,
    DAILY_FEEDS,
    GEO,
    GEO_DRIFT,
    LABELS,
    LANDED_FILES,
    POI,
)
from nearcell.sources.lake import Lake
from nearcell.sources.layout import clustered_by
from nearcell.sources.workspace import materialize, new_scratch_path

REMERGED_DAY = date(2025, 1, 8)
BACKFILL_START = date(2025, 1, 3)
BACKFILL_END = date(2025, 1, 5)
SUMMARY_START = date(2025, 1, 1)


def staging_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw locations and return the staged table: the first valid row per customer and day."""
    lake = inputs.create_lake(spark, data_dir, GEO)
    staging.stage_feed(lake, GEO)
    return lake.staging(GEO).read()


STAGED_LOCATIONS_SQL = (
    f"{DAILY_CTES} SELECT feed_date, id, comuna, east, north FROM points"
)


def staging_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw labels and return the staged table: the distinct event types per customer and day."""
    lake = inputs.create_lake(spark, data_dir, LABELS)
    staging.stage_feed(lake, LABELS)
    return format_event_sets(lake.staging(LABELS).read())


STAGED_LABELS_SQL = f"{DAILY_CTES} SELECT feed_date, id, array_to_string(events, ',') AS events FROM event_sets"


def staging_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds, apply the 30-day retention policy, and report expired and retained partitions."""
    lake = inputs.create_lake(spark, data_dir, *DAILY_FEEDS)
    staging.stage_daily_feeds(lake)
    return staging.apply_retention(lake, RUN_DATE)


RETENTION_REPORT_SQL = f"""{DAILY_CTES}
SELECT feed, feed_date, (DATE '2025-01-12' - feed_date)::INT AS age_days, age_days >= 30 AS expired,
       count(*) AS rows_before, if(expired, 0, count(*)) AS rows_after
FROM (SELECT 'geo' AS feed, feed_date FROM points UNION ALL SELECT 'labels', feed_date FROM event_sets)
GROUP BY feed, feed_date
"""


def analytics_weekly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily pairs into the weekly table in two batches split mid-week, then replay one day."""
    lake = inputs.create_lake(spark, data_dir)
    days = inputs.days(spark, data_dir)
    pairs = materialize(inputs.daily_pairs(spark, data_dir))
    first_batch = [day for day in days if day <= REMERGED_DAY]
    second_batch = [day for day in days if day > REMERGED_DAY]
    for batch in (first_batch, second_batch, [REMERGED_DAY]):
        analytics.upsert_weekly_pairs(lake, pairs, batch)
    columns = (
        "week",
        *PAIR_KEY,
        "feed_date",
        "comuna",
        "customer_events",
        "nearby_events",
        "distance_m",
    )
    return format_event_sets(lake.weekly_pairs.read().select(*columns))


WEEKLY_PAIRS_SQL = f"""{DAILY_CTES}
SELECT {ISO_WEEK} AS week, customer_id, nearby_customer_id, feed_date, comuna,
       customer_events, nearby_events, distance_m
FROM pairs
QUALIFY feed_date = max(feed_date) OVER (PARTITION BY week, customer_id, nearby_customer_id)
"""


def history_week(
    spark: SparkSession, data_dir: str, week: str = "2025-W01"
) -> DataFrame:
    """Write all daily pairs partitioned by ISO week and read one week back using partition pruning."""
    lake = inputs.create_lake(spark, data_dir)
    analytics.store_pairs(
        lake, inputs.daily_pairs(spark, data_dir), inputs.days(spark, data_dir)
    )
    return analytics.read_weekly_pairs(lake, [week]).select(
        "week", "feed_date", *PAIR_KEY, "comuna", "distance_m"
    )


ONE_WEEK_OF_PAIRS_SQL = f"""{DAILY_CTES}
SELECT '2025-W01' AS week, feed_date, customer_id, nearby_customer_id, comuna, distance_m
FROM pairs WHERE feed_date BETWEEN '2024-12-30' AND '2025-01-05'
"""


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair history, adding `nearby_comuna` from the last week on, and read both schema versions together."""
    lake = inputs.create_lake(spark, data_dir)
    days = inputs.days(spark, data_dir)
    pairs = inputs.daily_pairs(spark, data_dir)
    analytics.store_pairs(
        lake, pairs.drop("nearby_comuna"), [day for day in days if day < LAST_WEEK]
    )
    analytics.store_pairs(lake, pairs, [day for day in days if day >= LAST_WEEK])
    return lake.daily_pairs.read().select(
        "feed_date", *PAIR_KEY, "distance_m", "nearby_comuna"
    )


EVOLVED_PAIRS_SQL = f"""{DAILY_CTES}
SELECT feed_date, customer_id, nearby_customer_id, distance_m,
       if(feed_date >= '2025-01-06', nearby_comuna, NULL) AS nearby_comuna
FROM pairs
"""


def curated_proximity_summary(
    spark: SparkSession, data_dir: str, since: date = SUMMARY_START
) -> DataFrame:
    """Build the curated summary by day, commune and event type, and query it with SQL from `since` onwards."""
    lake = inputs.create_lake(spark, data_dir)
    curated.write_summary(
        lake,
        inputs.load_daily_weighted_pairs(spark, data_dir),
        get_iso_weeks(inputs.days(spark, data_dir)),
    )
    curated.register_curated_views(lake)
    return spark.sql(curated.SUMMARY_SINCE_QUERY, {"since": since})


_SUMMARY_SUBQUERY = """(
    SELECT feed_date, nullif(comuna, '') AS commune, event_type, count(DISTINCT customer_id) AS customer_count,
           count(*) AS proximity_events
    FROM (SELECT *, unnest(events) AS event_type FROM pairs) GROUP BY ALL
)"""

PROXIMITY_SUMMARY_SQL = (
    f"{DAILY_CTES} SELECT * FROM {_SUMMARY_SUBQUERY} WHERE feed_date >= '2025-01-01'"
)


def curated_commune_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the weekly commune metrics view: customers, labelled customers, pairs and mean distance."""
    lake = inputs.create_lake(spark, data_dir)
    points = materialize(inputs.points(spark, data_dir, DAY_KEY))
    pairs = build_weighted_pairs(
        drop_null_rows(points, ["events"]).drop("events"), by=DAY_KEY
    )
    curated.write_metrics(
        lake, points, pairs, get_iso_weeks(inputs.days(spark, data_dir))
    )
    curated.register_curated_views(lake)
    return spark.table(curated.METRICS_VIEW)


COMMUNE_METRICS_SQL = f"""{DAILY_CTES}
SELECT {ISO_WEEK} AS week, p.comuna, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (p.events IS NOT NULL) AS labelled_customers,
       count(distance_m) AS pair_count, count(*) FILTER (p.comuna <> nearby_comuna) AS cross_commune_pairs,
       avg(distance_m) AS avg_distance_m
FROM (SELECT *, id AS customer_id FROM points) p LEFT JOIN pairs USING (feed_date, customer_id)
GROUP BY ALL
"""


def layered_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the raw, staging, analytics and curated layers from both feeds and return their row counts."""
    lake = inputs.create_lake(spark, data_dir)
    lake_run.run(lake, landings=inputs.get_landing_paths(data_dir, *DAILY_FEEDS))
    return lake_run.build_inventory(lake)


LAKE_INVENTORY_SQL = f"""{DAILY_CTES}
SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_geo' AS dataset, feed_date::VARCHAR AS period FROM geo_data
    UNION ALL SELECT 'raw_labels', feed_date::VARCHAR FROM labels_data
    UNION ALL SELECT 'staging_geo', feed_date::VARCHAR FROM points
    UNION ALL SELECT 'staging_labels', feed_date::VARCHAR FROM event_sets
    UNION ALL SELECT 'analytics', week
              FROM (SELECT DISTINCT {ISO_WEEK} AS week, customer_id, nearby_customer_id FROM pairs)
    UNION ALL SELECT 'curated', {ISO_WEEK} FROM {_SUMMARY_SUBQUERY}
)
GROUP BY ALL
"""


def curated_sql_job(
    spark: SparkSession, data_dir: str, statement: str = curated.WEEKLY_RATES_QUERY
) -> DataFrame:
    """Populate a lake, reprocess one day, then run `statement` against the curated tables in a new Spark session."""
    lake = inputs.create_lake(spark, data_dir)
    lake_run.run(lake, landings=inputs.get_landing_paths(data_dir, *DAILY_FEEDS))
    lake_run.run(lake, [REMERGED_DAY])
    result = curated.answer(spark.newSession(), lake.root, statement)
    output_path = new_scratch_path(spark, "answer")
    result.write.parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)


WEEKLY_RATES_SQL = f"""
SELECT s.week, commune, event_type, sum(customer_count)::BIGINT AS customer_days,
       sum(s.proximity_events)::BIGINT AS proximity_events, customers,
       sum(s.proximity_events) / customers AS events_per_customer
FROM ({DAILY_CTES} SELECT *, {ISO_WEEK} AS week FROM {_SUMMARY_SUBQUERY}) s
LEFT JOIN ({COMMUNE_METRICS_SQL}) m ON m.week = s.week AND comuna = commune
GROUP BY s.week, commune, event_type, customers
"""


def feed_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every date in the raw layer and return the stored alerts for missing, late and low-quality feeds."""
    return alerts.record_feed_alerts(
        inputs.create_lake(spark, data_dir, *DAILY_FEEDS, LANDED_FILES)
    )


_NULL_RATES_SQL = " UNION ALL ".join(
    f"""SELECT '{feed.name}', feed_date, 'null_{column}', (count(*) - count({column})) / count(*), 0.05::DOUBLE
    FROM {feed.table} GROUP BY feed_date"""
    for feed in DAILY_FEEDS
    for column in feed.key_fields
)

FEED_ALERTS_SQL = f"""
WITH ids AS (
    SELECT 'geo' AS feed, feed_date, id FROM geo_data UNION ALL SELECT 'labels', feed_date, id FROM labels_data
),
due AS (
    SELECT unnest(['geo', 'labels']) AS feed, day::DATE AS feed_date
    FROM (SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY)) AS day FROM ids)
),
measured (feed, feed_date, alert, observed, allowed) AS (
    {_NULL_RATES_SQL}
    UNION ALL SELECT feed, feed_date, 'duplicate_id', (count(*) - count(DISTINCT [id])) / count(*), 0.01::DOUBLE
              FROM ids GROUP BY feed, feed_date
    UNION ALL SELECT feed, feed_date, 'late_feed', count(DISTINCT file_id), 0
              FROM landed_files JOIN due USING (feed, feed_date)
              WHERE landed_at > feed_date + INTERVAL 6 HOUR GROUP BY feed, feed_date
)
SELECT * FROM measured WHERE observed > allowed
UNION ALL SELECT *, 'missing_feed', NULL, NULL FROM due ANTI JOIN ids USING (feed, feed_date)
"""


def source_onboarding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard two sources given only their key, ordering and date columns, and profile each staged row."""
    lake = inputs.create_lake(spark, data_dir)

    def onboard_and_profile(source_name: str, landing_path: str) -> DataFrame:
        feed = onboarding.onboard(
            lake, source_name, landing_path, key="id", order="seq", day="feed_date"
        )
        staged = lake.staging(feed).read()
        null_columns = F.concat_ws(
            ",",
            *(
                F.when(F.isnull(quoted(column)), column)
                for column in sorted(staged.columns)
            ),
        )
        raw_counts = (
            lake.raw(feed)
            .groupBy("feed_date", "id")
            .agg(F.count("*").alias("raw_rows"))
        )
        profile = staged.withColumn("null_columns", null_columns).join(
            raw_counts, ["feed_date", "id"]
        )
        return profile.select(
            "feed_date", "id", "seq", "comuna", "raw_rows", "null_columns"
        )

    sources = {
        feed.table: landing_path
        for feed, landing_path in inputs.get_landing_paths(
            data_dir, POI, GEO_DRIFT
        ).items()
    }
    profiles = run_concurrently(
        spark, *(partial(onboard_and_profile, *source) for source in sources.items())
    )
    return union_tagged("source", dict(zip(sources, profiles, strict=True)))


STAGED_SOURCES_SQL = " UNION ALL ".join(f"""(
    SELECT '{table}' AS source, feed_date, id, seq, comuna, count(*) OVER (PARTITION BY feed_date, id) AS raw_rows,
           (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM unnest(json_keys(to_json(t))) AS names (name)
            WHERE (to_json(t) ->> name) IS NULL) AS null_columns
    FROM {table} t WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY feed_date, id ORDER BY seq) = 1
    )""" for table in (POI.table, GEO_DRIFT.table))


def gated_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all days with the quality gate and report each day's check results and stored pair count."""
    lake = inputs.create_lake(spark, data_dir)
    gate_results = lake_run.run_with_quality_gate(
        lake, landings=inputs.get_landing_paths(data_dir, *DAILY_FEEDS)
    )
    pair_counts = (
        lake.daily_pairs.read()
        .groupBy("feed_date")
        .agg(F.count("*").alias("stored_pairs"))
    )
    return gate_results.join(pair_counts, "feed_date", "left").fillna(
        0, ["stored_pairs"]
    )


GATE_VERDICTS_SQL = f"""{DAILY_CTES}
SELECT feed_date, count(nearby_count) AS bi_rows,
       (bi_rows - least(count(customer_id), count(comuna), count(event_type))) / greatest(bi_rows, 1) AS null_rate,
       (bi_rows - count(DISTINCT row(customer_id, event_type)) FILTER (nearby_count > 0)) / greatest(bi_rows, 1)
           AS duplicate_rate,
       null_rate <= 0.05 AND duplicate_rate <= 0.01 AS published,
       if(published, coalesce(max(pair_rows), 0), 0) AS stored_pairs
FROM (SELECT feed_date FROM geo_data UNION SELECT feed_date FROM labels_data)
LEFT JOIN bi USING (feed_date)
LEFT JOIN (SELECT feed_date, count(*) AS pair_rows FROM pairs GROUP BY ALL) USING (feed_date)
GROUP BY feed_date
"""


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Write daily pairs from on-time files only, then backfill a date range to include late-arriving files."""
    lake = inputs.create_lake(spark, data_dir, *DAILY_FEEDS)
    landing_times = get_landing_times(LANDED_FILES.load(spark, data_dir))
    on_time_points = build_labelled_points(
        *(filter_on_time_rows(lake.raw(feed), landing_times) for feed in DAILY_FEEDS),
        DAY_KEY,
    )
    analytics.store_pairs(
        lake, build_pair_table(on_time_points, by=DAY_KEY), lake_run.list_raw_days(lake)
    )
    lake_run.backfill(lake, start, end)
    return lake.daily_pairs.read().select("feed_date", *PAIR_KEY, "distance_m", "week")


def _on_time_or_backfilled_sql(table: str) -> str:
    return f"""(
        SELECT * FROM {table} t
        WHERE feed_date BETWEEN '2025-01-03' AND '2025-01-05' OR EXISTS (
            SELECT 1 FROM landed_files f WHERE f.file_id = t.file_id AND landed_at <= t.feed_date + INTERVAL 6 HOUR
        )
    )"""


BACKFILLED_PAIRS_SQL = f"""
{definitions(True, _on_time_or_backfilled_sql("geo_data"), _on_time_or_backfilled_sql("labels_data"))}
SELECT feed_date, customer_id, nearby_customer_id, distance_m, {ISO_WEEK} AS week FROM pairs
"""


def poi_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and stage the points of interest, then return each day's customers within 50 m of each site."""
    lake = inputs.create_lake(spark, data_dir, GEO, POI)
    days, _ = run_concurrently(
        spark, partial(staging.stage_feed, lake, GEO), partial(poi.stage_sites, lake)
    )
    poi.match_customers(lake, days)
    return lake.poi_customers.read()


SITE_CUSTOMERS_SQL = f"""{DAILY_CTES}
SELECT *, {ISO_WEEK} AS week
FROM (
    SELECT a.feed_date, a.id AS customer_id, b.id AS poi_id, b.event AS event_type, sqrt({SQUARED_DISTANCE}) AS distance_m
    FROM points a JOIN {SITES} b ON b.feed_date <= a.feed_date AND {SQUARED_DISTANCE} <= 2500
)
"""


def clustered_customer_lookup(
    spark: SparkSession, data_dir: str, customers: Sequence[str] | None = None
) -> DataFrame:
    """Write the pair history clustered by customer and look up `customers` (default: the top ten by pair count)."""
    lake = Lake(
        spark, new_scratch_path(spark, "lake"), pair_layout=clustered_by(*PAIR_KEY)
    )
    analytics.store_pairs(
        lake, inputs.daily_pairs(spark, data_dir), inputs.days(spark, data_dir)
    )
    pairs = lake.daily_pairs.read()
    if customers is None:
        customers = most_frequent(pairs, "customer_id", top=10)
    matched_pairs = pairs.filter(F.col("customer_id").isin(list(customers)))
    return matched_pairs.select(
        "customer_id", "feed_date", "nearby_customer_id", "distance_m"
    )


BUSIEST_CUSTOMERS_PAIRS_SQL = f"""{DAILY_CTES}
SELECT customer_id, feed_date, nearby_customer_id, distance_m FROM pairs
WHERE customer_id IN (SELECT customer_id FROM pairs GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 10)
"""


def clustered_spatial_window(
    spark: SparkSession, data_dir: str, window: BoundingBox | None = None
) -> DataFrame:
    """Write the daily points clustered by both coordinates and return those inside `window`.

    `window` defaults to the bounding box of the registered commune with the most points.
    """
    lake = inputs.create_lake(spark, data_dir)
    geo = GEO.load(spark, data_dir)
    lake.points_by_position.replace(clean_geo(geo, DAY_KEY), collect_feed_dates(geo))
    points = lake.points_by_position.read().withColumnRenamed("id", "customer_id")
    if window is None:
        commune_counts = (
            points.groupBy("comuna")
            .count()
            .join(COMMUNE_BOXES.load(spark, data_dir), "comuna")
        )
        top_commune = commune_counts.orderBy(F.desc("count"), "comuna").first()
        if top_commune is None:
            return points.filter(F.lit(False))
        window = BoundingBox(
            top_commune.min_lat,
            top_commune.max_lat,
            top_commune.min_lon,
            top_commune.max_lon,
        )
    return points.filter(window.contains(*POSITION_COLUMNS))


BUSIEST_BOX_POINTS_SQL = f"""{DAILY_CTES},
busiest AS (
    SELECT b.*, count(*) AS n FROM points JOIN commune_boxes b USING (comuna)
    GROUP BY ALL ORDER BY n DESC, b.comuna LIMIT 1
)
SELECT feed_date, id AS customer_id, points.comuna, east, north
FROM points JOIN busiest ON east BETWEEN min_lat AND max_lat AND north BETWEEN min_lon AND max_lon
"""
