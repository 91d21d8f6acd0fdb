"""Analyst queries: data quality checks on the BI history and commune-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.operators import communes, reports
from nearcell.operators.cleaning import build_labelled_points
from nearcell.operators.frames import DAY_KEY, most_frequent, union_tagged
from nearcell.operators.summaries import derive_summary_keys
from nearcell.plans import analysis
from nearcell.queries import inputs
from nearcell.queries.definitions import (
    FINITE_GEO,
    DAILY_CTES,
    RUN_CTES,
    round_half_up_sql,
)
from nearcell.sources.feeds import AUDIENCE_GRANTS, GEO, LABELS

# The column summed to produce each report's control total.
CONTROL_TOTALS = {
    "dq_null_keys": "null_comuna",
    "dq_duplicate_grain": "occurrences",
    "bbox_check": "rows_checked",
    "top_communes": "total_type2_events",
    "commune_deviation": "event_count",
    "event_ratio": "type1_count",
}


def _build_bi_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_summary_keys(inputs.labelled(spark, data_dir, DAY_KEY), by=DAY_KEY)


def dq_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count BI history rows with a null customer id, commune or event type."""
    return reports.null_keys(_build_bi_history_keys(spark, data_dir))


NULL_KEYS_SQL = f"""{DAILY_CTES}
SELECT count(*) AS bi_rows, count(*) FILTER (customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (comuna IS NULL) AS null_comuna, count(*) FILTER (event_type IS NULL) AS null_event_type
FROM bi
"""


def dq_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most duplicated (customer, event type) keys in the BI history."""
    return reports.repeated_grain(_build_bi_history_keys(spark, data_dir))


REPEATED_GRAIN_SQL = f"""{DAILY_CTES}
SELECT customer_id, event_type, count(feed_date) AS occurrences FROM bi GROUP BY 1, 2
QUALIFY occurrences > 1 AND row_number() OVER (ORDER BY -occurrences, customer_id, event_type) <= 20
"""


def event_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type 1 and type 2 BI history rows per commune and compute the ratio of type 2 to type 1."""
    return reports.event_mix(_build_bi_history_keys(spark, data_dir))


EVENT_MIX_SQL = f"""{DAILY_CTES}
SELECT comuna, count(*) FILTER (event_type = 1) AS type1_count, count(*) FILTER (event_type = 2) AS type2_count,
       {round_half_up_sql("type2_count / nullif(type1_count, 0)", 4)} AS type2_type1_ratio
FROM bi GROUP BY comuna
"""


def commune_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's observed bounding box, using the schema of the reference bounding box table."""
    return reports.compute_bounding_boxes(GEO.load(spark, data_dir))


COMMUNE_EXTENTS_SQL = f"""
SELECT comuna, lats[1] AS min_lat, lats[-1] AS max_lat, lons[1] AS min_lon, lons[-1] AS max_lon
FROM (
    SELECT comuna, list_sort(list_distinct(list(latitud))) AS lats, list_sort(list_distinct(list(longitud))) AS lons
    FROM {FINITE_GEO} WHERE comuna IS NOT NULL GROUP BY comuna
)
"""


def bbox_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's bounding box and count the raw rows outside it."""
    return reports.rows_outside_box(GEO.load(spark, data_dir))


ROWS_OUTSIDE_BOX_SQL = f"""
SELECT boxes.*, count(*) AS rows_checked,
       count(*) FILTER (greatest(min_lat - latitud, latitud - max_lat, min_lon - longitud, longitud - max_lon) > 0)
           AS rows_outside
FROM ({COMMUNE_EXTENTS_SQL}) boxes JOIN {FINITE_GEO} USING (comuna)
GROUP BY ALL
"""


def top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 communes by type 2 rows in the joined raw feeds, with national rank and share."""
    return reports.busiest_communes(*inputs.feeds(spark, data_dir))


_RAW_MATCHES = f"(SELECT g.*, event, l.feed_date AS label_date FROM {FINITE_GEO} g JOIN labels_data l USING (id))"
_PERCENT_OF_TOTAL = round_half_up_sql("100 * count(*) / sum(count(*)) OVER ()", 4)

BUSIEST_COMMUNES_SQL = f"""
SELECT comuna, count(event) AS total_type2_events, (dense_rank() OVER (ORDER BY -count(*)))::INT AS national_rank,
       {_PERCENT_OF_TOTAL} AS pct_of_national_total
FROM {_RAW_MATCHES} WHERE event = 2 GROUP BY comuna
QUALIFY row_number() OVER (ORDER BY -count(*), comuna NULLS FIRST) <= 20
"""


def top_communes_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 communes by distinct type 2 events in the cleaned data, including ties."""
    return communes.rank_by_events(
        inputs.load_points(spark, data_dir), LABELS.load(spark, data_dir)
    )


RANKED_COMMUNES_SQL = f"""{RUN_CTES}
SELECT comuna, count(id) AS total_type2_events, (rank() OVER (ORDER BY -count(*)))::INT AS national_rank,
       {_PERCENT_OF_TOTAL} AS pct_of_national_total
FROM points JOIN (SELECT DISTINCT seq, id FROM labels_data WHERE event = 2) USING (id) GROUP BY comuna
QUALIFY national_rank <= 20
"""


def commune_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinate means and bounds per commune for type 1 rows in the joined raw feeds."""
    return reports.summarize_event_geography(*inputs.feeds(spark, data_dir))


_AXIS_STATISTICS = ", ".join(
    f"avg({axis}::VARCHAR::DECIMAL(38, 12)) AS avg_{suffix}, max({axis}) AS max_{suffix}, min({axis}) AS min_{suffix}"
    for axis, suffix in (("latitud", "lat"), ("longitud", "lon"))
)

EVENT_GEOGRAPHY_SQL = f"""
SELECT comuna, {_AXIS_STATISTICS}, count(*) AS event_count, max_lat - min_lat AS lat_range
FROM {_RAW_MATCHES} WHERE event = 1 GROUP BY comuna
"""


def commune_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `commune_stats` for communes whose mean `latitud` deviates from the national mean by more than 10%."""
    return reports.deviating_communes(*inputs.feeds(spark, data_dir))


def _round_columns_sql(*columns: str) -> str:
    return ", ".join(
        f"{round_half_up_sql(f'exact.{column}', 2)} AS {column}" for column in columns
    )


DEVIATING_COMMUNES_SQL = f"""
SELECT comuna, {_round_columns_sql("avg_lat", "max_lat", "min_lat", "avg_lon", "max_lon", "min_lon")}, event_count,
       {_round_columns_sql("lat_range", "national_avg_lat", "deviation_pct")}
FROM (
    SELECT *, avg(avg_lat) OVER () AS national_avg_lat,
           100 * abs(avg_lat - national_avg_lat) / nullif(abs(national_avg_lat), 0) AS deviation_pct
    FROM ({EVENT_GEOGRAPHY_SQL})
) exact
WHERE exact.deviation_pct > 10
"""


def commune_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's type 1 customer centroid and the distance between those with min and max `latitud`."""
    geo, labels = inputs.feeds(spark, data_dir)
    return communes.spans(
        build_labelled_points(geo, labels.filter(F.col("event") == 1))
    )


COMMUNE_SPAN_SQL = f"""{RUN_CTES}
SELECT comuna, customers, avg_lat, avg_lon, line[1].id AS low_id, line[-1].id AS high_id,
       line[-1].east - line[1].east AS lat_range,
       sqrt(lat_range ** 2 + (line[-1].north - line[1].north) ** 2) AS span_m
FROM (
    SELECT comuna, count(*) AS customers, avg(east) AS avg_lat, avg(north) AS avg_lon,
           list(labelled ORDER BY east, north, id) AS line
    FROM labelled WHERE 1 IN events GROUP BY comuna
)
"""


def raw_join_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out caused by duplicate ids in the raw feeds, by commune and event type."""
    return communes.measure_join_fanout(*inputs.feeds(spark, data_dir))


JOIN_INFLATION_SQL = f"""
SELECT comuna, event AS event_type, count(*) AS raw_matches,
       count(*) FILTER (feed_date = label_date) AS same_day_matches,
       count(DISTINCT id) AS customers, raw_matches / customers AS inflation
FROM {_RAW_MATCHES} WHERE event IS NOT NULL GROUP BY comuna, event
"""


def commune_lookup(
    spark: SparkSession, data_dir: str, comuna: str | None = None
) -> DataFrame:
    """Return a commune's first ten raw location rows, defaulting to the commune with the most rows."""
    geo = GEO.load(spark, data_dir)
    if comuna is None:
        comuna = next(iter(most_frequent(geo, "comuna")), None)
    return communes.preview(geo, comuna)


COMMUNE_PREVIEW_SQL = """
SELECT DISTINCT seq, id, comuna, latitud, longitud, feed_date FROM geo_data
WHERE comuna = (SELECT comuna FROM geo_data GROUP BY comuna ORDER BY count(comuna) DESC, comuna LIMIT 1)
ORDER BY seq LIMIT 10
"""


def sql_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the BI history, run the six SQL reports on it and the raw feeds, and return control totals per report."""
    history_dir = inputs.save_bi_history(spark, data_dir).folder
    analysis.register_source_views(
        spark, GEO.path_in(data_dir), LABELS.path_in(data_dir), history_dir
    )
    control_totals = {
        name: report.agg(
            F.count("*").alias("row_count"), F.sum(CONTROL_TOTALS[name]).alias("total")
        )
        for name, report in analysis.run_reports(
            spark, f"{history_dir}/reports"
        ).items()
    }
    return union_tagged("report", control_totals).fillna(0)


REPORT_CONTROLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({CONTROL_TOTALS[name]}), 0)::BIGINT AS total
    FROM ({report_sql})
    """
    for name, report_sql in {
        "dq_null_keys": NULL_KEYS_SQL,
        "dq_duplicate_grain": REPEATED_GRAIN_SQL,
        "bbox_check": ROWS_OUTSIDE_BOX_SQL,
        "top_communes": BUSIEST_COMMUNES_SQL,
        "commune_deviation": DEVIATING_COMMUNES_SQL,
        "event_ratio": EVENT_MIX_SQL,
    }.items()
)


def restricted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view per audience and return their customers, masking ids and positions unless access is granted."""
    return analysis.register_audience_views(
        inputs.load_points(spark, data_dir), AUDIENCE_GRANTS.load(spark, data_dir)
    )


VISIBLE_POINTS_SQL = f"""{RUN_CTES}
SELECT audience, comuna, if(bool_or(show_id), id, NULL) AS customer_id,
       if(bool_or(show_position), p.east, NULL) AS east, if(bool_or(show_position), p.north, NULL) AS north
FROM points p JOIN audience_grants USING (comuna)
GROUP BY audience, comuna, id, p.east, p.north
"""
