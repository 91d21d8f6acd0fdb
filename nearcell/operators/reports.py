"""Data quality checks and commune reports for analysts, written in Spark SQL.

The raw feed reports are defined by a many-to-many join on `id`, where duplicates cause fan-out. To avoid it, each
side is pre-aggregated to counts per id and the counts are multiplied. A placeholder id with a billion rows on both
sides is reduced to one row on each.

Unpartitioned windows only process one row per commune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.functions.geometry import finite_or_null
from nearcell.operators.cleaning import AXIS_COLUMN_MAP
from nearcell.operators.skew import broadcast_if_small

NULL_KEYS_TEMPLATE = """
SELECT count(*) AS bi_rows,
       count(*) - count(customer_id) AS null_customer_id,
       count(*) - count(comuna) AS null_comuna,
       count(*) - count(event_type) AS null_event_type
FROM {bi}
"""

DUPLICATE_GRAIN_TEMPLATE = """
SELECT *
FROM (SELECT customer_id, event_type, count(*) AS occurrences FROM {bi} GROUP BY ALL)
WHERE occurrences > 1
ORDER BY occurrences DESC, customer_id, event_type
LIMIT :top
"""

ROWS_OUTSIDE_BOX_TEMPLATE = """
SELECT comuna, min_lat, max_lat, min_lon, max_lon,
       count(*) AS rows_checked,
       count_if(latitud < min_lat OR latitud > max_lat OR longitud < min_lon OR longitud > max_lon) AS rows_outside
FROM {geo} JOIN {boxes} USING (comuna)
GROUP BY ALL
"""

BUSIEST_COMMUNES_TEMPLATE = """
WITH events AS (SELECT id, count(*) AS events FROM {labels} WHERE event = :event_type GROUP BY id),
sightings AS (SELECT id, comuna, count(*) AS sightings FROM {geo} GROUP BY id, comuna),
communes AS (SELECT comuna, sum(events * sightings) AS matches FROM events JOIN sightings USING (id) GROUP BY comuna)
SELECT comuna,
       matches AS total_type2_events,
       dense_rank() OVER (ORDER BY matches DESC) AS national_rank,
       round(100D * matches / sum(matches) OVER (), 4) AS pct_of_national_total
FROM communes
ORDER BY matches DESC, comuna NULLS FIRST
LIMIT :top
"""

EVENT_GEOGRAPHY_TEMPLATE = """
WITH events AS (SELECT id, count(*) AS events FROM {labels} WHERE event = :event_type GROUP BY id),
sightings AS (
    SELECT id, comuna, count(*) AS sightings,
           count(latitud) AS lats, sum(latitud) AS lat_sum, min(latitud) AS lat_low, max(latitud) AS lat_high,
           count(longitud) AS lons, sum(longitud) AS lon_sum, min(longitud) AS lon_low, max(longitud) AS lon_high
    FROM {geo}
    GROUP BY id, comuna
)
SELECT comuna,
       try_divide(sum(events * lat_sum), sum(events * lats)) AS avg_lat,
       max(lat_high) AS max_lat,
       min(lat_low) AS min_lat,
       try_divide(sum(events * lon_sum), sum(events * lons)) AS avg_lon,
       max(lon_high) AS max_lon,
       min(lon_low) AS min_lon,
       sum(events * sightings) AS event_count,
       max(lat_high) - min(lat_low) AS lat_range
FROM events JOIN sightings USING (id)
GROUP BY comuna
"""

DEVIATING_COMMUNES_TEMPLATE = """
WITH weighted AS (SELECT *, if(:weighted, event_count, 1) AS weight FROM {geography} WHERE avg_lat IS NOT NULL),
compared AS (
    SELECT * EXCEPT (weight), sum(weight * avg_lat) OVER () / sum(weight) OVER () AS national_avg_lat FROM weighted
),
measured AS (
    SELECT *, try_divide(100 * abs(avg_lat - national_avg_lat), abs(national_avg_lat)) AS deviation_pct FROM compared
)
SELECT * FROM measured WHERE deviation_pct > :percent ORDER BY deviation_pct DESC, comuna
"""

EVENT_MIX_TEMPLATE = """
SELECT *, round(try_divide(type2_count, type1_count), 4) AS type2_type1_ratio
FROM (
    SELECT comuna, count_if(event_type = 1) AS type1_count, count_if(event_type = 2) AS type2_count
    FROM {bi}
    GROUP BY comuna
)
ORDER BY type2_type1_ratio DESC NULLS LAST, comuna
"""


def null_keys(bi: DataFrame) -> DataFrame:
    """Count BI rows with a null customer, commune or event type, which dashboards would silently drop."""
    return bi.sparkSession.sql(NULL_KEYS_TEMPLATE, bi=bi)


def repeated_grain(bi: DataFrame, top: int = 20) -> DataFrame:
    """Return the most frequently duplicated combinations of customer and event type.

    Within a single run, any duplicate is an error. Across runs, duplicates are expected for customers who have
    neighbours on multiple days.
    """
    return bi.sparkSession.sql(DUPLICATE_GRAIN_TEMPLATE, {"top": top}, bi=bi)


def compute_bounding_boxes(geo: DataFrame) -> DataFrame:
    """Compute the bounding box of each non-null commune from its finite raw coordinates."""
    with_commune = _nullify_non_finite_coordinates(geo).filter(
        F.col("comuna").isNotNull()
    )
    return with_commune.groupBy("comuna").agg(
        F.min("latitud").alias("min_lat"),
        F.max("latitud").alias("max_lat"),
        F.min("longitud").alias("min_lon"),
        F.max("longitud").alias("max_lon"),
    )


def rows_outside_box(geo: DataFrame, boxes: DataFrame | None = None) -> DataFrame:
    """Count, per commune, the raw rows checked and the rows outside its bounding box.

    The default boxes are derived from the same rows, so the check always passes. Pass reference boxes to detect
    out-of-bounds rows.
    """
    boxes = broadcast_if_small(compute_bounding_boxes(geo) if boxes is None else boxes)
    return geo.sparkSession.sql(
        ROWS_OUTSIDE_BOX_TEMPLATE, geo=_nullify_non_finite_coordinates(geo), boxes=boxes
    )


def busiest_communes(
    geo: DataFrame, labels: DataFrame, event_type: int = 2, top: int = 20
) -> DataFrame:
    """Return the top communes by raw match count for an event type, with national dense rank and share."""
    report = geo.sparkSession.sql(
        BUSIEST_COMMUNES_TEMPLATE,
        {"event_type": event_type, "top": top},
        geo=geo,
        labels=labels,
    )
    return report.withColumnRenamed(
        "total_type2_events", f"total_type{event_type}_events"
    )


def summarize_event_geography(
    geo: DataFrame, labels: DataFrame, event_type: int = 1
) -> DataFrame:
    """Summarize an event type's raw matches per commune: their count and the mean and extent of finite coordinates."""
    return geo.sparkSession.sql(
        EVENT_GEOGRAPHY_TEMPLATE,
        {"event_type": event_type},
        geo=_nullify_non_finite_coordinates(geo),
        labels=labels,
    )


def deviating_communes(
    geo: DataFrame,
    labels: DataFrame,
    event_type: int = 1,
    percent: float = 10.0,
    weighted: bool = False,
) -> DataFrame:
    """Return the communes whose mean `latitud` deviates from the national mean by more than `percent`.

    Rows come from `summarize_event_geography`. The national mean weights communes equally, or by event count if
    `weighted` is set. Values are rounded to two decimal places after the comparison.
    """
    report = geo.sparkSession.sql(
        DEVIATING_COMMUNES_TEMPLATE,
        {"percent": percent, "weighted": weighted},
        geography=summarize_event_geography(geo, labels, event_type),
    )
    # Means of centimetre-precision values often end in exactly half a centimetre. The first rounding removes
    # floating-point summation error, which would otherwise make these ties depend on row order.
    report = report.withColumns(
        {name: F.round(name, 7) for name in ("avg_lat", "avg_lon", "national_avg_lat")}
    )
    return report.withColumns(
        {name: F.round(name, 2) for name, dtype in report.dtypes if dtype == "double"}
    )


def event_mix(bi: DataFrame) -> DataFrame:
    """Return type 1 and type 2 BI row counts and their ratio per commune. The ratio is null if type 1 is absent."""
    return bi.sparkSession.sql(EVENT_MIX_TEMPLATE, bi=bi)


def _nullify_non_finite_coordinates(geo: DataFrame) -> DataFrame:
    return geo.withColumns({axis: finite_or_null(axis) for axis in AXIS_COLUMN_MAP})
