"""Customer proximity queries, using one location per customer across all days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcell.functions.events import format_event_sets
from nearcell.functions.geometry import DistanceMetric
from nearcell.operators import grid, neighbourhood
from nearcell.operators.nearest import nearest_carriers
from nearcell.operators.pairs import (
    FEATURE_COLUMNS,
    PAIR_KEY,
    find_nearby_events,
    build_pair_table,
    with_processing_date,
)
from nearcell.operators.summaries import build_weighted_pairs, summarize_pairs
from nearcell.queries import inputs
from nearcell.queries.definitions import (
    RUN_DATE_COLUMNS,
    SQUARED_DISTANCE,
    VALID_LOCATION_PREDICATE,
    RUN_CTES,
    round_half_up_sql,
)
from nearcell.queries.inputs import RUN_DATE

SWEEP_RADII = (10, 25, 50, 100, 200)


def ds_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data science table: unique labelled pairs within 50 m, with position, events and processing date."""
    return format_event_sets(
        with_processing_date(
            build_pair_table(inputs.labelled(spark, data_dir)).select(*FEATURE_COLUMNS),
            RUN_DATE,
        )
    )


PAIR_FEATURES_SQL = f"""{RUN_CTES}
SELECT customer_id, east_m, north_m, comuna, customer_events, nearby_customer_id, nearby_events, distance_m,
       {RUN_DATE_COLUMNS}
FROM pairs
"""


def bi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the BI summary without saving it: pair counts and distances by each pair's lower id and its event type."""
    return with_processing_date(
        summarize_pairs(build_weighted_pairs(inputs.labelled(spark, data_dir))),
        RUN_DATE,
    )


BI_SUMMARY_SQL = f"{RUN_CTES} SELECT * EXCLUDE (feed_date), {RUN_DATE_COLUMNS} FROM bi"


def bi_summary_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the BI summary in both pair directions, so its metrics cover all labelled neighbours within 50 m."""
    return neighbourhood.summarize_neighbours(inputs.labelled(spark, data_dir))


TWO_SIDED_SUMMARY_SQL = f"""{RUN_CTES}
SELECT id AS customer_id, comuna, unnest(events) AS event_type, count(*) AS nearby_count,
       {round_half_up_sql("avg(distance_m)", 2)} AS avg_distance_m, {round_half_up_sql("min(distance_m)", 2)} AS min_distance_m
FROM neighbours WHERE nearby_events IS NOT NULL
GROUP BY id, comuna, events
"""


def all_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unique customer pairs within 50 m, including unlabelled customers."""
    pairs = build_pair_table(
        format_event_sets(inputs.points(spark, data_dir).drop("comuna"))
    )
    return pairs.select(*PAIR_KEY, "customer_events", "nearby_events", "distance_m")


ALL_PAIRS_SQL = f"""{RUN_CTES}
SELECT id AS customer_id, nearby_id AS nearby_customer_id, array_to_string(events, ',') AS customer_events,
       array_to_string(nearby_events, ',') AS nearby_events, distance_m
FROM neighbours WHERE id < nearby_id
"""


def proximity_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique pairs of labelled customers within a Manhattan distance of 50 m."""
    pairs = build_pair_table(
        inputs.labelled(spark, data_dir).drop("comuna", "events"),
        metric=DistanceMetric.MANHATTAN,
    )
    return pairs.select(*PAIR_KEY, "distance_m")


MANHATTAN_PAIRS_SQL = f"""{RUN_CTES}
SELECT a.id AS customer_id, b.id AS nearby_customer_id, abs(a.east - b.east) + abs(a.north - b.north) AS distance_m
FROM labelled a JOIN labelled b ON a.id < b.id
WHERE distance_m <= 50
"""


def customer_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer, labelled or not, to the events of other customers within 50 m."""
    return find_nearby_events(inputs.points(spark, data_dir))


EVENTS_NEARBY_SQL = f"""{RUN_CTES}
SELECT id AS customer_id, nearby_id AS nearby_customer_id, unnest(nearby_events) AS event_type, comuna, distance_m
FROM neighbours
"""


def event_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean distance of neighbours within 50 m, per customer and neighbour event type."""
    return neighbourhood.exposure(inputs.points(spark, data_dir))


EVENT_EXPOSURE_SQL = f"""
SELECT customer_id, event_type, avg(distance_m) AS avg_distance, count(*) AS count_events
FROM ({EVENTS_NEARBY_SQL}) GROUP BY ALL
"""


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per customer for notebooks: event flags, days seen, neighbour count and nearby events."""
    return neighbourhood.build_customer_features(*inputs.feeds(spark, data_dir))


CUSTOMER_FEATURES_SQL = f"""{RUN_CTES}
SELECT p.id AS customer_id, p.comuna, p.east AS east_m, p.north AS north_m, days_seen,
       coalesce(1 IN p.events, false) AS has_type1, coalesce(2 IN p.events, false) AS has_type2,
       count(nearby_id) AS nearby_customers,
       count(*) FILTER (1 IN nearby_events) AS nearby_type1, count(*) FILTER (2 IN nearby_events) AS nearby_type2,
       min(distance_m) FILTER (nearby_events IS NOT NULL) AS min_event_distance_m,
       avg(distance_m) FILTER (nearby_events IS NOT NULL) AS avg_event_distance_m
FROM points p
JOIN (SELECT id, count(DISTINCT feed_date) AS days_seen FROM geo_data WHERE {VALID_LOCATION_PREDICATE} GROUP BY id) USING (id)
LEFT JOIN neighbours USING (id)
GROUP BY ALL
"""


def nearest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest neighbour for each of event types 1 and 2, with no distance limit."""
    return nearest_carriers(inputs.points(spark, data_dir))


NEAREST_EVENTS_SQL = f"""{RUN_CTES},
carriers AS (SELECT *, unnest(events) AS event_type FROM labelled),
least_distances AS (
    SELECT a.id, a.east, a.north, event_type, min(sqrt({SQUARED_DISTANCE})) AS distance_m
    FROM points a JOIN carriers b ON a.seq <> b.seq AND event_type IN (1, 2) GROUP BY ALL
)
SELECT a.id AS customer_id, a.event_type, min(b.id) AS nearest_customer_id, distance_m
FROM least_distances a JOIN carriers b ON a.event_type = b.event_type AND sqrt({SQUARED_DISTANCE}) = distance_m AND a.id <> b.id
GROUP BY ALL
"""


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers exposed to each event type at each radius in `SWEEP_RADII`."""
    return neighbourhood.sweep_radii(inputs.points(spark, data_dir), SWEEP_RADII)


RADIUS_SWEEP_SQL = f"""{RUN_CTES},
candidates AS (
    SELECT a.id, unnest(b.events) AS event, {SQUARED_DISTANCE} AS squared
    FROM points a JOIN labelled b ON a.seq <> b.seq AND {SQUARED_DISTANCE} <= 40000
)
SELECT radius_m, event_type, count(id) AS matches, count(DISTINCT id) AS customers_reached,
       avg(sqrt(squared)) AS avg_distance_m
FROM (SELECT radius_m, unnest([1, 2]) AS event_type FROM unnest([10, 25, 50, 100, 200]) AS radii (radius_m))
LEFT JOIN candidates ON event = event_type AND squared <= radius_m * radius_m
GROUP BY ALL
"""


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with a valid location to a 50 m grid cell."""
    return grid.with_cells(inputs.load_points(spark, data_dir))


_POINTS_WITH_CELLS = "(SELECT *, floor(east / 50)::BIGINT AS cell_x, floor(north / 50)::BIGINT AS cell_y FROM points)"
_ADJACENT_CELLS_PREDICATE = (
    "abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1"
)

GRID_CELLS_SQL = f"{RUN_CTES} SELECT id, comuna, east, north, cell_x, cell_y FROM {_POINTS_WITH_CELLS}"


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and labelled customers in each occupied 50 m grid cell and its 3x3 neighbourhood."""
    return grid.compute_density(inputs.points(spark, data_dir))


GRID_DENSITY_SQL = f"""{RUN_CTES},
cells AS (SELECT cell_x, cell_y, count(*) AS customers, count(events) AS labelled_customers FROM {_POINTS_WITH_CELLS} GROUP BY ALL)
SELECT a.*, sum(b.customers)::BIGINT AS block_customers, sum(b.labelled_customers)::BIGINT AS block_labelled
FROM cells a JOIN cells b ON {_ADJACENT_CELLS_PREDICATE}
GROUP BY ALL
"""


def pair_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spatial join workload: brute-force pairs, grid candidate pairs and the size of the densest cell."""
    return grid.estimate_join_workload(inputs.points(spark, data_dir))


PAIR_WORKLOAD_SQL = f"""{RUN_CTES},
candidates AS (
    SELECT a.events, a.seq < b.seq AS in_order
    FROM {_POINTS_WITH_CELLS} a JOIN {_POINTS_WITH_CELLS} b ON {_ADJACENT_CELLS_PREDICATE} AND a.seq <> b.seq AND b.events IS NOT NULL
)
SELECT count(*) AS point_count, count(events) AS labelled_count,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {_POINTS_WITH_CELLS} GROUP BY cell_x, cell_y)) AS densest_cell,
       count(events) * (count(events) - 1) // 2 AS naive_pairs,
       (SELECT count(events) FROM candidates WHERE in_order) AS candidate_pairs,
       count(events) * (count(*) - 1) AS naive_event_pairs,
       (SELECT count(*) FROM candidates) AS candidate_event_pairs
FROM points
"""
