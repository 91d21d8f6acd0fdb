"""Queries for campaign site selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcell.operators.cleaning import clean_sites
from nearcell.operators.coverage import choose_sites
from nearcell.operators.frames import DAY_KEY
from nearcell.queries import inputs
from nearcell.queries.definitions import SITES, SQUARED_DISTANCE, DAILY_CTES
from nearcell.sources.feeds import POI

MAX_SELECTED_SITES = 10


def campaign_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten points of interest per commune, each covering the most customers not yet covered."""
    return choose_sites(
        inputs.load_points(spark, data_dir, DAY_KEY),
        clean_sites(POI.load(spark, data_dir)),
        MAX_SELECTED_SITES,
    )


_GREEDY_STEP_CTES = ", ".join(f"""
pick{step} AS MATERIALIZED (
    SELECT comuna, {step} AS pick_order, poi_id, count(*) AS new_customers FROM unreached{step - 1}
    GROUP BY comuna, poi_id QUALIFY row_number() OVER (PARTITION BY comuna ORDER BY count(*) DESC, poi_id) = 1
),
unreached{step} AS MATERIALIZED (
    FROM unreached{step - 1} ANTI JOIN (FROM unreached0 JOIN pick{step} USING (comuna, poi_id)) USING (comuna, id)
)""" for step in range(1, MAX_SELECTED_SITES + 1))

CHOSEN_SITES_SQL = f"""{DAILY_CTES},
unreached0 AS MATERIALIZED (
    SELECT DISTINCT b.comuna, b.id AS poi_id, b.event, a.id FROM points a JOIN {SITES} b ON {SQUARED_DISTANCE} <= 2500
    WHERE b.comuna IS NOT NULL
), {_GREEDY_STEP_CTES}
SELECT comuna, pick_order, poi_id, event AS event_type, site_customers, new_customers,
       (sum(new_customers) OVER (PARTITION BY comuna ORDER BY pick_order))::BIGINT AS total_customers
FROM ({" UNION ALL ".join(f"FROM pick{step}" for step in range(1, MAX_SELECTED_SITES + 1))})
JOIN (SELECT poi_id, event, count(*) AS site_customers FROM unreached0 GROUP BY ALL) USING (poi_id)
"""
