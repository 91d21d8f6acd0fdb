"""Clustering and graph queries over customers within 50 m of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcell.functions.events import has_event
from nearcell.operators import clusters
from nearcell.operators.frames import DAY_KEY
from nearcell.operators.hops import compute_hops_to_sources
from nearcell.queries import inputs
from nearcell.queries.definitions import WEEK_START, DAILY_CTES, RUN_CTES


def proximity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the 50 m graph of labelled customers, with their sizes and pair counts."""
    return clusters.find_proximity_groups(inputs.labelled(spark, data_dir))


PROXIMITY_GROUPS_SQL = f"""{RUN_CTES},
steps AS MATERIALIZED (
    SELECT customer_id AS origin, nearby_customer_id AS target FROM pairs
    UNION ALL SELECT nearby_customer_id, customer_id FROM pairs
),
reach (id, origin) AS (SELECT id, id FROM labelled UNION SELECT id, target FROM reach JOIN steps USING (origin)),
members AS (SELECT id AS customer_id, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY id)
SELECT members.*, (sum(coalesce(own_pairs, 0)) OVER (PARTITION BY group_id))::BIGINT AS group_pairs
FROM members LEFT JOIN (SELECT customer_id, count(*) AS own_pairs FROM pairs GROUP BY ALL) USING (customer_id)
"""


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all located customers with DBSCAN, classifying each as core, border or noise."""
    return clusters.dbscan(inputs.load_points(spark, data_dir))


DENSITY_CLUSTERS_SQL = f"""{RUN_CTES},
cores AS (SELECT id FROM neighbours GROUP BY id HAVING count(*) + 1 >= 5),
steps AS MATERIALIZED (
    SELECT id AS origin, nearby_id AS target, distance_m FROM neighbours WHERE nearby_id IN (FROM cores)
),
reach (id, origin) AS (SELECT id, id FROM cores UNION SELECT id, target FROM reach JOIN steps USING (origin)),
named AS (SELECT id, min(origin) AS cluster_id FROM reach GROUP BY id),
nearest AS (
    SELECT origin AS id, first(cluster_id ORDER BY distance_m, target) AS cluster_id
    FROM steps JOIN named ON named.id = target GROUP BY origin
)
SELECT id AS customer_id,
       CASE WHEN named.cluster_id IS NOT NULL THEN 'core' WHEN nearest.cluster_id IS NOT NULL THEN 'border'
            ELSE 'noise' END AS point_role,
       coalesce(named.cluster_id, nearest.cluster_id) AS cluster_id
FROM points LEFT JOIN named USING (id) LEFT JOIN nearest USING (id)
"""


def hops_to_type1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 50 m hops from each customer to a type 1 event, to extend campaign targeting beyond the radius."""
    return compute_hops_to_sources(inputs.points(spark, data_dir), has_event(1))


HOPS_TO_TYPE1_SQL = f"""{RUN_CTES},
steps AS MATERIALIZED (SELECT id, nearby_id FROM neighbours),
reached (id, hops, source_id) USING KEY (id) AS (
    SELECT id, 0, id FROM labelled WHERE 1 IN events
    UNION ALL
    SELECT nearby_id, min(hops) + 1, min(source_id) FROM reached JOIN steps USING (id)
    WHERE nearby_id NOT IN (SELECT id FROM recurring.reached) GROUP BY nearby_id
)
SELECT id AS customer_id, hops, source_id FROM points LEFT JOIN reached USING (id)
"""


def weekly_cluster_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labelled customers by week and match each cluster to the previous week's by member overlap."""
    return clusters.track_clusters(
        clusters.weekly_clusters(inputs.labelled(spark, data_dir, DAY_KEY))
    )


TRACKED_CLUSTERS_SQL = f"""{DAILY_CTES},
steps AS MATERIALIZED (
    SELECT {WEEK_START} AS week_start, customer_id AS origin, nearby_customer_id AS target FROM pairs
    UNION SELECT {WEEK_START}, nearby_customer_id, customer_id FROM pairs
),
reach (week_start, id, origin) AS (
    SELECT week_start, origin, origin FROM steps
    UNION SELECT week_start, id, target FROM reach JOIN steps USING (week_start, origin)
),
memberships AS (SELECT week_start, id, min(origin) AS cluster_id, count(*) AS members FROM reach GROUP BY ALL)
SELECT a.week_start, a.cluster_id, a.members, b.cluster_id AS previous_cluster_id, count(b.id) AS shared_members
FROM memberships a LEFT JOIN memberships b ON b.id = a.id AND b.week_start + 7 = a.week_start
GROUP BY 1, 2, 3, 4
QUALIFY row_number() OVER (PARTITION BY a.week_start, a.cluster_id ORDER BY count(b.id) DESC, b.cluster_id) = 1
"""
