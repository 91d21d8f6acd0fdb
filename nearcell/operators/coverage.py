"""Greedy site selection for maximum customer coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.geometry import POSITION_COLUMNS
from nearcell.operators.cleaning import drop_null_rows
from nearcell.operators.frames import union_all
from nearcell.operators.skew import broadcast_if_small
from nearcell.operators.spatial import radius_join
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize, materialize_with_metrics


def choose_sites(
    points: DataFrame, sites: DataFrame, max_sites: int = 10, radius: float = RADIUS_M
) -> DataFrame:
    """Greedily select up to `max_sites` sites per commune by newly covered customers, breaking ties by smallest id.

    A site covers customers with any point within the radius. Customers covered by the same sites in a commune are
    aggregated into one group with a count, so each iteration processes groups, for all communes at once.
    """
    sites = materialize(
        drop_null_rows(sites, ["comuna"]).select(
            "id", *POSITION_COLUMNS, "comuna", "event"
        )
    )
    visits = radius_join(
        materialize(points.select("id", *POSITION_COLUMNS)), sites.drop("event"), radius
    )
    customers = visits.groupBy("id", F.col("nearby_comuna").alias("comuna"))
    customers = customers.agg(F.sort_array(F.collect_set("nearby_id")).alias("sites"))
    all_groups = uncovered = materialize(customers.groupBy("comuna", "sites").count())

    selected_sites = []
    for pick_order in range(1, max_sites + 1):
        best_site_id = F.min_by(
            "poi_id", F.struct(-F.col("customers"), "poi_id")
        ).alias("poi_id")
        best_sites = (
            _count_customers_per_site(uncovered)
            .groupBy("comuna")
            .agg(best_site_id, F.max("customers").alias("new_customers"))
        )
        best_sites = broadcast_if_small(best_sites)
        selected_sites.append(best_sites.withColumn("pick_order", F.lit(pick_order)))
        remaining = uncovered.join(best_sites, "comuna").filter(
            ~F.array_contains("sites", F.col("poi_id"))
        )
        uncovered, (uncovered_count,) = materialize_with_metrics(
            remaining.select(*all_groups.columns), F.count("*")
        )
        if not uncovered_count:
            break

    site_details = _count_customers_per_site(all_groups).join(
        sites.select(F.col("id").alias("poi_id"), "event"), "poi_id"
    )
    return site_details.join(union_all(selected_sites), ["comuna", "poi_id"]).select(
        "comuna",
        "pick_order",
        "poi_id",
        F.col("event").alias("event_type"),
        F.col("customers").alias("site_customers"),
        "new_customers",
        F.sum("new_customers")
        .over(Window.partitionBy("comuna").orderBy("pick_order"))
        .alias("total_customers"),
    )


def _count_customers_per_site(customer_groups: DataFrame) -> DataFrame:
    by_site = customer_groups.select(
        "comuna", F.explode("sites").alias("poi_id"), "count"
    ).groupBy("comuna", "poi_id")
    return by_site.agg(F.sum("count").alias("customers"))
