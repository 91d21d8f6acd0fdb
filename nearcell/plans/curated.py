"""Analytics to curated: the flat tables that analysts query in SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.functions.dates import get_dates_in_weeks
from nearcell.operators.frames import with_week
from nearcell.operators.summaries import commune_metrics, proximity_summary
from nearcell.plans.analytics import read_weekly_pairs
from nearcell.sources.lake import Lake

SUMMARY_VIEW = "proximity_summary"
METRICS_VIEW = "commune_metrics"

SUMMARY_SINCE_QUERY = f"""
SELECT feed_date, commune, event_type, customer_count, proximity_events
FROM {SUMMARY_VIEW}
WHERE feed_date >= :since
ORDER BY proximity_events DESC, feed_date, commune, event_type
"""

WEEKLY_RATES_QUERY = f"""
SELECT s.week, commune, event_type, sum(customer_count) AS customer_days, sum(proximity_events) AS proximity_events,
       customers, try_divide(sum(proximity_events), customers) AS events_per_customer
FROM {SUMMARY_VIEW} s LEFT JOIN {METRICS_VIEW} m ON m.week = s.week AND m.comuna = s.commune
GROUP BY s.week, commune, event_type, customers
"""

_SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_-]{0,127}\z"
_HASH_PREFIX = "~"


def register_curated_views(lake: Lake) -> None:
    """Register both curated tables as temp views in the lake's session, preserving partition pruning."""
    stored_df = lake.proximity_summary.read()
    is_hashed = F.coalesce(F.col("commune").startswith(_HASH_PREFIX), F.lit(False))
    summary_df = stored_df.filter(~is_hashed).union(
        stored_df.filter(is_hashed).withColumn("commune", F.col("commune_name"))
    )
    summary_df.drop("commune_name").createOrReplaceTempView(SUMMARY_VIEW)
    lake.commune_metrics.read().createOrReplaceTempView(METRICS_VIEW)


def answer(spark: SparkSession, lake_root: str, query: str) -> DataFrame:
    """Run a SQL query on an existing lake's curated tables from any session. Registering the views writes no data."""
    register_curated_views(Lake(spark, lake_root))
    return spark.sql(query)


def write_summary(lake: Lake, daily_pairs: DataFrame, weeks: Sequence[str]) -> None:
    """Overwrite `weeks` in the proximity summary. `daily_pairs` must contain all pairs for those weeks.

    Commune names that a file system might reject or normalize are hashed for the partition path, and the original name
    is kept in `commune_name`.
    """
    is_unsafe_name = ~F.col("commune").rlike(_SAFE_NAME_PATTERN)
    partition_value = F.when(
        is_unsafe_name, F.concat(F.lit(_HASH_PREFIX), F.sha2("commune", 256))
    ).otherwise(F.col("commune"))
    commune_columns = {
        "commune": partition_value,
        "commune_name": F.when(is_unsafe_name, F.col("commune")),
    }
    lake.proximity_summary.replace(
        with_week(proximity_summary(daily_pairs)).withColumns(commune_columns), weeks
    )


def write_metrics(
    lake: Lake, daily_points: DataFrame, daily_pairs: DataFrame, weeks: Sequence[str]
) -> None:
    """Overwrite `weeks` in the commune metrics. The inputs must contain all points and pairs for those weeks."""
    lake.commune_metrics.replace(commune_metrics(daily_points, daily_pairs), weeks)


def refresh_summary(lake: Lake, weeks: Sequence[str]) -> None:
    """Recompute the proximity summary for `weeks` from the published pairs."""
    write_summary(lake, read_weekly_pairs(lake, weeks), weeks)


def refresh_metrics(lake: Lake, weeks: Sequence[str]) -> None:
    """Recompute metrics from published pairs and customers, since staging may hold rejected rows or have expired."""
    published_days = set(lake.daily_pairs.keys())
    days = [day for day in get_dates_in_weeks(weeks) if str(day) in published_days]
    write_metrics(
        lake, lake.daily_customers.read(days), read_weekly_pairs(lake, weeks), weeks
    )
