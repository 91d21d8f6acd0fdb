"""Data quality checks for feed deliveries and outputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.dates import is_late_arrival
from nearcell.operators.frames import DAY_KEY, explode_rows
from nearcell.operators.profiling import null_count, count_duplicates_per_group
from nearcell.operators.skew import broadcast_if_small
from nearcell.rules import DEADLINE_HOUR, MAX_DUPLICATE_RATE, MAX_NULL_RATE
from nearcell.sources.workspace import materialize


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def check_quality_thresholds(
    df: DataFrame,
    fields: Sequence[str],
    key: Sequence[str] = ("id",),
    by: Sequence[str] = DAY_KEY,
    max_null_rate: float = MAX_NULL_RATE,
    max_duplicate_rate: float = MAX_DUPLICATE_RATE,
) -> DataFrame:
    """Run a `null_<field>` check on each field and a `duplicate_id` check on the key, per group.

    Each row has the group's `rows`, the measured `rate`, the allowed `max_rate` and whether the check `passed`.
    """
    row_count = F.count("*")
    checks = [
        (f"null_{name}", null_count(name) / row_count, max_null_rate) for name in fields
    ]
    checks.append(
        (
            "duplicate_id",
            count_duplicates_per_group(df, key, by) / row_count,
            max_duplicate_rate,
        )
    )
    metrics = df.groupBy(*by).agg(
        row_count.alias("rows"),
        explode_rows(["check_name", "rate", "max_rate"], checks),
    )
    return metrics.withColumn("passed", F.col("rate") <= F.col("max_rate"))


def audit_cleaning(
    df: DataFrame, required_columns: Sequence[str], in_range: Column | None = None
) -> DataFrame:
    """Reconcile daily row counts. Each dropped row counts under its first matching reason, so counts sum to `rows_in`."""
    has_nulls = any_null(required_columns)
    is_valid = ~has_nulls if in_range is None else ~has_nulls & in_range
    rows_out = F.count_distinct(F.when(is_valid, F.col("id")))
    return df.groupBy("feed_date").agg(
        F.count("*").alias("rows_in"),
        F.count_if(has_nulls).alias("dropped_null"),
        F.count_if(~has_nulls & ~is_valid).alias("dropped_range"),
        (F.count_if(is_valid) - rows_out).alias("dropped_duplicate"),
        rows_out.alias("rows_out"),
    )


def find_incomplete_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return deduplicated rows with a null in any of `fields`, with the null field names and the number of `copies`."""
    null_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in fields)
    ).alias("null_fields")
    return (
        df.filter(any_null(fields))
        .groupBy("seq", "feed_date", "id", null_fields)
        .agg(F.count("*").alias("copies"))
    )


def get_delivery_status(
    notifications: DataFrame, feeds: Sequence[str], deadline_hour: int = DEADLINE_HOUR
) -> DataFrame:
    """Classify each feed and day in the file notifications' date range as missing, late, partial or on_time."""
    expected = _build_date_spine(notifications).withColumn(
        "feed", F.explode(F.lit(list(feeds)))
    )
    landed = (
        notifications.select("file_id", "feed", "feed_date", "landed_at")
        .distinct()
        .groupBy("feed", "feed_date")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(is_late_arrival(deadline_hour)).alias("late_files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    file_count = F.col("file_count")
    late_count = F.col("late_files")
    status = (
        F.when(file_count == 0, "missing")
        .when(late_count == file_count, "late")
        .when(late_count > 0, "partial")
        .otherwise("on_time")
    )
    deliveries = expected.join(landed, ["feed", "feed_date"], "left").fillna(
        0, ["file_count", "late_files"]
    )
    return deliveries.withColumn("status", status)


def check_delivery_volumes(
    df: DataFrame, lookback_weeks: int = 4, tolerance: float = 0.25
) -> DataFrame:
    """Compare daily row counts with `usual_rows`, the median for that weekday over the previous `lookback_weeks`.

    Detects incomplete deliveries, which null and duplicate rates cannot reveal. `status` is missing, unknown (no
    baseline available), low or high (outside `tolerance`), or usual.
    """
    counts = materialize(df.groupBy("feed_date").agg(F.count("*").alias("row_count")))
    lookback_window = (
        Window.partitionBy(F.weekday("feed_date"))
        .orderBy("feed_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    daily_counts = _build_date_spine(counts).join(counts, "feed_date", "left")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count.isNull(), "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count < baseline * (1 - tolerance), "low")
        .when(row_count > baseline * (1 + tolerance), "high")
        .otherwise("usual")
    )
    with_baseline = daily_counts.withColumn(
        "usual_rows", F.percentile(row_count, 0.5).over(lookback_window)
    )
    return with_baseline.withColumn("status", status).fillna(0, ["row_count"])


def get_landing_times(notifications: DataFrame) -> DataFrame:
    """Return a lookup of `file_id` and `landed_at`, one row per file, for joining to a feed."""
    return broadcast_if_small(notifications.select("file_id", "landed_at").distinct())


def filter_on_time_rows(
    df: DataFrame, landing_times: DataFrame, deadline_hour: int = DEADLINE_HOUR
) -> DataFrame:
    """Keep the rows whose file landed by that day's deadline, using the output of `get_landing_times`."""
    return (
        df.join(landing_times, "file_id")
        .filter(~is_late_arrival(deadline_hour))
        .select(*df.columns)
    )


def _build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per date from the earliest to the latest `feed_date`, inclusive."""
    return df.agg(
        F.explode(F.sequence(F.min("feed_date"), F.max("feed_date"))).alias("feed_date")
    )
