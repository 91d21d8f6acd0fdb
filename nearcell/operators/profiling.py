"""Data profiling for raw tables. Each profile is a single aggregation, and errors always propagate to the caller."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.functions.geometry import BoundingBox, finite_or_null
from nearcell.operators.cleaning import AXIS_COLUMN_MAP
from nearcell.operators.frames import (
    literal_table,
    quoted,
    explode_rows,
    union_all,
    union_tagged,
)
from nearcell.operators.sieve import duplicate_flag_name
from nearcell.operators.skew import broadcast_if_small
from nearcell.rules import EVENT_TYPES, VALID_AREA
from nearcell.sources.feeds import GEO, LABELS, Feed

# Latitude and longitude bounds in degrees, in the order of the feed's two coordinate columns.
LAT_LON_BOUNDS = BoundingBox(-90, 90, -180, 180)

_STATISTICS = {"min": F.min, "max": F.max, "mean": F.avg, "stddev": F.stddev_samp}


def count_duplicates(*key: str) -> Column:
    """Return an aggregate expression counting rows beyond the first for each key. Null is treated as one key value."""
    return F.count("*") - F.count_distinct(F.struct(*key))


def count_duplicates_per_group(
    df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> Column:
    """Return `count_duplicates` per group. If `mark_repeats` was applied to `df`, only flagged keys are shuffled."""
    if (flag_column := duplicate_flag_name([*key, *by])) not in df.columns:
        return count_duplicates(*key)
    return F.count_if(flag_column) - F.count_distinct(
        F.when(F.col(flag_column), F.struct(*key))
    )


def null_count(name: str) -> Column:
    """Return an aggregate counting nulls in a column, quoting its name. NaN and empty strings are not counted."""
    return F.count_if(F.col(quoted(name)).isNull())


def profile_table(
    df: DataFrame,
    key: str = "id",
    columns: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `total`, `duplicates`, `null_` counts for `columns` (default: all) and any `extra` aggregates per group."""
    null_counts = (
        null_count(name).alias(f"null_{name}") for name in columns or df.columns
    )
    duplicate_count = count_duplicates_per_group(df, [key], by).alias("duplicates")
    return df.groupBy(*by).agg(
        F.count("*").alias("total"), duplicate_count, *null_counts, *extra
    )


def profile_locations(
    geo: DataFrame, by: Sequence[str] = (), area: BoundingBox = VALID_AREA
) -> DataFrame:
    """Extend `profile_table` with finite coordinate bounds and an out-of-range count. A null alone is not out of range."""
    extra = [
        F.min(finite_or_null("latitud")).alias("lat_min"),
        F.max(finite_or_null("latitud")).alias("lat_max"),
        F.min(finite_or_null("longitud")).alias("lon_min"),
        F.max(finite_or_null("longitud")).alias("lon_max"),
        F.count_if(~area.contains("latitud", "longitud")).alias("out_of_range_coords"),
    ]
    return profile_table(geo, columns=GEO.key_fields, extra=extra, by=by)


def profile_events(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend `profile_table` with a row count for each event type."""
    known_counts = [
        F.count_if(F.col("event") == event_type).alias(f"event_type{event_type}")
        for event_type in EVENT_TYPES
    ]
    other_count = F.count_if(~F.col("event").isin(*EVENT_TYPES)).alias("event_other")
    return profile_table(
        labels, columns=LABELS.key_fields, extra=[*known_counts, other_count], by=by
    )


def profile_columns(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the `profile_table` metrics as one row per column, for sources whose schema is not known in advance."""
    return describe_columns(df, count_duplicates(key).alias("duplicates")).drop(
        "data_type"
    )


def describe_columns(df: DataFrame, *extra: Column) -> DataFrame:
    """Return each column's name, data type and null count, with the `total` row count and any `extra` aggregates."""
    columns = explode_rows(
        ["column_name", "data_type", "null_count"],
        ((name, data_type, null_count(name)) for name, data_type in df.dtypes),
    )
    profile = df.agg(columns, F.count("*").alias("total"), *extra)
    return profile.select(
        *(name for name in profile.columns if name != "null_count"), "null_count"
    )


def compare_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the expected type, actual type and status of each column in the feed schema or `df`. Reads no data."""
    checks = ((*check, check.status) for check in feed.compare(df.schema))
    schema = (
        "column_name string, expected_type string, actual_type string, status string"
    )
    return literal_table(df.sparkSession, checks, schema)


def compute_coordinate_statistics(geo: DataFrame, *extra: Column) -> DataFrame:
    """Return one row with the min, max, mean and sample standard deviation of the finite values on each raw axis."""
    statistics = (
        agg_func(finite_or_null(axis)).alias(f"{name}_{axis}")
        for axis in AXIS_COLUMN_MAP
        for name, agg_func in _STATISTICS.items()
    )
    return geo.agg(*extra, *statistics)


def profile_coordinate_systems(
    geo: DataFrame, area: BoundingBox = VALID_AREA
) -> DataFrame:
    """Count positions per day by inferred coordinate format: UTM, swapped axes, degrees, zero, missing or other."""
    lat, lon = F.col("latitud"), F.col("longitud")
    coordinate_format = (
        F.when(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon), "missing")
        .when(area.contains(lat, lon), "utm")
        .when(area.contains(lon, lat), "swapped")
        .when((lat == 0) & (lon == 0), "zero")
        .when(LAT_LON_BOUNDS.contains(lat, lon), "degrees")
        .otherwise("other")
    )
    counts = geo.groupBy("feed_date", coordinate_format.alias("kind")).agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("feed_date")),
    )


def find_duplicate_ids(df: DataFrame, content: Sequence[str]) -> DataFrame:
    """Return the ids that appear more than once in a daily delivery.

    `occurrences` counts rows, `captures` distinct `seq` values and `variants` distinct `content` values, which
    distinguishes exact duplicates, repeated captures and conflicting records. Duplicates are rare, so candidates are
    found by counting key hashes and only their rows are compared. Aggregating in stages avoids skew from hot keys.
    """
    hashed = df.withColumn("_hash", F.xxhash64("id", "feed_date"))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = hashed.join(broadcast_if_small(duplicate_hashes), "_hash", "left_semi")
    variants = candidates.groupBy("id", "feed_date", *content).agg(
        F.count("*").alias("occurrences"), F.count_distinct("seq").alias("captures")
    )
    id_counts = variants.groupBy("feed_date", "id").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("captures").alias("captures"),
        F.count("*").alias("variants"),
    )
    return id_counts.filter(F.col("occurrences") > 1)


def id_overlap(geo: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct non-null ids shared by both feeds, and those an inner join would drop from each side."""
    in_geo = F.col("id").isNotNull() & (F.col("geo_rows") > 0)
    in_labels = F.col("id").isNotNull() & (F.col("labels_rows") > 0)
    shared_count = F.count_if(in_geo & in_labels)
    return (
        _count_rows_per_id(geo, labels, by)
        .groupBy(*by)
        .agg(
            shared_count.alias("shared_ids"),
            F.count_if(in_geo & ~in_labels).alias("geo_only_ids"),
            F.count_if(in_labels & ~in_geo).alias("label_only_ids"),
            F.try_divide(shared_count, F.count_if(in_geo)).alias("labelled_share"),
        )
    )


def summarize_feeds(geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Report row and null counts, coordinate statistics, duplicate ids and id overlap as `feed`, `metric`, `metric_value`.

    `duplicated_ids` counts ids that occur more than once, whereas `duplicates` in `profile_table` counts the extra rows.
    """

    def build_count_exprs(feed: Feed) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            *(null_count(name).alias(f"null_{name}") for name in feed.key_fields),
        ]

    profiles = {
        GEO.name: compute_coordinate_statistics(geo, *build_count_exprs(GEO)),
        LABELS.name: labels.agg(*build_count_exprs(LABELS)),
    }
    geo_rows = F.col("geo_rows")
    labels_rows = F.col("labels_rows")
    id_metrics = [
        (GEO.name, "duplicated_ids", F.count_if(geo_rows > 1)),
        (LABELS.name, "duplicated_ids", F.count_if(labels_rows > 1)),
        (
            "both",
            "id_overlap",
            F.count_if(F.col("id").isNotNull() & (geo_rows > 0) & (labels_rows > 0)),
        ),
    ]
    id_summary = _count_rows_per_id(geo, labels).agg(
        explode_rows(["feed", "metric", "metric_value"], id_metrics)
    )
    return union_all([unpivot_profiles(profiles), id_summary])


def unpivot_profiles(
    profiles: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot profiles, keyed by feed, into rows of `feed`, the `by` columns, `metric` and `metric_value`."""
    unpivoted = {
        feed: profile.unpivot(list(by), None, "metric", "metric_value")
        for feed, profile in profiles.items()
    }
    return union_tagged("feed", unpivoted).withColumn(
        "metric_value", F.col("metric_value").cast("double")
    )


def _count_rows_per_id(
    geo: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per id in each feed. A single aggregation over their union avoids two distincts and a join."""
    ids = union_tagged(
        "feed", {GEO.name: geo.select("id", *by), LABELS.name: labels.select("id", *by)}
    )
    return ids.groupBy("id", *by).agg(
        F.count_if(F.col("feed") == GEO.name).alias("geo_rows"),
        F.count_if(F.col("feed") == LABELS.name).alias("labels_rows"),
    )
