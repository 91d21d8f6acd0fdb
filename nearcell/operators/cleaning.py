"""Validation and deduplication of raw feeds into points and event sets.

A point is a customer's first valid location: `id`, `comuna`, `east`, `north`. An event set is the sorted array
`events` of a customer's distinct event types. With `by=DAY_KEY` there is one of each per customer and day; otherwise,
one per customer over the whole table. Strings are never trimmed or case-folded, so ids are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.geometry import BoundingBox, finite_or_null
from nearcell.operators.dedup import keep_first
from nearcell.operators.sieve import reduce_duplicates
from nearcell.rules import EVENT_TYPES, VALID_AREA

# Maps the feeds' misleading coordinate column names to the axes they actually hold.
AXIS_COLUMN_MAP = {"latitud": "east", "longitud": "north"}

# A plain decimal number. Spark's cast alone would also accept forms such as `1.5d` and `0x1p3`.
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_in_area(area: BoundingBox = VALID_AREA) -> Column:
    """Return whether a raw row's position is inside `area`. Null and NaN coordinates evaluate to false."""
    return F.coalesce(area.contains("latitud", "longitud"), F.lit(False))


def filter_to_area(locations: DataFrame, area: BoundingBox = VALID_AREA) -> DataFrame:
    """Keep raw rows inside `area`, using a predicate that is pushed down to the Parquet scan."""
    return locations.filter(area.contains("latitud", "longitud"))


def drop_null_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the Parquet scan."""
    for name in columns:
        table = table.filter(F.col(name).isNotNull())
    return table


def filter_valid_locations(
    locations: DataFrame, area: BoundingBox = VALID_AREA
) -> DataFrame:
    """Keep raw rows with a non-null id and a position inside `area`, renaming the axes to `east` and `north`."""
    return drop_null_rows(filter_to_area(locations, area), ["id"]).withColumnsRenamed(
        AXIS_COLUMN_MAP
    )


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Keep raw rows with a non-null id and event. Any event value is accepted."""
    return drop_null_rows(labels, ["id", "event"])


def clean_geo(
    geo: DataFrame, by: Sequence[str] = (), area: BoundingBox = VALID_AREA
) -> DataFrame:
    """Deduplicate locations into points. Invalid rows are dropped first so they cannot displace a later valid row."""
    return keep_first(filter_valid_locations(geo, area), ["id", *by]).select(
        *by, "id", "comuna", "east", "north"
    )


def clean_deliveries(
    geo: DataFrame, by: Sequence[str] = (), area: BoundingBox = VALID_AREA
) -> DataFrame:
    """Like `clean_geo`, but allow a null `seq`. Such rows sort last, by position and then commune (nulls last).

    Intended for persisted input, which is scanned more than once so that only duplicate ids are shuffled.
    """
    sort_keys = [F.isnull("seq"), "seq", "east", "north", F.isnull("comuna"), "comuna"]

    def deduplicate(valid_df: DataFrame) -> DataFrame:
        first_rows = valid_df.groupBy("id", *by).agg(
            F.min(F.struct(*sort_keys)).alias("first")
        )
        return first_rows.select(*by, "id", "first.comuna", "first.east", "first.north")

    return reduce_duplicates(
        filter_valid_locations(geo, area), ["id", *by], deduplicate, by
    )


def clean_labels(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate labels into event sets. A customer can have several event types, so all distinct types are kept."""
    event_sets = (
        filter_valid_labels(labels)
        .groupBy("id", *by)
        .agg(F.sort_array(F.collect_set("event")).alias("events"))
    )
    return event_sets.select(*by, "id", "events")


def clean_delivered_labels(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like `clean_labels`, but scan persisted input more than once so that only duplicate ids are shuffled."""
    singleton_sets = filter_valid_labels(labels).withColumn("events", F.array("event"))
    return reduce_duplicates(
        singleton_sets, ["id", *by], partial(clean_labels, by=by), by
    )


def clean_sites(poi: DataFrame, area: BoundingBox = VALID_AREA) -> DataFrame:
    """Keep the first valid record for each point of interest, including that record's `feed_date`."""
    return keep_first(filter_valid_locations(poi, area), ["id"]).drop("seq")


def clean_source(
    table: DataFrame,
    by: Sequence[str] = (),
    key: str = "id",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Clean a generic source: drop null keys and keep the first row per key, with all its columns."""
    return keep_first(drop_null_rows(table, [key]), [key, *by], order)


def attach_events(
    points: DataFrame, event_sets: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Add `events` to points. An inner join keeps only labelled customers; a left join keeps all customers.

    Both sides grow with the data, so neither gets a broadcast hint. The cleaning functions return them unique on the
    join keys and already partitioned by those keys, so the join has no skew and needs no shuffle.
    """
    return points.join(event_sets, ["id", *by], how)


def build_labelled_points(
    geo: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Clean the raw feeds and return the points that have events."""
    return attach_events(clean_geo(geo, by), clean_labels(labels, by), by)


def build_all_points(
    geo: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Clean the raw feeds and return all points. `events` is null for customers with no events."""
    return attach_events(clean_geo(geo, by), clean_labels(labels, by), by, how="left")


def count_events(labels: DataFrame) -> DataFrame:
    """Count events per customer and type. Duplicate rows count once; events with different `seq` count separately."""
    events = filter_valid_labels(labels).select("seq", "id", "event").distinct()
    return events.groupBy("id").agg(
        *(
            F.count_if(F.col("event") == event_type).alias(f"type{event_type}_count")
            for event_type in EVENT_TYPES
        ),
        F.count_if(~F.col("event").isin(*EVENT_TYPES)).alias("other_count"),
    )


def conform_locations(
    raw_locations: DataFrame, area: BoundingBox = VALID_AREA
) -> DataFrame:
    """Conform a location feed with string coordinates to the standard types, with one row per `seq`.

    Unparseable values become null instead of failing the job. `status` is the first match among null_id, unreadable,
    out_of_range and ok.
    """
    coordinates = (
        _parse_number(raw_col).alias(axis) for raw_col, axis in AXIS_COLUMN_MAP.items()
    )
    status = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("east").isNull() | F.col("north").isNull(), "unreadable")
        .when(~area.contains("east", "north"), "out_of_range")
        .otherwise("ok")
    )
    return (
        raw_locations.select("seq", "id", "comuna", "feed_date", *coordinates)
        .distinct()
        .withColumn("status", status)
    )


def _parse_number(col_name: str) -> Column:
    text = F.trim(F.col(col_name).cast("string"))
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
