"""Output tables of the proximity search: customer-to-customer, customer-to-event and customer-to-site pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.functions.dates import week_start
from nearcell.functions.digests import pack_string, unpacked
from nearcell.functions.geometry import CELL_COLUMNS, POSITION_COLUMNS, DistanceMetric
from nearcell.operators.dedup import keep_latest
from nearcell.operators.frames import transform_with_packed_strings
from nearcell.operators.grid import explode_to_adjacent_cells, with_cells
from nearcell.operators.sieve import BloomFilter
from nearcell.operators.spatial import (
    SEARCH_RADIUS_MARGIN,
    radius_join,
    find_pairs_within_radius,
)
from nearcell.rules import RADIUS_M
from nearcell.sources.workspace import materialize

PAIR_KEY = ("customer_id", "nearby_customer_id")

# The columns of the published pair table.
FEATURE_COLUMNS = (
    "customer_id",
    "east_m",
    "north_m",
    "comuna",
    "customer_events",
    "nearby_customer_id",
    "nearby_events",
    "distance_m",
)

_OUTPUT_COLUMN_NAMES = {
    "id": "customer_id",
    "east": "east_m",
    "north": "north_m",
    "events": "customer_events",
    "nearby_id": "nearby_customer_id",
}


def rename_output_columns(matches: DataFrame) -> DataFrame:
    """Rename radius join columns to match the output schema, and drop the nearby point's coordinates."""
    return matches.withColumnsRenamed(_OUTPUT_COLUMN_NAMES).drop(
        "nearby_east", "nearby_north"
    )


def build_pair_table(
    points: DataFrame,
    radius: float = RADIUS_M,
    by: Sequence[str] = (),
    metric: DistanceMetric = DistanceMetric.EUCLIDEAN,
    pack: Sequence[str] = (),
) -> DataFrame:
    """Return each pair of points within the radius once, with the smaller id as `customer_id`.

    Labelled input yields `FEATURE_COLUMNS` plus `nearby_comuna`. The search scans its input more than once, so the
    points are materialized first; drop `comuna` or `events` beforehand if they are not needed. String columns in
    `pack` are encoded with `pack_string` for the search, which shuffles fewer bytes per point but adds time per pair.
    """
    points = materialize(points.withColumns({name: pack_string(name) for name in pack}))
    pairs = find_pairs_within_radius(
        points, radius, by, metric, order=unpacked if "id" in pack else F.col
    )
    unpacked_columns = {
        prefix + name: unpacked(prefix + name)
        for name in pack
        for prefix in ("", "nearby_")
    }
    return rename_output_columns(pairs.withColumns(unpacked_columns))


def with_processing_date(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Add `processing_date` and its Monday, `week_start`. Uses each row's `feed_date` if no `run_date` is given."""
    processing_date = F.col("feed_date") if run_date is None else F.lit(run_date)
    return df.withColumns(
        {"processing_date": processing_date, "week_start": week_start(processing_date)}
    ).drop("feed_date")


def latest_per_week(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs within each `week`, keeping the record with the latest `feed_date`."""
    return transform_with_packed_strings(
        pairs,
        partial(keep_latest, keys=[*PAIR_KEY, "week"], order=["feed_date"]),
        keep=["week"],
    )


def find_nearby_events(points: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Match every point, labelled or not, to each event of its neighbours within the radius."""
    points = materialize(points)
    labelled = points.filter(F.col("events").isNotNull()).select(
        "id", *POSITION_COLUMNS, "events"
    )
    matches = radius_join(points.drop("events"), labelled, radius).filter(
        F.col("id") != F.col("nearby_id")
    )
    return rename_output_columns(matches).select(
        *PAIR_KEY,
        F.explode("nearby_events").alias("event_type"),
        "comuna",
        "distance_m",
    )


def prefilter_near_sites(
    locations: DataFrame, sites: DataFrame, radius: float = RADIUS_M
) -> DataFrame:
    """Keep valid locations that may be within the radius of a valid site, using a Bloom filter to avoid shuffling them."""
    if not 0 < radius < math.inf:
        raise ValueError(f"the radius must be positive and finite, not {radius}")
    cell_size = radius * SEARCH_RADIUS_MARGIN
    bloom_filter = BloomFilter.of(
        explode_to_adjacent_cells(with_cells(sites, cell_size).select(*CELL_COLUMNS)),
        CELL_COLUMNS,
    )
    return bloom_filter.catch(with_cells(locations, cell_size), CELL_COLUMNS).drop(
        *CELL_COLUMNS
    )


def find_nearby_sites(
    locations: DataFrame, sites: DataFrame, radius: float = RADIUS_M
) -> DataFrame:
    """Join dated locations to the points of interest within the radius. `listed_on` is the site's first feed date."""
    columns = "feed_date", pack_string("id").alias("id"), *POSITION_COLUMNS
    matches = radius_join(
        locations.select(*columns), sites.select(*columns, "event"), radius
    )
    return matches.select(
        "feed_date",
        unpacked("id").alias("customer_id"),
        unpacked("nearby_id").alias("poi_id"),
        F.col("nearby_event").alias("event_type"),
        "distance_m",
        F.col("nearby_feed_date").alias("listed_on"),
    )
