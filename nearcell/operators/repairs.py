"""Measure the impact of strict cleaning and find recoverable rows that it drops or treats as separate customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.functions.digests import pack_string
from nearcell.functions.geometry import (
    POSITION_COLUMNS,
    BoundingBox,
    length,
    commune_bounding_box,
)
from nearcell.operators.cleaning import filter_valid_locations, drop_null_rows
from nearcell.operators.dedup import keep_first, keep_latest, keep_most_frequent
from nearcell.operators.frames import explode_rows, union_tagged
from nearcell.operators.skew import broadcast_if_small, apply_partitioned_by_keys
from nearcell.rules import RADIUS_M, VALID_AREA
from nearcell.sources.feeds import GEO, LABELS

# Characters to trim from ids: spaces and the byte-order mark.
_PADDING_CHARS = " \ufeff"


def repair_positions(
    geo: DataFrame, boxes: DataFrame, area: BoundingBox = VALID_AREA
) -> DataFrame:
    """Return the distinct raw rows outside `area` that a known correction moves into their commune's bounding box.

    `repair` names the error corrected. Matching the box by chance is so unlikely that a match validates the repair.
    """
    raw_east = F.col("latitud")
    raw_north = F.col("longitud")
    corrections = {
        "swapped": (raw_north, raw_east),
        "east_in_cm": (raw_east / 100, raw_north),
        "north_in_cm": (raw_east, raw_north / 100),
        "both_in_cm": (raw_east / 100, raw_north / 100),
    }
    box = commune_bounding_box()

    def try_repair(name: str, east: Column, north: Column) -> Column:
        repaired = F.struct(
            F.lit(name).alias("repair"), east.alias("east"), north.alias("north")
        )
        return F.when(box.contains(east, north), repaired)

    first_valid_repair = F.coalesce(
        *(try_repair(name, *position) for name, position in corrections.items())
    )
    rejected_rows = drop_null_rows(geo, ["id"]).filter(
        ~area.contains(raw_east, raw_north)
    )
    repaired_rows = (
        rejected_rows.join(broadcast_if_small(boxes), "comuna")
        .withColumn("fix", first_valid_repair)
        .filter(F.col("fix").isNotNull())
    )
    return repaired_rows.select("seq", "feed_date", "id", "comuna", "fix.*").distinct()


def find_id_variants(geo: DataFrame, labels: DataFrame) -> DataFrame:
    """Find ids in either feed with uppercase letters or padding, which cleaning treats as separate customers.

    `plain_id` is the normalized id, `spellings` counts its unnormalized variants, and the row counts give the impact per feed.
    """
    ids = union_tagged(
        "feed", {GEO.name: geo.select("id"), LABELS.name: labels.select("id")}
    )
    normalized_id = F.lower(F.btrim("id", F.lit(_PADDING_CHARS)))
    return (
        ids.filter(F.col("id") != normalized_id)
        .groupBy(normalized_id.alias("plain_id"))
        .agg(
            F.count_distinct("id").alias("spellings"),
            F.count_if(F.col("feed") == GEO.name).alias("geo_rows"),
            F.count_if(F.col("feed") == LABELS.name).alias("label_rows"),
        )
    )


def compare_dedup_strategies(geo: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Measure how far customers move when deduplication keeps the latest or most frequent valid location over the first.

    A shift larger than the radius changes a customer's neighbours, so that count shows whether the strategy matters.
    """
    valid = filter_valid_locations(geo).withColumns(
        {name: pack_string(name) for name in ("id", "comuna")}
    )
    alternatives = apply_partitioned_by_keys(valid, ["id"], _get_alternative_locations)
    shift = length(*(F.col(axis) - F.col(f"kept.{axis}") for axis in POSITION_COLUMNS))
    return alternatives.groupBy("strategy").agg(
        F.count("*").alias("customers"),
        F.count_if(shift > 0).alias("moved"),
        F.count_if(shift > radius).alias("moved_beyond_radius"),
        F.count_if(~F.col("comuna").eqNullSafe(F.col("kept.comuna"))).alias(
            "changed_commune"
        ),
        F.avg(shift).alias("avg_shift_m"),
    )


def _get_alternative_locations(valid: DataFrame) -> DataFrame:
    """Return one row per customer and alternative `strategy`, with the first location and the one that strategy `kept`."""
    location_columns = ["comuna", *POSITION_COLUMNS]
    results_by_strategy = {
        "latest": keep_latest(valid, ["id"]),
        "most_frequent": keep_most_frequent(valid, ["id"], location_columns),
    }
    customers = keep_first(valid, ["id"])
    for strategy, deduplicated in results_by_strategy.items():
        customers = customers.join(
            deduplicated.select("id", F.struct(*location_columns).alias(strategy)), "id"
        )
    return customers.select(
        *location_columns,
        explode_rows(
            ["strategy", "kept"],
            ((strategy, F.col(strategy)) for strategy in results_by_strategy),
        ),
    )
