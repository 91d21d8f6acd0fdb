"""Planar geometry in metres: bounding boxes, distances, grid cells and Z-ordering."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names for positions, grid cells and bounding boxes.
POSITION_COLUMNS = ("east", "north")
CELL_COLUMNS = ("cell_x", "cell_y")
BOUNDS_COLUMNS = ("min_east", "max_east", "min_north", "max_north")

_Z_ORDER_OFFSET = 1 << 30


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


@dataclass(frozen=True, eq=False)
class BoundingBox:
    """An axis-aligned rectangle with inclusive bounds. Each bound is a constant or a column."""

    min_east: float | Column
    max_east: float | Column
    min_north: float | Column
    max_north: float | Column

    @classmethod
    def of_columns(
        cls, min_east: str, max_east: str, min_north: str, max_north: str
    ) -> BoundingBox:
        """Create a per-row bounding box from the named columns."""
        return cls(F.col(min_east), F.col(max_east), F.col(min_north), F.col(max_north))

    def contains(self, east: Column | str, north: Column | str) -> Column:
        """Check whether a point is in the box. False if a coordinate is outside or NaN, else null if one is null."""
        return as_column(east).between(self.min_east, self.max_east) & as_column(
            north
        ).between(self.min_north, self.max_north)

    def distance_from(self, east: Column | str, north: Column | str) -> Column:
        """Return the Euclidean distance from a point to the box, or 0 if the point is inside."""
        east, north = as_column(east), as_column(north)
        return self.gap(BoundingBox(east, east, north, north))

    def farthest_from(self, east: Column | str, north: Column | str) -> Column:
        """Return the Euclidean distance from a point to the farthest corner of the box."""
        east, north = as_column(east), as_column(north)
        return length(
            F.greatest(east - self.min_east, self.max_east - east),
            F.greatest(north - self.min_north, self.max_north - north),
        )

    def gap(self, other: BoundingBox) -> Column:
        """Return the minimum Euclidean distance between two boxes, or 0 if they intersect."""
        return length(
            F.greatest(
                F.lit(0.0),
                F.lit(self.min_east - other.max_east),
                F.lit(other.min_east - self.max_east),
            ),
            F.greatest(
                F.lit(0.0),
                F.lit(self.min_north - other.max_north),
                F.lit(other.min_north - self.max_north),
            ),
        )


class DistanceMetric(Enum):
    """Metric used to compute a distance from x and y offsets."""

    EUCLIDEAN = "euclidean"
    MANHATTAN = "manhattan"

    def distance(self, dx: Column, dy: Column) -> Column:
        """Return the distance for the given offsets."""
        return (
            length(dx, dy)
            if self is DistanceMetric.EUCLIDEAN
            else F.abs(dx) + F.abs(dy)
        )

    def within(self, dx: Column, dy: Column, radius: float) -> Column:
        """Check whether the distance is at most `radius`. The Euclidean case compares squares to avoid a sqrt."""
        if self is DistanceMetric.EUCLIDEAN:
            return dx * dx + dy * dy <= radius * radius
        return self.distance(dx, dy) <= radius


def commune_bounding_box() -> BoundingBox:
    """Return the bounding box of a commune register row. Its `lat` columns hold eastings and `lon` northings."""
    return BoundingBox.of_columns("min_lat", "max_lat", "min_lon", "max_lon")


def bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for the bounding box of `east` and `north`, aliased as `BOUNDS_COLUMNS`."""
    bounds = F.min("east"), F.max("east"), F.min("north"), F.max("north")
    return [
        bound.alias(name) for bound, name in zip(bounds, BOUNDS_COLUMNS, strict=True)
    ]


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of the vector (dx, dy)."""
    return F.sqrt(dx * dx + dy * dy)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def cell_index(coordinate: Column | str, cell_size: Column | float) -> Column:
    """Return the grid cell index of a finite coordinate along one axis. Negative values also round down."""
    return F.floor(as_column(coordinate) / cell_size)


def cell_columns(cell_size: Column | float) -> list[Column]:
    """Return the `cell_x` and `cell_y` columns computed from `east` and `north`."""
    return [
        cell_index("east", cell_size).alias("cell_x"),
        cell_index("north", cell_size).alias("cell_y"),
    ]


def explode_cell_range(low: Column, high: Column, cell_size: Column | float) -> Column:
    """Generate one row with the index of each cell that intersects the interval from `low` to `high`."""
    return F.explode(
        F.sequence(cell_index(low, cell_size), cell_index(high, cell_size))
    )


def z_order(east: Column | str, north: Column | str, cell_size: float = 1.0) -> Column:
    """Return the Z-order (Morton) code of a point's grid cell. Sorting by it preserves spatial locality."""

    def spread_bits(coordinate: Column | str) -> Column:
        bits = (cell_index(coordinate, cell_size) + _Z_ORDER_OFFSET).bitwiseAND(
            2 * _Z_ORDER_OFFSET - 1
        )
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits.
        return F.conv(F.bin(bits), 4, 10).cast("long")

    return spread_bits(east).bitwiseOR(F.shiftleft(spread_bits(north), 1))
