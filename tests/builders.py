"""Builders for small test DataFrames and Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nearcell.operators.frames import literal_table
from nearcell.sources.feeds import (
    AUDIENCE_GRANTS,
    COMMUNE_BOXES,
    GEO,
    LABELS,
    LANDED_FILES,
    POI,
)

# The test origin: a grid cell corner inside the valid area. Test positions are offsets from it.
EAST, NORTH = 300_000.0, 6_300_000.0

SUNDAY = date(2024, 12, 29)
MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)
WEDNESDAY = date(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STORED_COLUMNS = {
    **{
        feed.table: feed.columns
        for feed in (GEO, LABELS, POI, LANDED_FILES, COMMUNE_BOXES, AUDIENCE_GRANTS)
    },
    "geo_drift": {
        "seq": "bigint",
        "id": "string",
        "comuna": "string",
        "latitud": "string",
        "longitud": "string",
        "feed_date": "date",
        "device note": "string",
    },
}


def make_location_row(
    seq: int,
    customer_id: str | None,
    x: float,
    y: float,
    feed_date: date = MONDAY,
    comuna: str | None = "c1",
) -> tuple:
    """Build a raw location row, offset `x` and `y` metres from the test origin."""
    return seq, customer_id, comuna, EAST + x, NORTH + y, feed_date, 1


def label(
    seq: int, customer_id: str | None, event: int | None, feed_date: date = MONDAY
) -> tuple:
    """Build a raw label row."""
    return seq, customer_id, event, feed_date, 2


def make_points_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame from rows that start with id, east and north."""
    schema = ", ".join(
        filter(None, ["id string, east double, north double", extra_schema])
    )
    return literal_table(spark, rows, schema).repartition(3)


def positions_to_df(
    spark: SparkSession, points: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Convert a mapping of ID to position into a DataFrame using `make_points_df`."""
    return make_points_df(
        spark, [(point_id, *position) for point_id, position in points.items()]
    )


def write_parquet_file(
    folder: Path | str, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> str:
    """Add one Parquet file to a directory and return the directory path."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(folder) / f"part-{uuid.uuid4().hex}.parquet")
    return str(folder)


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each table as a subdirectory of `folder` containing two Parquet files."""
    for name, rows in tables.items():
        for file_rows in (rows[::2], rows[1::2]):
            write_parquet_file(
                folder / f"{name}.parquet", _STORED_COLUMNS[name], file_rows
            )
    return str(folder)


def parquet_files(folder: Path | str) -> dict[str, int]:
    """Map each Parquet file under `folder` to its modification time, so tests can check it was not rewritten."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }
