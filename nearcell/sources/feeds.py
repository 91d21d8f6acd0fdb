"""Declared schemas of the input feeds, and readers that enforce them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from nearcell.operators.frames import quoted
from nearcell.sources.files import build_exact_glob

# A `maxFileAge` large enough that a stream never evicts entries from its record of seen files.
UNBOUNDED_DAYS = 36_500

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# For each declared type, the stored types that a validated read casts instead of rejecting.
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float"),
}

# Spark reads a column missing from a file as null unless the schema gives it a default. No source sends these sentinel
# values, so as defaults they distinguish missing columns from nulls in every file, on whichever executor reads it.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd absent column'",
    "int": "-9223372036854775801L",
    "bigint": "-9223372036854775801L",
    "double": "-1.7976931348E308D",
    "date": "DATE '1701-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1701-02-03 04:05:06'",
}

_FILE_ERROR_PATTERN = re.compile(
    r"(?:a column is missing in|Encountered error while reading file) (\w+:/\S+?)\.?\s"
)


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


class ColumnCheck(NamedTuple):
    """The expected and actual type of one column. A type is None if the column is absent from that schema."""

    name: str
    expected_type: str | None
    actual_type: str | None

    @property
    def status(self) -> str:
        """One of "missing", "extra", "mistyped" or "ok"."""
        if self.actual_type is None:
            return "missing"
        if self.expected_type is None:
            return "extra"
        return "ok" if self.expected_type == self.actual_type else "mistyped"


@dataclass(frozen=True, eq=False)
class Feed:
    """The definition of an input table.

    `name` is its directory in a landing zone or lake, and `table` is its name in a data directory and in SQL.
    `key_fields` are the source-provided columns that the data quality checks monitor. `key` names the entity key
    column, `order` the delivery sequence column, and `day` the date column.
    """

    name: str
    table: str
    columns: Mapping[str, str]
    key_fields: tuple[str, ...] = ()
    key: str = "id"
    order: str = "seq"
    day: str = "feed_date"
    optional: tuple[str, ...] = ()
    dated_by_folder: bool = False

    @staticmethod
    def discover(
        spark: SparkSession, name: str, path: str, key: str, order: str, day: str
    ) -> Feed:
        """Infer a feed from the merged schema of its files. Each must have the `key`, `order` and `day` columns."""
        columns = dict(spark.read.option("mergeSchema", True).parquet(path).dtypes)
        if missing := [column for column in (key, order, day) if column not in columns]:
            raise SchemaError(f"feed {name}: there is no column {', '.join(missing)}")
        if columns[day] != "date" or (day != "feed_date" and "feed_date" in columns):
            raise SchemaError(
                f"feed {name}: {day} must be a date, and no other column may be called feed_date"
            )
        optional = tuple(
            column for column in columns if column not in (key, order, day)
        )
        return Feed(name, name, columns, (key, order), key, order, day, optional)

    def plain(self) -> Feed:
        """Return the feed in its source export format: key fields only, in `date=YYYY-MM-DD` partitions."""
        columns = {name: self.columns[name] for name in self.key_fields} | {
            "date": "date"
        }
        return replace(self, columns=columns, day="date", dated_by_folder=True)

    @property
    def required(self) -> list[str]:
        """The columns that every landed row must have."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def required_in_files(self) -> list[str]:
        """The `required` columns that are not derived from the partition path."""
        return [
            name
            for name in self.required
            if name != self.day or not self.dated_by_folder
        ]

    @property
    def ddl(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    @property
    def dated_ddl(self) -> str:
        """The DDL schema used in the lake, which always includes `feed_date`."""
        return (
            self.ddl if "feed_date" in self.columns else f"{self.ddl}, feed_date date"
        )

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory within a data directory."""
        return f"{self.table}.parquet"

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.file_name}"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir` with the declared schema."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file, directory or glob with the declared schema."""
        return spark.read.schema(self.ddl).parquet(path)

    def read_checked(self, spark: SparkSession, path: str) -> DataFrame:
        """Read with the schema inferred from one file, `conform` the result, and validate every file's key fields."""
        source_df = spark.read.parquet(path)
        conformed_df = self.conform(source_df)
        actual_types = {
            name: actual
            for name, _, actual in self.compare(source_df.schema)
            if name in self.key_fields
        }
        replace(self, columns=actual_types).check_files(spark, [path], self.key_fields)
        return conformed_df

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, normalize their names and numeric types, and validate the key fields.

        The delivery columns are optional, so a plain export of the key fields is accepted too.
        """
        present = [
            check
            for check in self.compare(df.schema)
            if check.expected_type and check.actual_type
        ]
        dtypes = {
            name: dst if src in _COMPATIBLE_TYPES.get(dst, ()) else src
            for name, dst, src in present
        }
        conformed_df = df.select(
            *(F.col(name).cast(dtype).alias(name) for name, dtype in dtypes.items())
        )
        self.require(conformed_df.schema, self.key_fields)
        return conformed_df

    def stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        max_age_days: int = UNBOUNDED_DAYS,
    ) -> DataFrame:
        """Stream the files in a directory or matching a glob, using the declared schema.

        A file with a missing or mistyped required column fails its micro-batch. Files modified more than
        `max_age_days` before the newest file are skipped and no longer tracked.
        """
        reader = spark.readStream.schema(self.reading_schema(self.required)).option(
            "maxFileAge", f"{max_age_days}d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        error = F.raise_error(
            F.format_string("a column is missing in %s ", "_metadata.file_path")
        ).cast("boolean")
        return self.as_declared(
            reader.parquet(path).filter(
                F.when(self._lacks(self.required), error).otherwise(True)
            )
        )

    def check_files(
        self, spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
    ) -> None:
        """Raise `SchemaError` unless every file under `paths` has `columns` with the expected types.

        The scan runs as a single job, and Parquet footer statistics let Spark skip the rows of valid files.
        """
        reader = spark.read.schema(self.reading_schema(columns)).option(
            "recursiveFileLookup", True
        )
        flagged_files_df = (
            reader.parquet(*paths)
            .filter(self._lacks(columns))
            .select("_metadata.file_path")
            .distinct()
        )
        with self.explaining_faults(spark, columns):
            for row in flagged_files_df.toLocalIterator():
                self._require_file(spark, row.file_path, columns)

    @contextmanager
    def explaining_faults(
        self, spark: SparkSession, columns: Sequence[str]
    ) -> Iterator[None]:
        """Convert a file read failure to a `SchemaError` if it was caused by a schema mismatch."""
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            if file_match := _FILE_ERROR_PATTERN.search(str(error)):
                self._require_file(spark, file_match[1], columns)
            raise

    def reading_schema(self, sentinel_columns: Sequence[str] = ()) -> StructType:
        """Return the declared schema with int widened to bigint and missing-column defaults on `sentinel_columns`."""
        schema = StructType.fromDDL(self.ddl)
        for field, dtype in zip(schema, self.columns.values(), strict=True):
            if dtype == "int":
                field.dataType = LongType()
            if field.name in sentinel_columns and dtype in _MISSING_COLUMN_SENTINELS:
                field.metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]}
        return schema

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Cast a DataFrame read with `reading_schema` back to the declared types and strip the sentinel metadata."""
        columns = {
            name: F.col(quoted(name)).cast(self.columns.get(name, dtype))
            for name, dtype in df.dtypes
        }
        return df.select(
            *(
                column.alias(name, metadata={"feed": self.name})
                for name, column in columns.items()
            )
        )

    def compare(self, schema: StructType) -> list[ColumnCheck]:
        """Compare `schema` with the declared schema column by column, ignoring name case, order and nullability."""
        actual = {field.name.lower(): field.dataType.simpleString() for field in schema}
        declared = [
            ColumnCheck(name, dtype, actual.pop(name.lower(), None))
            for name, dtype in self.columns.items()
        ]
        return declared + [
            ColumnCheck(name, None, dtype) for name, dtype in actual.items()
        ]

    def require(
        self,
        schema: StructType,
        columns: Sequence[str] | None = None,
        of_any_type: Sequence[str] = (),
    ) -> None:
        """Raise `SchemaError` unless `columns` (default: all declared columns) are present with the declared types.

        Columns in `of_any_type` are checked for presence only.
        """
        required = self.columns if columns is None else columns
        errors = [
            f"{check.name} should be {check.expected_type} but is {check.actual_type or 'missing'}"
            for check in self.compare(schema)
            if (check.name in required and check.status != "ok")
            or (check.name in of_any_type and check.status == "missing")
        ]
        if errors:
            raise SchemaError(f"feed {self.name}: {'; '.join(errors)}")

    def _lacks(self, columns: Sequence[str]) -> Column:
        sentinels = {
            name: _MISSING_COLUMN_SENTINELS[self.columns[name]]
            for name in columns
            if self.columns[name] in _MISSING_COLUMN_SENTINELS
        }
        return reduce(
            or_,
            (F.col(quoted(name)) == F.expr(value) for name, value in sentinels.items()),
            F.lit(False),
        )

    def _require_file(
        self, spark: SparkSession, uri: str, columns: Sequence[str]
    ) -> None:
        file_schema = spark.read.parquet(build_exact_glob(unquote(uri))).schema
        castable = [
            name
            for name, dst, src in self.compare(file_schema)
            if src in _COMPATIBLE_TYPES.get(dst, ())
        ]
        try:
            self.require(
                file_schema, [name for name in columns if name not in castable]
            )
        except SchemaError as error:
            raise SchemaError(f"{error}, in {uri}") from None


_LOCATION_COLUMNS = {
    "id": "string",
    "comuna": "string",
    "latitud": "double",
    "longitud": "double",
}
_LABEL_COLUMNS = {"id": "string", "event": "int"}
_DELIVERY_COLUMNS = {"feed_date": "date", "file_id": "bigint"}

GEO = Feed(
    "geo",
    "geo_data",
    {"seq": "bigint", **_LOCATION_COLUMNS, **_DELIVERY_COLUMNS},
    tuple(_LOCATION_COLUMNS),
)
LABELS = Feed(
    "labels",
    "labels_data",
    {"seq": "bigint", **_LABEL_COLUMNS, **_DELIVERY_COLUMNS},
    tuple(_LABEL_COLUMNS),
)
DAILY_FEEDS = (GEO, LABELS)

# A second location feed. It declares the same schema as GEO, but its files have drifted from it.
GEO_DRIFT = Feed("geo_drift", "geo_drift", GEO.columns, GEO.key_fields)

POI = Feed(
    "poi",
    "poi_data",
    {
        "seq": "bigint",
        **_LOCATION_COLUMNS,
        "event": "int",
        "poi_name": "string",
        "feed_date": "date",
    },
    tuple(_LOCATION_COLUMNS),
)
LANDED_FILES = Feed(
    "landed_files",
    "landed_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "feed_date": "date",
        "file_path": "string",
        "landed_at": "timestamp_ntz",
    },
)
LAKE_FEEDS = (*DAILY_FEEDS, POI, LANDED_FILES)

COMMUNE_BOXES = Feed(
    "commune_boxes",
    "commune_boxes",
    {
        "comuna": "string",
        "min_lat": "double",
        "max_lat": "double",
        "min_lon": "double",
        "max_lon": "double",
    },
)
AUDIENCE_GRANTS = Feed(
    "audience_grants",
    "audience_grants",
    {
        "audience": "string",
        "comuna": "string",
        "show_id": "boolean",
        "show_position": "boolean",
    },
)
