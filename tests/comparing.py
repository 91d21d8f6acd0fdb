"""Helpers for comparing a Spark result with a DuckDB query or with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the same schema and rows as the DuckDB query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types, strict=True)
        ]
        expected_rows = expected.fetchall()
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_rows(df, expected_rows)
    return len(expected_rows)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order affects rounding."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for have, want in zip(actual_rows, expected_rows, strict=True):
        assert len(have) == len(want) and all(
            map(_values_match, have, want)
        ), f"{have} != {want}"


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error cannot reorder rows that differ in them."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), 0.0 if math.isnan(value) else value) for value in doubles
    ]


def _values_match(have: object, want: object) -> bool:
    if isinstance(have, float) and isinstance(want, float):
        return math.isclose(have, want, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(have) and math.isnan(want)
        )
    return have == want


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    execution = df._jdf.queryExecution()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]
