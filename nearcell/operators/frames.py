"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearcell.functions.dates import iso_week
from nearcell.functions.digests import pack_string, unpacked

# Pass this as `by` to process each feed date separately.
DAY_KEY = ("feed_date",)

CUSTOMER_DAY_KEY = ("id", *DAY_KEY)


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for Spark's parser."""
    return f"`{name.replace('`', '``')}`"


def transform_with_packed_strings(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `pack_string` to string columns not in `keep`, run a transform that shuffles, then unpack them.

    The transform may group by packed columns but must not sort by them.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    result = transform(
        df.withColumns({name: pack_string(quoted(name)) for name in string_columns})
    )
    return result.withColumns({name: unpacked(quoted(name)) for name in string_columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a tag column that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(column), "*") for tag, df in dfs.items()
    )


def explode_rows(names: Sequence[str], rows: Iterable[Sequence]) -> Column:
    """Explode each input row into the given rows of literals or columns."""
    structs = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    )
    return F.inline(F.array(*structs))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike `createDataFrame` on a list, reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def filter_by_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the rows whose `feed_date` is in `dates`."""
    return df.where(F.col("feed_date").isin(list(dates)))


def with_week(df: DataFrame) -> DataFrame:
    """Add `week`, the ISO week of `feed_date`."""
    return df.withColumn("week", iso_week("feed_date"))


def collect_feed_dates(*dfs: DataFrame) -> list[date]:
    """Collect the sorted, distinct feed dates of all inputs. With one row per date, this is safe at any input size."""
    dates = union_all(df.select("feed_date") for df in dfs).distinct()
    return sorted(row.feed_date for row in dates.collect())


def most_frequent(df: DataFrame, column: str, top: int = 1) -> list:
    """Return the `top` most frequent non-null values of a column, breaking ties by smallest value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return [row[column] for row in counts.orderBy(F.desc("count"), column).take(top)]
