"""Deduplication strategies that keep one complete row per key.

All use aggregations, so partial aggregation before the shuffle makes a heavily skewed key no more expensive than any
other. The `order` columns must be non-null, and rows that tie on them must be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.operators.frames import quoted


def keep_first(
    table: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Return the first row for each key by `order`.

    Defaults to the send order, `seq`. Without that column, rows are ordered by all columns, which is arbitrary but
    deterministic.
    """
    if order is None:
        order = ["seq"] if "seq" in table.columns else table.columns
    return _deduplicate_by_key(table, keys, order, F.min_by)


def keep_latest(
    table: DataFrame, keys: Sequence[str], order: Sequence[str] = ("feed_date", "seq")
) -> DataFrame:
    """Return the last row for each key by `order`.

    The default orders by date first, so a late-arriving row for an earlier date never replaces a newer one.
    """
    return _deduplicate_by_key(table, keys, order, F.max_by)


def keep_most_frequent(
    table: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return each key's most frequent variant of `value_columns`, counting distinct `seq` values.

    Ties go to the lowest `seq`. `variant_rows` counts the selected variant's rows and `valid_rows` all rows of the key.
    """
    variants = table.groupBy(*keys, *value_columns).agg(
        F.count_distinct("seq").alias("variant_rows"), F.min("seq").alias("first_seq")
    )
    sort_key = F.struct(-F.col("variant_rows"), "first_seq")
    return variants.groupBy(*keys).agg(
        *(
            F.min_by(name, sort_key).alias(name)
            for name in (*value_columns, "variant_rows")
        ),
        F.sum("variant_rows").alias("valid_rows"),
    )


def _deduplicate_by_key(
    table: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str, Column], Column],
) -> DataFrame:
    # One aggregate per column, rather than one on a struct, lets Catalyst prune unused columns.
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    aggregates = [
        agg_func(quoted(name), sort_key).alias(name)
        for name in table.columns
        if name not in keys
    ]
    return table.groupBy(*keys).agg(*aggregates) if aggregates else table.distinct()
