"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds a group's values in the memory of a single task. This module uses iterative histogram
refinement instead: count values per coarse bucket, find the bucket containing each target rank, and repeat within it
using finer buckets. A task only needs a group's bucket counts, never all of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.operators.frames import explode_rows
from nearcell.operators.skew import broadcast_if_small

# Bucket widths for coordinates in metres: about 20,000 coarse buckets span the valid area, each with about as many fine ones.
COORDINATE_BUCKET_WIDTHS = (256.0, 1 / 64)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    widths: Sequence[float] = COORDINATE_BUCKET_WIDTHS,
) -> DataFrame:
    """Return one row per group with a column for each named quantile, linearly interpolated between adjacent values.

    Keys must be non-null, values must be finite, and `widths` must be decreasing powers of two. `df` is scanned
    `len(widths) + 1` times, so it should be cheap to read.
    """
    buckets = [F.floor(F.col(value_column) / width) for width in widths] + [
        F.col(value_column)
    ]
    histogram = _build_histogram(df, keys, buckets[0])
    fractional_rank = F.col("share") * (F.col("total") - 1)
    target_ranks = (
        histogram.withColumn("total", F.sum("rows").over(Window.partitionBy(*keys)))
        .select("*", explode_rows(["quantile", "share"], quantiles.items()))
        .withColumn("fraction", fractional_rank - F.floor(fractional_rank))
        .withColumn(
            "rank",
            F.explode(
                F.array_distinct(
                    F.array(F.floor(fractional_rank), F.ceil(fractional_rank))
                )
            ),
        )
    )
    target_ranks = _select_rank_bucket(target_ranks, keys)
    for coarse_bucket, fine_bucket in pairwise(buckets):
        target_buckets = broadcast_if_small(
            target_ranks.withColumnRenamed("bucket", "outer")
        )
        candidates = df.withColumn("outer", coarse_bucket).join(
            target_buckets, [*keys, "outer"], "left_semi"
        )
        histogram = _build_histogram(candidates, [*keys, "outer"], fine_bucket)
        target_ranks = _select_rank_bucket(
            histogram.join(target_buckets, [*keys, "outer"]), keys
        )

    def interpolate_quantile(name: str) -> Column:
        rank_value = F.when(F.col("quantile") == name, F.col("bucket"))
        fraction = F.max(F.when(F.col("quantile") == name, F.col("fraction")))
        return (
            F.min(rank_value) + (F.max(rank_value) - F.min(rank_value)) * fraction
        ).alias(name)

    return target_ranks.groupBy(*keys).agg(*map(interpolate_quantile, quantiles))


def _build_histogram(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Count `rows` per group and bucket, with the cumulative count of the preceding buckets as `before`."""
    counts = df.groupBy(*keys, bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    return counts.withColumn(
        "before",
        F.sum("rows").over(Window.partitionBy(*keys).orderBy("bucket")) - F.col("rows"),
    )


def _select_rank_bucket(target_ranks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each zero-based `rank`, and make the rank relative to the start of that bucket."""
    relative_rank = F.col("rank") - F.col("before")
    matching_buckets = target_ranks.filter(
        (relative_rank >= 0) & (relative_rank < F.col("rows"))
    )
    return matching_buckets.select(
        *keys, "quantile", "fraction", "bucket", relative_rank.alias("rank")
    )
