"""Repartitioning, clustering and compression strategies for output files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from nearcell.functions.geometry import z_order
from nearcell.operators.frames import transform_with_packed_strings

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]
"""A pre-write transform that takes a DataFrame and the table's partition columns."""


def create_zstd_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer. Rows are mostly hex digits, which zstd halves and Spark's default codec does not."""
    return rows.write.option("compression", "zstd")


def as_computed(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Skip the shuffle, for rows that belong to one table partition or are already partitioned accordingly."""
    return rows


def balanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance into few, evenly sized files. Adaptive execution coalesces small partitions and splits large ones."""
    return transform_with_packed_strings(
        rows, lambda df: df.hint("rebalance", *partition_by), keep=partition_by
    )


def one_file_per_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition to one file per table partition, parallelizing file opens for summaries with many tiny partitions."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def clustered_by(*order: Column | str) -> Layout:
    """Return a layout that range-partitions and sorts by `order`, so Parquet statistics enable data skipping."""

    def layout(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return rows.repartitionByRange(*partition_by, *order).sortWithinPartitions(
            *partition_by, *order
        )

    return layout


def clustered_by_position(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster points by Z-order, then by id so that a hotspot at one position can still span many files."""
    z_order_df = rows.withColumn("_curve", z_order("east", "north"))
    return clustered_by("_curve", "id")(z_order_df, partition_by).drop("_curve")
