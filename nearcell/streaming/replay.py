"""Replay stored feeds as landing files, to backfill a streaming job's tables or to test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.parallel import run_concurrently
from nearcell.sources.layout import create_zstd_writer


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    catch_up: Callable[[], None],
    waves: int = 2,
) -> None:
    """Write each table, unchanged and in `seq` order, to the landing directory given by its key.

    Rows are written in `waves` chunks of roughly equal size, and `catch_up` runs the job to completion after each.
    Late rows have a high `seq`, so they arrive in a later chunk than the rest of their date, as they did originally.
    """
    chunks_by_table = run_concurrently(
        spark, *(partial(_split_by_sequence, table, waves) for table in tables.values())
    )
    for chunks in zip(*chunks_by_table, strict=True):
        writes = zip(chunks, tables, strict=True)
        run_concurrently(
            spark,
            *(
                partial(create_zstd_writer(df).mode("append").parquet, path)
                for df, path in writes
            ),
        )
        catch_up()


def _split_by_sequence(table: DataFrame, waves: int) -> list[DataFrame]:
    """Split a table at approximate quantiles of `seq`. Every row belongs to exactly one chunk."""
    probabilities = [i / waves for i in range(1, waves)]
    bounds = [
        int(bound) for bound in table.approxQuantile("seq", probabilities, 0.01)
    ] or [0] * len(probabilities)
    cumulative_filters = [
        F.lit(False),
        *(F.col("seq") <= bound for bound in bounds),
        F.lit(True),
    ]
    return [
        table.filter(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]
