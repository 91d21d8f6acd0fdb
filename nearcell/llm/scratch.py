"""Materialize intermediate DataFrames as Parquet on shared storage.

Unlike checkpoints, these tables are compressed and support column pruning.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.operators.frames import literal_table
from nearcell.operators.skew import estimate_hash_row_bytes
from nearcell.sources.files import Folder
from nearcell.sources.workspace import new_scratch_path, get_scratch_dir

# Maximum size of a broadcast lookup table per executor. Tasks also need memory for large batches of text.
LOOKUP_BYTES = 32 << 20

# Spark config overrides applied only while a table is being written.
_WRITE_SETTINGS = {
    # Shuffle files are not reused once the table is written, so they can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch of text sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# `monotonically_increasing_id` uses this many low bits for the row number and the upper bits for the partition ID.
_ROW_BITS = 33


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and read it back. The files persist after the operator returns."""
    return _write(df, new_scratch_path(df.sparkSession, "table"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most `LOOKUP_BYTES`.

    Larger tables use a sort-merge join. Because the table comes directly from a scan, adaptive query execution can
    split skewed partitions on the other side of the join.
    """
    size_bytes = df.agg(F.sum(estimate_hash_row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= LOOKUP_BYTES else df.hint("merge")


class ScratchStorage:
    """Context manager that stores an operator's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_scratch_dir(spark))
        self._name = f"scratch-{uuid.uuid4().hex}"
        self._shared.claim(self._name)

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *_) -> None:
        self._shared.remove_if_claimed(self._name)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a temporary table and read it back."""
        return _write(df, f"{self._shared.path}/{self._name}/{uuid.uuid4().hex}")

    def ranked(self, df: DataFrame, id_col: str, *order: str) -> DataFrame:
        """Sort by `order`, add increasing IDs that may have gaps, and materialize the result.

        Only identical rows may tie in the sort order.
        """
        return self.store(
            df.orderBy(*order).withColumn(id_col, F.monotonically_increasing_id())
        )

    def numbered(
        self, df: DataFrame, id_col: str, *order: str
    ) -> tuple[DataFrame, int]:
        """Like `ranked`, but assign consecutive zero-based IDs and also return the row count."""
        ranked_df = self.ranked(df, id_col, *order).withColumn(
            "_part", F.shiftright(id_col, _ROW_BITS)
        )
        partition_sizes = sorted(ranked_df.groupBy("_part").count().collect())
        offsets = list(accumulate((size for _, size in partition_sizes), initial=0))
        shifts = [
            (part_id, offset - (part_id << _ROW_BITS))
            for (part_id, _), offset in zip(partition_sizes, offsets)
        ]
        shifts_df = F.broadcast(
            literal_table(df.sparkSession, shifts, "_part long, _shift long")
        )
        row_index = (F.col(id_col) + F.col("_shift")).alias(id_col)
        return (
            ranked_df.join(shifts_df, "_part").select(*df.columns, row_index),
            offsets[-1],
        )


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    original_conf = {key: spark.conf.get(key) for key in _WRITE_SETTINGS}
    try:
        for setting in _WRITE_SETTINGS.items():
            spark.conf.set(*setting)
        df.write.parquet(path, compression="zstd")
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)
    return spark.read.schema(df.schema).parquet(path)
