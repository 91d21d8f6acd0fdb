"""Skew-resistant joins and counts, and size-checked broadcasts.

Adaptive query execution (AQE) splits join partitions by input size. That misses keys with modest input but quadratic
output, such as a dense grid cell. `find_skewed_keys` counts both sides first, and `salted_join` splits the cross
product of each skewed key into bounded-size blocks, each with its own join key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nearcell.sources.workspace import materialize, materialize_with_metrics

# Maximum broadcast size, measured as the size of the hash table on each executor.
BROADCAST_THRESHOLD_BYTES = 128 << 20

# Rows per side in one block, giving about a million comparisons per block.
BLOCK_ROWS = 1024

# Target number of blocks per task, subject to a cap on the number of tasks per stage.
_BLOCKS_PER_TASK = 200
_MAX_TASKS = 100_000

# Approximate number of rows a task sorts in memory, and the number of hash buckets used to detect larger keys.
TASK_ROWS = 250_000
_KEY_GROUPS = 1 << 16


def broadcast_if_small(
    table: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize a flat lookup table and add a broadcast hint if its estimated size is within `max_bytes`.

    Larger tables fall back to a shuffle join. Materializing still matters there: AQE can split a hot key on the
    other side only if this side comes directly from a shuffle, not from an aggregation on the same keys.
    """
    table, (size_bytes,) = materialize_with_metrics(
        table, F.sum(estimate_hash_row_bytes(table))
    )
    return F.broadcast(table) if (size_bytes or 0) <= max_bytes else table


def semi_join(table: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in `lookup`. A small key set is broadcast to avoid shuffling `table`."""
    return table.join(
        broadcast_if_small(lookup.select(*keys).distinct()), list(keys), "left_semi"
    )


def estimate_hash_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a join hash table. Supports numeric, string, binary and numeric array columns."""
    string_sizes = [
        F.octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        8 * (F.array_size(name) + 2)
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    return sum(
        (F.coalesce(size, F.lit(0)) for size in string_sizes + array_sizes),
        F.lit(_fixed_row_bytes(len(table.columns))),
    )


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame | None:
    """Return keys exceeding `block_rows` on either side with `left_rows` and `right_rows`, or None if none do."""
    if left is right:
        key_counts = left.groupBy(*keys).agg(
            F.count("*").alias("left_rows"), F.count("*").alias("right_rows")
        )
    else:
        tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
            right.select(*keys, F.lit(False))
        )
        key_counts = tagged_keys.groupBy(*keys).agg(
            F.count_if("_left").alias("left_rows"),
            F.count_if(~F.col("_left")).alias("right_rows"),
        )
    skewed_keys = materialize(
        key_counts.filter(F.greatest("left_rows", "right_rows") > block_rows)
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
    left_salt: Column,
    right_salt: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Inner-join on `keys`, salting the skewed ones. Returns the same rows as a plain join.

    The sides must share no columns other than the join keys. `skewed_keys` has one row per key, as returned by
    `find_skewed_keys`; its counts may be estimates, since they only control the split. Each salt must be an integer
    that varies within a key, such as a hash of the row's identity, and must be deterministic so that a retried task
    assigns each row to the same block.
    """
    # Force sort-merge joins: Spark's size estimates ignore generated rows, and a broadcast would undo the split.
    if skewed_keys is None:
        return left.join(right.hint("merge"), list(keys))
    salt_counts = {
        f"_{side}_parts": F.greatest(
            F.ceil(F.col(f"{side}_rows") / block_rows), F.lit(1)
        )
        for side in ("left", "right")
    }
    skewed_keys = skewed_keys.withColumns(salt_counts).select(*keys, *salt_counts)
    num_blocks = skewed_keys.agg(
        F.sum(F.col("_left_parts") * F.col("_right_parts"))
    ).first()[0]
    # Set the partition count explicitly, because AQE would coalesce blocks that are small but expensive to join.
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, min(num_blocks // _BLOCKS_PER_TASK, _MAX_TASKS)
    )
    skewed_keys = broadcast_if_small(skewed_keys)

    def salt_and_replicate(
        side: DataFrame, salt: Column, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(f"{name}_parts", F.lit(1))
            for name in (salt_column, other_salt_column)
        )
        replicated = side.join(skewed_keys, list(keys), "left").select(
            *side.columns,
            F.pmod(salt, num_salts).alias(salt_column),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(other_salt_column),
        )
        return replicated.repartition(num_partitions, *keys, "_left", "_right")

    left_salted = salt_and_replicate(left, left_salt, "_left", "_right")
    right_salted = salt_and_replicate(right, right_salt, "_right", "_left")
    return left_salted.join(
        right_salted.hint("merge"), [*keys, "_left", "_right"]
    ).drop("_left", "_right")


def apply_partitioned_by_keys(
    table: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `transform(table)` for a transform whose aggregations and joins all stay within the same keys.

    Rows are repartitioned by key up front, so the transform needs no further shuffle. Keys too large for one task
    skip the repartition, so the transform can partially aggregate them before shuffling.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_GROUPS))
    sizes = table.groupBy(bucket.alias("group")).count()
    row_count, skewed_buckets = sizes.agg(
        F.sum("count"), F.collect_list(F.when(sizes["count"] > TASK_ROWS, sizes.group))
    ).first()
    shuffle_partitions = int(
        table.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, min((row_count or 0) // TASK_ROWS, _MAX_TASKS)
    )
    non_skewed = transform(
        table.filter(~bucket.isin(skewed_buckets)).repartition(num_partitions, *keys)
    )
    return (
        non_skewed.union(transform(table.filter(bucket.isin(skewed_buckets))))
        if skewed_buckets
        else non_skewed
    )


def with_running_counts(
    table: DataFrame,
    keys: Sequence[str],
    order: Column,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add a column per condition counting the preceding rows with the same keys that satisfy it.

    `order` must have no ties. A plain window would put an entire key in one task, so this range-partitions the rows,
    counts within each partition, and adds the totals of the preceding partitions.
    """
    partition_keys = [*keys, "_stretch"]
    flagged = table.withColumns(
        {name: condition.cast("long") for name, condition in conditions.items()}
    )
    partitioned = materialize(
        flagged.repartitionByRange(*keys, order).withColumn(
            "_stretch", F.spark_partition_id()
        )
    )

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - F.col(name)

    offset_window = Window.partitionBy(*keys).orderBy("_stretch")
    local_window = Window.partitionBy(*partition_keys).orderBy(order)
    totals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in conditions)
    )
    offsets = totals.select(
        *partition_keys,
        *(sum_preceding(name, offset_window).alias(f"_{name}") for name in conditions),
    )
    counts = {
        name: F.col(f"_{name}") + sum_preceding(name, local_window)
        for name in conditions
    }
    return (
        partitioned.join(broadcast_if_small(offsets), partition_keys)
        .withColumns(counts)
        .select(*flagged.columns)
    )


def _fixed_row_bytes(columns: int) -> int:
    """Return a hash table row's fixed size: one word per column, one for null flags and five for the index."""
    return 8 * (columns + 6)
