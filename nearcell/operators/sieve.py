"""Bloom filter pre-filtering for joins and deduplication, so that only candidate rows are shuffled.

The filter allows false positives but no false negatives, and gives the same answer for all rows of a key. Candidates
are then compared on their actual keys, so hash collisions never affect results. Inputs are scanned more than once
and should be materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.operators.frames import quoted
from nearcell.sources.layout import balanced
from nearcell.sources.workspace import materialize, materialize_with_metrics

# Keeps the filter within `skew.BROADCAST_THRESHOLD_BYTES`. Additional keys only raise the false positive rate.
MAX_BLOCKS = 1 << 20

_MIN_BLOCKS = 1 << 12
_KEYS_PER_BLOCK = 8
_WORDS_PER_BLOCK = 4


class BloomFilter:
    """A Bloom filter stored as a size-bounded table of bit masks and applied with a broadcast join."""

    def __init__(self, hashes: DataFrame):
        """Build the filter from `hashes`, a single-column DataFrame with the `xxhash64` of each key."""
        hashes, (key_count,) = materialize_with_metrics(
            hashes.toDF("_hash"), F.count("*")
        )
        self._blocks = min(
            max((key_count or 0) // _KEYS_PER_BLOCK, _MIN_BLOCKS), MAX_BLOCKS
        )
        masks = (F.bit_or(bit).alias(word) for word, bit in _bit_masks().items())
        self._masks = F.broadcast(
            materialize(self._with_block(hashes).groupBy("_block").agg(*masks))
        )

    @staticmethod
    def of(table: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from a table's keys. Probe keys must have the same types and order."""
        return BloomFilter(table.select(_hash(keys)))

    def mark(self, table: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely not in the set."""
        might_contain = reduce(
            and_,
            (F.col(word).bitwiseAND(bit) != 0 for word, bit in _bit_masks().items()),
        )
        with_masks = self._with_block(table.withColumn("_hash", _hash(keys))).join(
            self._masks, "_block", "left"
        )
        return with_masks.select(
            *map(quoted, table.columns),
            F.coalesce(might_contain, F.lit(False)).alias(name),
        )

    def split(
        self, table: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        return _split_by_flag(self.mark(table, keys, "_caught"), "_caught")

    def catch(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self.split(table, keys)[0]

    def _with_block(self, hashed: DataFrame) -> DataFrame:
        return hashed.withColumn(
            "_block", F.shiftrightunsigned("_hash", 6 * _WORDS_PER_BLOCK) % self._blocks
        )


def duplicate_flag_name(keys: Sequence[str]) -> str:
    """Return the name of the flag column that `mark_repeats` adds for `keys`."""
    return "_".join(["_repeats", *keys])


def mark_repeats(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the duplicate flag column if missing. False guarantees a unique key. Only hashes are shuffled."""
    if duplicate_flag_name(keys) in table.columns:
        return table
    counts = table.groupBy(_hash(keys)).count()
    return BloomFilter(counts.filter(F.col("count") > 1).drop("count")).mark(
        table, keys, duplicate_flag_name(keys)
    )


def reduce_duplicates(
    table: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `combine(table)`, shuffling only the rows flagged as possible duplicates.

    `combine` must reduce rows per key and leave rows with a unique key unchanged. The reduced rows are rebalanced on
    `by`. All others stay in their partitions, so a table read from a layout partitioned on `by` can be written with
    the same layout without repartitioning.
    """
    duplicate_rows, unique_rows = _split_by_flag(
        mark_repeats(table, keys), duplicate_flag_name(keys)
    )
    reduced = balanced(combine(duplicate_rows), by)
    return unique_rows.select(*map(quoted, reduced.columns)).union(reduced)


def _split_by_flag(marked: DataFrame, flag_column: str) -> tuple[DataFrame, DataFrame]:
    is_flagged = F.col(quoted(flag_column))
    return marked.filter(is_flagged).drop(flag_column), marked.filter(~is_flagged).drop(
        flag_column
    )


def _hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, keys))


def _bit_masks() -> dict[str, Column]:
    """Return the single-bit mask that `_hash` selects in each word of its block."""
    return {
        f"_word{n}": F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))")
        for n in range(_WORDS_PER_BLOCK)
    }
