"""Build a distributed suffix array over integer sequences and find repeats using longest common prefix (LCP) intervals.

Each input row has a unique `sequence` ID and a `symbols` array. A suffix is earlier than another if its
(`sequence`, `position`) is smaller. Suffixes never cross sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.llm.batches import map_groups
from nearcell.llm.scratch import ScratchStorage
from nearcell.operators.frames import union_all

# Number of consecutive suffixes per block, and number of blocks merged into one at the next level.
BLOCK_SUFFIXES = 4096
_FAN_IN = 64

_SUFFIX_KEY = ("sequence", "position")


def find_longest_earlier_matches(
    sequences: DataFrame, scratch: ScratchStorage, block: int = BLOCK_SUFFIXES
) -> DataFrame:
    """For each suffix that shares a prefix with an earlier suffix, return the `length` of the longest such prefix.

    Suffixes with a common prefix of d symbols form an LCP interval, and the result is the depth of the innermost
    interval containing an earlier suffix. Blocks of the suffix array are scanned independently. When an interval
    crosses a block boundary, only its earliest suffix is passed to the next level, so intervals can be any size.
    """
    suffix_array_df, num_suffixes = build_suffix_array(sequences, scratch)
    pending_df = with_common_prefix_lengths(suffix_array_df, sequences).withColumn(
        "length", F.lit(0)
    )
    schema = "index long, sequence long, position int, common int, length int, settled boolean"
    finished_dfs = []
    while True:
        blocks_df = pending_df.withColumn("block", F.expr(f"index div {block}"))
        scanned_df = scratch.store(
            map_groups(blocks_df, ["block"], _scan_block, schema)
        )
        if block >= num_suffixes:
            return (
                union_all([*finished_dfs, scanned_df])
                .filter(F.col("length") > 0)
                .select(*_SUFFIX_KEY, "length")
            )
        finished_dfs.append(scanned_df.filter("settled"))
        pending_df = scanned_df.filter(~F.col("settled"))
        block = block * _FAN_IN


def build_suffix_array(
    sequences: DataFrame, scratch: ScratchStorage
) -> tuple[DataFrame, int]:
    """Return all suffixes with their sorted `index`, and the suffix count. Equal suffixes are ordered earliest first.

    Uses prefix doubling with discarding. Element k of a suffix's `ranks` is the rank of its first 2**k symbols among
    suffixes that tied on the first half. A suffix is no longer ranked once it is unique or exhausted, and a sequence
    is finished once it has no tied suffixes. Identical prefixes are aggregated before sorting.
    """
    symbols = F.col("symbols")
    position = F.col("position")
    active_df = sequences.select(
        "*", F.posexplode(symbols).alias("position", "symbol")
    ).select(
        *_SUFFIX_KEY,
        (F.size(symbols) - position).alias("remaining"),
        F.get(symbols, position - 1).alias("before"),
        F.array("symbol").alias("ranks"),
        F.lit(True).alias("tied"),
    )
    sequence_window = Window.partitionBy("sequence")
    finished_dfs = []
    for prefix_length in (2**level for level in count()):
        second_half = F.coalesce(
            F.lead("ranks", prefix_length).over(sequence_window.orderBy(position)),
            F.array(),
        )
        needs_rank = F.col("tied") & (F.col("remaining") >= prefix_length)
        paired_df = active_df.withColumn(
            "halves", F.when(needs_rank, F.concat(F.slice("ranks", -1, 1), second_half))
        )
        paired_df = scratch.store(
            paired_df.withColumn("busy", F.max(needs_rank).over(sequence_window)).drop(
                "tied"
            )
        )
        finished_dfs.append(paired_df.filter(~F.col("busy")))
        tied_df = paired_df.filter(F.col("halves").isNotNull())
        if tied_df.isEmpty():
            break
        ranked_df = tied_df.join(
            scratch.ranked(tied_df.groupBy("halves").count(), "rank", "halves"),
            "halves",
        ).withColumns(
            {
                "ranks": F.array_append("ranks", F.col("rank")),
                "tied": F.col("count") > 1,
            }
        )
        resolved_df = paired_df.filter(
            F.col("busy") & F.col("halves").isNull()
        ).withColumn("tied", F.lit(False))
        active_df = union_all(
            df.select(active_df.columns) for df in (ranked_df, resolved_df)
        )
    return scratch.numbered(
        union_all(finished_dfs).drop("halves", "busy"), "index", "ranks", *_SUFFIX_KEY
    )


def with_common_prefix_lengths(
    suffix_array_df: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Return each suffix with its `index` and `common`, the LCP length with its predecessor in the suffix array.

    If both suffixes are preceded by the same symbol, the LCP is one less than that of the suffix one position back.
    Only the remaining (irreducible) pairs are compared, up to a bound derived from their ranks, for a total of
    O(n log n) symbol comparisons (Kärkkäinen et al., 2009).
    """
    predecessors_df = suffix_array_df.select(
        (F.col("index") + 1).alias("index"),
        F.struct(*suffix_array_df.columns).alias("other"),
    )
    rank_bound = (
        F.floor(F.pow(2.0, _common_prefix_length("ranks", "other.ranks") - 1)) * 2
    )
    lcp_bound = (
        F.when(F.col("other").isNull(), 0)
        .otherwise(F.least(rank_bound, "remaining", "other.remaining"))
        .cast("int")
    )
    is_reducible = F.coalesce(F.col("before") == F.col("other.before"), F.lit(False))
    pairs_df = suffix_array_df.join(predecessors_df, "index", "left").select(
        "index",
        *_SUFFIX_KEY,
        F.coalesce("other.sequence", "sequence").alias("other_sequence"),
        F.coalesce("other.position", "position").alias("other_position"),
        F.when(~is_reducible, lcp_bound).alias("bound"),
    )

    def with_prefix(df: DataFrame, side: str) -> DataFrame:
        joined_df = df.join(
            sequences.select(F.col("sequence").alias(f"{side}sequence"), "symbols"),
            f"{side}sequence",
        )
        prefix = F.slice("symbols", F.col(f"{side}position") + 1, F.col("bound"))
        return joined_df.withColumn(f"{side}prefix", prefix).drop("symbols")

    match_end = F.col("position") + _common_prefix_length("prefix", "other_prefix")
    compared_df = with_prefix(with_prefix(pairs_df, "other_"), "").select(
        "index", *_SUFFIX_KEY, match_end.alias("end")
    )
    filled_end = F.last("end", ignorenulls=True).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    return compared_df.select(
        "index",
        *_SUFFIX_KEY,
        (filled_end - F.col("position")).cast("int").alias("common"),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the longest common prefix of two array columns."""
    is_equal = F.zip_with(
        left_col, right_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _scan_block(_: tuple, block: pa.Table) -> Iterator[tuple]:
    """Find each suffix's longest earlier match in a block, marking it `settled` if no outside match can be longer.

    Other blocks do not need a settled suffix, since its earlier match shares at least as long a prefix with their
    suffixes. For unsettled suffixes, `common` is updated to the LCP length with the previous unsettled suffix.
    """
    block = block.sort_by("index")
    index, sequence, position = (
        block[name].to_pylist() for name in ("index", *_SUFFIX_KEY)
    )
    lcp = block["common"].to_numpy()
    suffixes = list(zip(sequence, position))
    # The last suffix's LCP with the next block is unknown here, so it is never marked as settled.
    next_lcp = np.append(lcp[1:], np.iinfo(lcp.dtype).max)
    preceding_match = _lcp_with_nearest_earlier(suffixes, lcp.tolist())
    following_match = _lcp_with_nearest_earlier(
        suffixes[::-1], next_lcp[::-1].tolist()
    )[::-1]
    match_length = np.maximum.reduce(
        [block["length"].to_numpy(), preceding_match, following_match]
    )
    is_settled = match_length >= np.maximum(
        np.minimum.accumulate(lcp), np.minimum.accumulate(next_lcp[::-1])[::-1]
    )
    unsettled_indices = np.flatnonzero(~is_settled)
    updated_lcp = lcp.copy()
    updated_lcp[unsettled_indices] = np.minimum.reduceat(
        lcp, np.append(0, unsettled_indices[:-1] + 1)
    )
    return zip(
        index,
        sequence,
        position,
        updated_lcp.tolist(),
        match_length.tolist(),
        is_settled.tolist(),
    )


def _lcp_with_nearest_earlier(
    suffixes: Sequence[tuple], adjacent_lcps: Sequence[int]
) -> list[int]:
    """Return each suffix's LCP length with the nearest preceding entry that has a smaller (sequence, position)."""
    match_lengths, stack = [], []
    for suffix, lcp in zip(suffixes, adjacent_lcps):
        while stack and stack[-1][0] > suffix:
            lcp = min(lcp, stack.pop()[1])
        match_lengths.append(lcp if stack else 0)
        stack.append((suffix, lcp))
    return match_lengths
