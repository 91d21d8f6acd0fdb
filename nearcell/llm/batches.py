"""Helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BATCH_ROWS = 10_000


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    """Where consecutive items of these lengths begin, and last where they end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def split_batch(
    batch: pa.RecordBatch, weights: Sequence[int] | pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that weigh about `limit` together. A heavier row is not cut.

    Afterwards the memory that the work on them took goes back to the system, as the process will serve other tasks.
    """
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    for start, end in pairwise([*firsts, len(batch)]):
        yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def concatenate_runs(
    lists: pa.ListArray, run_lengths: Sequence[int] | np.ndarray | pa.Array
) -> pa.ListArray:
    """Join each run of consecutive lists into one list, without copying the values."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(run_lengths)), lists.values
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator]]:
    """Each value of some integer keys that sorted batches hold, with a stream of the slices that have it."""

    def runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            values = np.column_stack([batch[key].to_numpy() for key in keys])
            changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *changes, len(batch)]):
                yield tuple(values[start].tolist()), batch.slice(start, end - start)

    return (
        (key, map(itemgetter(1), parts))
        for key, parts in groupby(runs(), itemgetter(0))
    )


def map_groups(
    table: DataFrame,
    keys: Sequence[str],
    function: Callable[[tuple, pa.Table], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Turn each group, which the caller keeps bounded, into rows. It is `applyInArrow` for very many tiny groups."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for key, parts in group_batches_by_key(batches, keys)
            for row in function(key, pa.Table.from_batches(parts))
        )
        while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=fields
            )

    return (
        table.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)
    )
