"""Connected components of an edge list of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcell.sources.workspace import materialize

# Number of Arrow batches a task contracts at a time: half a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 50


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each `node` with `component`, the smallest node in its connected component.

    Edges are undirected, with string columns `src` and `dst` and a numeric locality key `place`, such as `z_order`,
    that is similar for nearby edges. `place` only affects performance.

    Each iteration sorts the edges and contracts the components of each bounded chunk to their smallest node, the root.
    A node with several roots links them, and these links form the much smaller edge list of the next iteration. The
    iteration count is not proportional to path length, and no task has to hold an entire component.
    """
    contractions = []
    # Sorting by node on alternate iterations shortens paths that follow node order but have poor spatial locality.
    for sort_columns in cycle([("place", "src", "dst"), ("src", "dst")]):
        sorted_edges = (
            edges.select("src", "dst", "place")
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        local_roots = sorted_edges.mapInArrow(
            _make_contraction_udf(batches_per_chunk),
            "node string, root string, place long",
        )
        # A node occurs once per chunk, so window partitions stay small even for high-degree nodes.
        local_roots = materialize(
            local_roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        contractions.append(local_roots.select("node", "component").distinct())
        links = local_roots.filter(F.col("root") != F.col("component"))
        if links.isEmpty():
            break
        edges = links.groupBy(
            F.col("component").alias("src"), F.col("root").alias("dst")
        ).agg(F.min("place").alias("place"))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        merged = contraction.join(
            materialize(labels).toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _make_contraction_udf(
    batches_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function. Closures are serialized by value, so executors need not import this package."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.chunked_array(
                [batch[column] for column in ("src", "dst") for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while not np.array_equal(root[src], root[dst]):
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]
            locality_keys = np.empty(len(nodes), np.int64)
            locality_keys[src] = locality_keys[dst] = np.concatenate(
                [batch["place"].to_numpy() for batch in chunk]
            )
            yield pa.record_batch(
                {"node": nodes, "root": nodes.take(root), "place": locality_keys}
            )

    return contract_chunks
