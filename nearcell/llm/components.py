"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each node's minimum neighbour is computed with a partial aggregation and joined back to its edges, so the edges of a
high-degree node in a large component are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcell.llm.scratch import ScratchStorage, broadcast_if_small


def find_connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the smallest reachable node ID.

    `edges` must have two integer columns. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    The smallest node of each component is omitted from the result.
    """
    valid_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = valid_edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    edges = scratch.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_large_star(edges, scratch))
        edges = scratch.store(_small_star(edges, scratch))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _find_min_neighbours(edges, scratch).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, scratch), "high")
    leaf = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(leaf.alias("high"), F.col("smallest").alias("low")).distinct()


def _find_min_neighbours(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    return broadcast_if_small(
        scratch.store(edges.groupBy("high").agg(F.min("low").alias("smallest")))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
