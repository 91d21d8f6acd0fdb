"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the resulting centroid pair identifies its cell. A query
probes cells, nearest first, until it has enough candidates, which are then reranked using the original vectors. The
required search depth depends on the data, so it is calibrated against brute-force search.

Entries are partitioned by cell order into shards of bounded size, and large cells span multiple shards. Each query is
routed only to the shards containing its cells. A task keeps one shard in memory and streams queries against it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcell.llm.batches import group_batches_by_key, lengths_to_offsets, split_batch
from nearcell.llm.columns import in_sample
from nearcell.llm.scratch import store

# Approximate sample sizes for fitting the centroids and calibrating the search depth.
TRAINING_VECTORS = 30_000
CALIBRATION_QUERIES = 200

SHARD_ENTRIES = 16_384

# Target number of entries per cell, subject to a limit of `_MAX_CENTROIDS` per codebook.
_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 10
_QUERY_BLOCK_SIZE = 256


@dataclass(frozen=True)
class CoarseQuantizer:
    """Codebooks for both vector halves and the entry count of each cell. Sent to every task (a few MB at most)."""

    codebooks: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell and the cumulative entry count, in ascending order of summed distance.

        The distance for each half is its negated inner product. A min-heap tracks the search frontier over the grid
        formed by the two centroid rankings.
        """
        distances = [
            -(codebook @ half)
            for codebook, half in zip(self.codebooks, np.array_split(query, 2))
        ]
        row_codes, col_codes = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        num_entries = 0
        while frontier:
            _, row, col = heapq.heappop(frontier)
            cell = row_codes[row] * len(col_codes) + col_codes[col]
            if size := self.sizes.item(cell):
                num_entries += size
                yield cell, num_entries
            if col + 1 < len(col_codes):
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[col + 1], row, col + 1)
                )
            if col == 0 and row + 1 < len(row_codes):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )

    def nearest(self, query: np.ndarray, depth: int) -> np.ndarray:
        """Return the nearest cells needed to cover `depth` entries, sorted by cell ID."""
        cells = []
        for cell, num_entries in self.traverse(query):
            cells.append(cell)
            if num_entries >= depth:
                break
        return np.sort(cells).astype(np.int32)


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index over rows of `vec_id` and `embedding`. Queries use the same schema.

    An entry or query is skipped if its ID is null, or if its vector is null, is all zeros, has a null or non-finite
    component, or does not have the most common dimension. Results are deduplicated by ID, keeping the highest score
    for each query and entry ID pair. Other columns are ignored, and empty input produces empty output.
    """

    entries: DataFrame
    cells: CoarseQuantizer
    dimensions: int
    shard_entries: int

    @staticmethod
    def build(
        embeddings: DataFrame,
        training_vectors: int = TRAINING_VECTORS,
        shard_entries: int = SHARD_ENTRIES,
    ) -> MultiIndex:
        """Fit the centroids on a sample of at most twice `training_vectors`, and store every vector with its cell."""
        length_counts = (
            _select_valid_vectors(embeddings)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimensions, num_rows = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = _select_valid_vectors(embeddings).filter(
            F.size("vector") == dimensions
        )
        sample = _to_matrix(
            _sample_vectors(vectors, training_vectors, num_rows)
            .toArrow()["vector"]
            .combine_chunks(),
            dimensions,
        )
        num_centroids = min(
            math.isqrt(num_rows // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS
        )
        codebooks = tuple(
            _fit_centroids(half, num_centroids)
            for half in np.array_split(sample, 2, axis=1)
        )

        def assign_cells(vectors: pa.Array) -> pa.Array:
            row_codes, col_codes = map(
                _assign_centroids,
                np.array_split(_to_matrix(vectors, dimensions), 2, axis=1),
                codebooks,
            )
            return pa.array(row_codes * len(codebooks[1]) + col_codes, pa.int32())

        entries = store(
            vectors.withColumn("cell", F.arrow_udf(assign_cells, "int")("vector"))
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return MultiIndex(
            entries, CoarseQuantizer(codebooks, sizes), dimensions, shard_entries
        )

    def search(self, queries: DataFrame, k: int, depth: int | None) -> DataFrame:
        """Return the `k` nearest neighbours of each query, excluding its own ID.

        Searches at least `depth` entries, or all entries if `depth` is None. The output columns are `query_id`, `rank`
        (one-based), `vec_id` and `score` (the double-precision inner product). Ties are broken by ascending ID.
        """
        return self._search(self._queries(queries), k, depth).drop("cell")

    def depth_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate the depth needed for the target recall@k, using exact search on about `sample_size` queries."""
        queries = self._queries(queries)
        sample = store(_sample_vectors(queries, sample_size, queries.count()))
        ground_truth = dict(
            self._search(sample, k, None)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
            .collect()
        )
        depths = [1]
        for query_id, vector in sample.collect():
            pending_cells = list(ground_truth.get(query_id, []))
            for cell, num_entries in self.cells.traverse(np.array(vector)):
                if not pending_cells:
                    break
                while cell in pending_cells:
                    pending_cells.remove(cell)
                    depths.append(num_entries - self.cells.sizes.item(cell) + 1)
        return int(np.quantile(depths, recall, method="higher"))

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _select_valid_vectors(queries).filter(
            F.size("vector") == self.dimensions
        )

    def _search(self, queries: DataFrame, k: int, depth: int | None) -> DataFrame:
        dimensions = self.dimensions

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_shard_id, shard = None, None
            for (shard_id, is_query), group in group_batches_by_key(
                batches, ["shard", "is_query"]
            ):
                if not is_query:
                    loaded_shard_id, shard = shard_id, _Shard(
                        pa.Table.from_batches(group), dimensions
                    )
                elif shard_id == loaded_shard_id:
                    for batch in group:
                        yield from (
                            shard.rerank(block, k)
                            for block in split_batch(
                                batch, [1] * len(batch), _QUERY_BLOCK_SIZE
                            )
                        )

        combined = self._sharded_entries().unionByName(
            self._probes(queries, depth and max(depth, k + 1))
        )
        by_shard = combined.repartition(
            _get_num_partitions(queries), "shard"
        ).sortWithinPartitions("shard", "is_query")
        candidates = by_shard.mapInArrow(
            rerank, "query_id long, vec_id long, score double, cell int"
        )
        deduplicated = candidates.repartition("query_id").groupBy("query_id", "vec_id")
        deduplicated = deduplicated.agg(
            F.max("score").alias("score"), F.max_by("cell", "score").alias("cell")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "cell"
        ).filter(F.col("rank") <= k)

    def _sharded_entries(self) -> DataFrame:
        """Assign each entry to a shard by hashing its ID to an offset within its cell."""
        quantizer = self.cells
        shard_entries = self.shard_entries

        def assign_shards(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            sizes = quantizer.sizes
            offsets = lengths_to_offsets(quantizer.sizes)
            for cell, id_hash in (
                (cell.to_numpy(), id_hash.to_numpy()) for cell, id_hash in batches
            ):
                yield pa.array((offsets[cell] + id_hash % sizes[cell]) // shard_entries)

        shard = F.arrow_udf(assign_shards, "long")("cell", F.xxhash64("id")).alias(
            "shard"
        )
        return self.entries.select(
            "id",
            "vector",
            shard,
            F.array("cell").alias("cells"),
            F.lit(0).alias("is_query"),
        )

    def _probes(self, queries: DataFrame, depth: int | None) -> DataFrame:
        """Return one row per query and target shard, with the `cells` to probe in that shard."""
        quantizer = self.cells
        shard_entries = self.shard_entries
        dimensions = self.dimensions

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offsets = lengths_to_offsets(quantizer.sizes)
            nonempty_cells = np.flatnonzero(quantizer.sizes).astype(np.int32)
            for batch in batches:
                for row, query in enumerate(_to_matrix(batch["vector"], dimensions)):
                    cells = quantizer.nearest(query, depth) if depth else nonempty_cells
                    first_shards = offsets[cells] // shard_entries
                    shard_counts = (
                        (offsets[cells + 1] - 1) // shard_entries - first_shards + 1
                    )
                    probe_shards = np.repeat(
                        first_shards - lengths_to_offsets(shard_counts)[:-1],
                        shard_counts,
                    ) + np.arange(shard_counts.sum())
                    shards, cell_counts = np.unique(probe_shards, return_counts=True)
                    cells_by_shard = pa.ListArray.from_arrays(
                        lengths_to_offsets(cell_counts).astype(np.int32),
                        np.repeat(cells, shard_counts),
                    )
                    replicated = batch.take(np.full(len(shards), row))
                    yield replicated.append_column(
                        "shard", pa.array(shards)
                    ).append_column("cells", cells_by_shard)

        schema = "id long, vector array<double>, shard long, cells array<int>"
        return (
            queries.repartition(_get_num_partitions(queries), "id")
            .mapInArrow(route_queries, schema)
            .withColumn("is_query", F.lit(1))
        )


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index the embeddings, calibrate the depth for the target recall, and run the search. See `MultiIndex`."""
    index = MultiIndex.build(embeddings)
    return index.search(queries, k, index.depth_for_recall(queries, k, recall))


class _Shard:
    """An in-memory shard of index entries, sorted by cell."""

    def __init__(self, entries: pa.Table, dimensions: int):
        cell_ids = entries["cells"].combine_chunks().flatten().to_numpy()
        order = np.argsort(cell_ids, kind="stable")
        self.cell = cell_ids[order]
        self.ids = entries["id"].to_numpy()[order]
        self.vectors = _to_matrix(entries["vector"].combine_chunks(), dimensions)[order]
        self.longest = np.linalg.norm(self.vectors, axis=1).max()
        self.repeats = len(self.ids) - len(np.unique(self.ids))
        self.cells, sizes = np.unique(self.cell, return_counts=True)
        self.bounds = lengths_to_offsets(sizes).tolist()

    def rerank(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top `k` entries from the cells probed by each query."""
        queries = _to_matrix(probes["vector"], self.vectors.shape[1])
        probe_mask = np.array(
            [
                np.isin(self.cells, query_cells.values.to_numpy())
                for query_cells in probes["cells"]
            ]
        )
        scores = np.full((len(probes), len(self.ids)), -np.inf)
        for query_mask, (start, end) in zip(probe_mask.T, pairwise(self.bounds)):
            scores[query_mask, start:end] = (
                queries[query_mask] @ self.vectors[start:end].T
            )
        query_ids = probes["id"].to_numpy()
        top_indices, top_scores = zip(
            *(self._best(*query, k) for query in zip(query_ids, queries, scores))
        )
        flat_indices = np.concatenate(top_indices)
        repeated_query_ids = np.repeat(query_ids, list(map(len, top_indices)))
        columns = [
            repeated_query_ids,
            self.ids[flat_indices],
            np.concatenate(top_scores),
            self.cell[flat_indices],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])

    def _best(
        self, query_id: int, query: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` entries for one query.

        Rounding error in a matrix product varies by position, so the top candidates are rescored with a fixed
        summation order. This gives identical vectors identical scores.
        """
        indices = np.flatnonzero((scores > -np.inf) & (self.ids != query_id))
        if len(indices) > (num_candidates := k + self.repeats):
            tolerance = 1e-12 * self.longest * np.linalg.norm(query)
            indices = indices[
                scores[indices]
                >= np.partition(scores[indices], -num_candidates)[-num_candidates]
                - tolerance
            ]
        exact_scores = np.cumsum(self.vectors[indices] * query, axis=1)[:, -1]
        order = np.lexsort((self.ids[indices], -exact_scores))
        order = order[
            np.sort(np.unique(self.ids[indices[order]], return_index=True)[1])[:k]
        ]
        return indices[order], exact_scores[order]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _sample_vectors(vectors: DataFrame, sample_size: int, num_rows: int) -> DataFrame:
    return (
        vectors.filter(in_sample("id", sample_size, num_rows))
        .orderBy(F.xxhash64("id"), "vector")
        .limit(2 * sample_size)
    )


def _get_num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count so that AQE does not coalesce small but compute-heavy partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run k-means (Lloyd's algorithm) on deduplicated points so that duplicates do not dominate the centroids."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
