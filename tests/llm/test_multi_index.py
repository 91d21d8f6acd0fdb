"""Tests for multi-index nearest neighbour search, compared with brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearcell.llm import queries
from nearcell.llm.multi_index import (
    CoarseQuantizer,
    MultiIndex,
    find_nearest_neighbours,
)
from tests.comparing import assert_rows
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    ids, vectors = (np.array(column) for column in zip(*rows))
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        )


def compute_recall(neighbours_df, rows, k):
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, k)
    }
    actual = {(row.query_id, row.vec_id, row.score) for row in neighbours_df.collect()}
    assert len(actual) == len(expected)
    return len(expected & actual) / len(expected)


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = (
        queries.read_table(spark, large_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert (
        compute_recall(queries.embedding_neighbours(spark, large_dir), rows, 20) >= 0.95
    )


def test_tuned_depth_on_clustered_vectors_is_small_and_generalizes(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, 15)) * rng.uniform(0.5, 2, (25, 1))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(25, size=6000)] + rng.normal(0, 0.2, (6000, 15))
            ).tolist()
        )
    )
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    index = MultiIndex.build(vectors_df, training_vectors=2000, shard_entries=500)
    depth = index.depth_for_recall(vectors_df.filter("vec_id % 20 = 1"), 10, 0.97)
    assert depth < 1200
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 20 = 0"), 10, depth), rows, 10
        )
        >= 0.9
    )


def test_breaks_ties_by_id_across_shards_and_ignores_invalid_rows(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, [3.1, -0.7, 0.3] if vec_id % 3 else rng.normal(size=3).tolist())
        for vec_id in range(-100, 300)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [9.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [9.0, 9.0],
    ]
    edge_cases = [
        *((1000 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)),
        (None, [9.0] * 3),
        *rows[:50],
    ]
    vectors_df = table(spark, rows + edge_cases, VECTOR_SCHEMA).withColumns(
        {"vector": F.lit(1), "id": F.lit("mine")}
    )
    neighbours_df = MultiIndex.build(vectors_df, shard_entries=40).search(
        vectors_df.filter("vec_id % 20 = 0"), 20, None
    )
    assert_rows(neighbours_df, brute_force_top_k(rows, 20))


@pytest.mark.parametrize("size", [0, 1, 4])
def test_fewer_than_k_candidates(spark, size):
    rows = [(20 * i, [i - 1.5]) for i in range(size)]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert_rows(
        find_nearest_neighbours(vectors_df, vectors_df, 20),
        brute_force_top_k(rows, 20) if rows else [],
    )


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    codebook_a = rng.normal(size=(6, 2))
    codebook_b = rng.normal(size=(5, 2))
    query = rng.normal(size=4)
    distances = -np.add.outer(codebook_a @ query[:2], codebook_b @ query[2:]).ravel()
    visited = CoarseQuantizer((codebook_a, codebook_b), np.full(30, 2)).traverse(query)
    assert list(visited) == list(zip(np.argsort(distances), range(2, 61, 2)))
