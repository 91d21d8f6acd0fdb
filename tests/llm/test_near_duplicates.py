"""Tests for MinHash near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from nearcell.llm import near_duplicates, queries
from nearcell.llm.batches import map_groups
from nearcell.llm.components import find_connected_components
from nearcell.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from nearcell.llm.scratch import ScratchStorage
from nearcell.llm.shingles import MinHash, signature
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    brute_force_near_duplicates,
    generate_words,
    table,
)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return words


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_near_duplicates(sample_texts, 4)
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_many_near_threshold_documents_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("nearcell.llm.scratch.LOOKUP_BYTES", 0)
    rng = random.Random(5)
    base_words = generate_words(1, 120)
    shared_prefix = generate_words(2, 70)
    texts = [base_words] * 30 + [
        apply_random_edits(base_words, rng.randint(1, 4), rng) for _ in range(150)
    ]
    texts += [
        shared_prefix + generate_words(10 + i, rng.randint(5, 14)) for i in range(60)
    ]
    chain_words = generate_words(3, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    documents = list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts))
    )
    groups_df = find_near_duplicate_groups(table(spark, documents), block_shingles=3000)
    assert_rows(groups_df, brute_force_near_duplicates(documents, 5))


def test_threshold_is_inclusive_and_edge_case_texts_are_compared_in_full(spark):
    words = generate_words(4, 104)
    long_doc = generate_words(5, 60_000)
    texts = [
        words,
        words[:84],
        words[21:],
        long_doc,
        long_doc[:30_000] + generate_words(6, 30_000),
        generate_words(7, 2000) + long_doc[2000:],
    ]
    documents = list(
        enumerate(
            [
                *map(" ".join, texts),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "TWO\nwords",
                "école",
                "ÉCOLE",
            ]
        )
    )
    expected = brute_force_near_duplicates(documents, 5)
    assert [component for _, _, component, _ in expected[:6]] == [0, 0, 2, 3, 4, 3]
    assert_rows(find_near_duplicate_groups(table(spark, documents)), expected)


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    documents_df = table(
        spark,
        [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A B"), (2, "A B"), (3, None)],
    )
    documents_df = documents_df.withColumns(
        {"kept": F.lit("mine"), "component": F.lit(7)}
    )
    expected = [(None, "a b"), (1, "a b"), (1, "a b"), (3, None)]
    assert_rows(
        drop_near_duplicates(documents_df), [(*row, "mine", 7) for row in expected]
    )


def test_empty_table(spark):
    assert_rows(drop_near_duplicates(table(spark, [])), [])


def test_signatures_estimate_jaccard_similarity():
    minhash, estimates = MinHash(), []
    for seed in range(200):
        words = generate_words(seed, 104)
        shingle_sets = (
            minhash.shingles(" ".join(text).encode()) for text in (words, words[:84])
        )
        sig_a, sig_b = (
            np.frombuffer(signature(shingles, minhash.hash_family()), "<u2")
            for shingles in shingle_sets
        )
        estimates.append((sig_a == sig_b).mean())
    assert abs(np.mean(estimates) - 0.8) < 0.01
    assert np.std(estimates) < 0.032
    assert 0.6 < minhash.least_agreement() / 240 < min(estimates)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 400)
    edges = [*pairwise(nodes[:40]), *((nodes[40], leaf) for leaf in nodes[40:200])]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(110)]
    with ScratchStorage(spark) as scratch:
        components_df = find_connected_components(
            table(spark, [*edges, *edges[:9], (None, 4)], "a long, b long"), scratch
        )
        assert_rows(
            components_df,
            [
                (node, root)
                for node, root in components(nodes, edges).items()
                if node != root
            ],
        )


def test_hub_of_large_group_is_not_replicated_per_member(spark, monkeypatch):
    replica_counts, tile_sizes = [], []

    def spy_map_groups(members_df, keys, *args):
        if "text" in members_df.columns:
            replica_counts.extend(
                row["count"] for row in members_df.groupBy("doc_id").count().collect()
            )
            tile_sizes.extend(
                row["count"] for row in members_df.groupBy(*keys).count().collect()
            )
        return map_groups(members_df, keys, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    documents = [
        (doc_id, " ".join([*generate_words(7, 100), f"end{doc_id}"]))
        for doc_id in range(1500)
    ]
    assert_rows(
        find_near_duplicate_groups(table(spark, documents)),
        [(doc_id, 97, 0, doc_id == 0) for doc_id, _ in documents],
    )
    assert max(replica_counts) < 20 and max(tile_sizes) < 250
