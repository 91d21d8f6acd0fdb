"""Tests for sequence packing: tokens must match the reference tokenizer, and plans their length histogram."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearcell.llm import queries
from nearcell.llm.packing import assemble_sequences, pack_documents
from nearcell.llm.packing_plan import (
    find_exact_fit_combinations,
    non_negative_least_squares,
    plan_layouts,
)
from nearcell.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table


def expected_pieces(documents, tokenizer_name, window):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), ids[start : start + window].tobytes()


def assert_contiguous_sequences(pieces, window):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= window
    return sequences


def test_sample_documents_pack_with_minimal_padding(spark, sample_dir, sample_texts):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(sample_texts, queries.PACKING_TOKENIZER, 4096)
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    ]
    assert sorted(actual) == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(
        assert_contiguous_sequences(pieces, 4096)
    )


@pytest.mark.parametrize(
    "tokenizer_name", [queries.PACKING_TOKENIZER, queries.BYTE_TOKENIZER]
)
def test_packs_edge_case_rows_and_pads_sequences(spark, monkeypatch, tokenizer_name):
    monkeypatch.setattr("nearcell.llm.packing._SLICE_BYTES", 300)
    monkeypatch.setattr("nearcell.llm.packing._MEMORY_BYTES", 900)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(", ".join(generate_words(i % 7, i)) for i in range(60)),
    ]
    documents = [*enumerate(texts), (None, "no id"), (4, "word"), (4, "other")]
    conflicting_df = table(spark, documents).withColumns(
        {"length": F.lit("mine"), "piece": F.lit(0)}
    )
    packed_df = pack_documents(
        conflicting_df, resolve_tokenizer_path(tokenizer_name), end_id=2, window=64
    )
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    )
    assert actual == Counter(expected_pieces(documents, tokenizer_name, 64))
    sequences = assert_contiguous_sequences(pieces, 64)
    for sequence_id, ids, lengths in assemble_sequences(
        packed_df, pad_id=9, window=64
    ).collect():
        assert ids == b"".join(
            piece.ids for piece in sequences[sequence_id]
        ) + b"\x09\0\0\0" * (64 - sum(lengths))


def test_empty_table(spark):
    assert pack_documents(
        table(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER), 2
    ).isEmpty()


@settings(deadline=None, max_examples=150)
@given(st.sampled_from([1, 7, 64, 1000, 4096]), st.data())
def test_plan_allocates_one_slot_per_piece(window, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**12), max_size=25)
    )
    slot_counts = Counter()
    for free_space, contents, repeats in plan_layouts(histogram, window):
        assert repeats > 0 and 0 <= free_space == window - sum(
            length * count for length, count in contents
        )
        for length, count in contents:
            slot_counts[length] += count * repeats
    assert slot_counts == histogram


def test_solver_outperforms_best_fit():
    assert (
        sum(
            layout.repeats
            for layout in plan_layouts(
                {51: 600, 27: 600, 26: 600, 23: 600, 46: 300}, 100
            )
        )
        == 900
    )


def test_nnls_solution_satisfies_optimality_conditions():
    demand = np.append(0, np.random.default_rng(0).integers(1, 1000, 40)).astype(float)
    combinations = find_exact_fit_combinations(range(1, 41), 40)
    matrix = np.array(
        [
            [dict(combination).get(size, 0) for size in range(41)]
            for combination in combinations
        ]
    )
    assert (matrix @ np.arange(41) == 40).all()
    repeats = non_negative_least_squares(combinations, demand)
    neg_gradient = matrix @ (demand - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.05
        and abs(neg_gradient[repeats > 0]).max() < 1e-6
    )
