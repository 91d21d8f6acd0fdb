"""Tests for BPE encoding and decoding, compared with running the reference tokenizer on full texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearcell.llm import queries
from nearcell.llm.bpe import decode_documents, encode_documents
from nearcell.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, table


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def test_sample_documents_match_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer
):
    expected = []
    for doc_id, text in sample_texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert_rows(queries.token_digests(spark, sample_dir), expected)


@pytest.mark.parametrize("common_words", [0, 300])
def test_edge_cases_round_trip_with_and_without_common_words(
    spark, configure, path, tokenizer, common_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(common_words)
    spaces = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ] + ["\u180e", "\u200b", "\ufeff"]
    fragments = [
        *spaces,
        *"   \n\nab.,;:!?')1é中😀\u0301\U0001e4d0",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(1, 30_000)),
        *("".join(rng.choices(fragments, k=25)) for _ in range(2500)),
    ]
    documents = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no other"),
        (4, "word"),
        (4, "rare text"),
    ]
    encoded_df = encode_documents(
        table(spark, documents).withColumn("words", F.lit(1)), path, common_words
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in documents
    ]
    assert_rows(encoded_df, expected)
    assert_rows(
        decode_documents(encoded_df, path),
        [(doc_id, text or "") for doc_id, text in documents],
    )


def test_encodes_duplicate_rows_spanning_multiple_batches(
    spark, configure, path, tokenizer
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    documents = [(1, "the same row again")] * 600 + [
        (1, "another text"),
        (2, "the same row again"),
    ]
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in documents
    ]
    assert_rows(
        encode_documents(table(spark, documents), path, common_words=0), expected
    )


def test_decodes_arbitrary_token_ids(spark, path, tokenizer):
    rng = random.Random(1)
    rows = [
        (position, rng.choices([*range(256), 50256, 60_000, 3000], k=8))
        for position in range(500)
    ]
    expected = [
        (position, tokenizer.decode(ids, skip_special_tokens=False))
        for position, ids in rows
    ]
    encoded_df = table(
        spark,
        [*rows, (None, None), (-1, []), (-2, [None, 64])],
        "position long, ids array<int>",
    )
    assert_rows(
        decode_documents(encoded_df, path), [*expected, (None, ""), (-1, ""), (-2, "a")]
    )


def test_empty_table(spark, path):
    assert_rows(decode_documents(encode_documents(table(spark, []), path), path), [])


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            table(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        )
