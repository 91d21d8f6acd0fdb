"""Tests for secret spans against Python regexes, and Markov chains on held-out tokens. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from nearcell.llm import queries
from nearcell.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, table

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, documents, model):
    rows = scan_secrets(
        table(spark, documents).withColumn("spans", F.lit(0)), model
    ).collect()
    return [(row.doc_id, [tuple(span) for span in row.spans]) for row in rows]


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return RandomnessModel.train(
        build_training_samples(queries.read_table(spark, tiny_dir))
    )


def test_sample_documents_match_reference_patterns(spark, sample_dir, sample_texts):
    spans_df = queries.secret_spans(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in spans_df.collect()}
    for doc_id, text in sample_texts:
        spans = find_pattern_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert tuple(rows_by_id[doc_id])[:5] == (doc_id, *counts, digest)
    assert sum(row.n_assign for row in rows_by_id.values()) > 0
    assert sum("random" in row.spans for row in rows_by_id.values()) <= 2
    assert_no_python_udfs(spans_df)


def test_patterns_on_edge_case_rows_with_empty_model(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "\u017fecret",
        "=",
        " : ",
        '"',
        "😀",
        "\n",
    ]
    fragments += ["abc123", "0f" * 8, "AKIA", "Q7" * 3]
    texts = [*EDGE_CASE_TEXTS, "token=secret:12345678", f"😀passwd={'a1' * 16} " * 2000]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    documents = [*enumerate(texts), *[(None, "token=12345678")] * 2]
    empty_model = RandomnessModel.train(build_training_samples(table(spark, [])))
    expected = [(doc_id, find_pattern_spans(text)) for doc_id, text in documents]
    assert sorted(
        collect_secret_spans(spark, documents, empty_model), key=repr
    ) == sorted(expected, key=repr)
    assert_rows(scan_secrets(table(spark, []), empty_model), [])


def test_detects_held_out_keys_but_not_long_words(spark, model, sample_texts):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 40)))
        for _ in range(500)
    ]
    detections = collect_secret_spans(
        spark, [(i, f"é😀 {key}.") for i, key in enumerate(keys)], model
    )
    assert (
        sum(spans == [("random", 3, 3 + len(keys[i]))] for i, spans in detections)
        >= 490
    )

    words = sorted(
        {
            word
            for _, text in sample_texts[500:]
            for word in re.findall(r"\b[A-Za-z]{8,}\b", text)
        }
    )
    identifiers = [rng.choice("_-/").join(rng.sample(words, 2)) for _ in range(1000)]
    assert (
        sum(
            bool(spans)
            for _, spans in collect_secret_spans(spark, enumerate(identifiers), model)
        )
        <= 10
    )


def test_detects_interleaved_digests_and_keys_in_long_document(spark, model):
    key = "Zq8XvK2jWp9QzR4xJ7kVb3Yw"
    lines = [f"{hashlib.md5(bytes(i)).hexdigest()} {key}\n" for i in range(20_000)]
    expected = [
        span
        for start in range(0, len(lines) * len(lines[0]), len(lines[0]))
        for span in (
            ("hex", start, start + 32),
            ("random", start + 33, start + 33 + len(key)),
        )
    ]
    assert collect_secret_spans(spark, [(1, "".join(lines))], model) == [(1, expected)]
