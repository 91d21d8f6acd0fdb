"""Tests for quality metrics against reference SQL, and for host blocking on hosts with known failure rates."""

import random

import pytest
from pyspark.sql import functions as F

from nearcell.llm import queries
from nearcell.llm.quality import (
    fit_beta_prior,
    evaluate_document_quality,
    filter_by_quality,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_words,
    table,
)

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def assert_quality_metrics(spark, data_dir):
    quality_df = queries.document_quality(spark, data_dir)
    assert (
        assert_matches_sql(
            quality_df.select(quality_df.columns[:7]),
            queries.TEXT_METRICS_SQL,
            data_dir,
        )
        > 0
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    return quality_df


def test_sample_document_quality_agrees_with_labels(spark, sample_dir):
    quality_df = assert_quality_metrics(spark, sample_dir).filter("NOT base_failed")
    labelled_df = quality_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.5
    assert_no_python_udfs(quality_df)


def test_metrics_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a\n \na\n \na \nA",
        "ab c d a bc d",
        "ho " * 100_000,
    ]
    table(
        spark, [(*row, None) for row in enumerate(texts)], DOCUMENT_WITH_SOURCE_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_quality_metrics(spark, str(tmp_path))


def test_blocks_host_only_with_sufficient_evidence(spark):
    host_stats = {f"good{i}": (40, 2 + i % 9) for i in range(30)}
    host_stats |= {"spam": (100, 90), "unlucky": (3, 2), None: (100, 90)}
    good_text = " ".join(generate_words(1, 60))
    rows = [
        (i, "junk" if i < failures else good_text, host)
        for host, (num_docs, failures) in host_stats.items()
        for i in range(num_docs)
    ]
    documents_df = table(
        spark,
        [*rows, (None, good_text, "good1"), (None, None, "good1")],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    assert {
        row.host
        for row in evaluate_document_quality(documents_df)
        .filter("host_blocked")
        .collect()
    } == {"spam"}
    expected = [row for row in rows if row[1] == good_text and row[2] != "spam"] + [
        (None, good_text, "good1")
    ]
    conflicting_df = documents_df.withColumns(
        {"host": F.lit(1), "row": F.lit(2), "key_id": F.lit(3)}
    )
    assert_rows(
        filter_by_quality(conflicting_df), [(*row, 1, 2, 3) for row in expected]
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(3)
    doc_counts = [rng.randint(1, 80) for _ in range(5000)]
    host_stats = [
        (num_docs, rng.binomialvariate(num_docs, rng.betavariate(2, 8)))
        for num_docs in doc_counts
    ]
    assert fit_beta_prior(
        table(spark, host_stats, "documents long, failures long")
    ) == pytest.approx((2, 8), rel=0.1)


def test_empty_table_and_duplicate_rows(spark):
    assert_rows(filter_by_quality(table(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)), [])
    rows = [(1, " ".join(generate_words(1, 50)), "only")] * 2
    assert_rows(
        filter_by_quality(table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)), rows
    )
