"""Tests for URL filtering, compared with brute-force evaluation of every rule. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from nearcell.llm import queries
from nearcell.llm.urls import apply_url_rules
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import assert_no_python_udfs, table

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://a.www.example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://É..net/fr//x?u=http://a.com/",
    "http://net/es/\n",
    f"http://{'a.' * 20_000}net/es{'/x' * 20_000}",
]


def test_sample_and_edge_case_pages_match_reference_sql(spark, sample_dir, tmp_path):
    table(spark, enumerate(EDGE_CASE_URLS), PAGES).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for data_dir in (sample_dir, str(tmp_path)):
        verdicts_df = queries.url_verdicts(spark, data_dir)
        assert assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, data_dir) > 0
    assert_no_python_udfs(verdicts_df)


@pytest.mark.parametrize("prefix_digits", [1, 8])
def test_many_rules_match_brute_force_despite_prefix_collisions(spark, prefix_digits):
    rng = random.Random(prefix_digits)

    def generate_host_and_path():
        path = "/" + "".join(rng.choices("xy/", k=5))
        return (
            ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))),
            path[: rng.randint(0, 6)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(70)
    ]
    pages = [
        (rng.choice([None, i]), "s://{}{}?q".format(*generate_host_and_path()))
        for i in range(400)
    ]
    pages += pages[:20]
    expected = []
    for page_id, url in pages:
        host, path = re.search(r"://([^/?]*)([^?]*)", url).groups()
        matching_rules = [
            (
                len(rule_host + rule_path),
                verdict == "block",
                len(rule_host),
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "block"))[-2:])
        )
    rules_df = table(spark, [*rules, (None, "a", "/"), ("block", None, "/")], RULES)
    conflicting_df = table(spark, pages, PAGES).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2)}
    )
    assert_rows(
        apply_url_rules(conflicting_df, rules_df, "block", prefix_digits), expected
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pages_df = table(spark, [(None, "s://a.net/es/x")] * 4000, PAGES).repartition(40)
    verdicts_df = apply_url_rules(pages_df, table(spark, queries.URL_RULES, RULES))
    partition_counts = (
        verdicts_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("verdict") == "block"))
        .collect()
    )
    blocked_counts = [count for _, count in partition_counts]
    assert sum(blocked_counts) == 4000 and max(blocked_counts) < 2000


def test_empty_tables(spark):
    empty_rules_df = table(spark, [], RULES)
    assert_rows(
        apply_url_rules(table(spark, [(1, "s://a/b")], PAGES), empty_rules_df),
        [(1, "a", "/b", None, "allow")],
    )
    assert_rows(
        apply_url_rules(
            table(spark, [], PAGES), table(spark, queries.URL_RULES, RULES)
        ),
        [],
    )
