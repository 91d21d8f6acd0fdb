"""Tests that Bloom filters and string packing reduce data size without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearcell.functions.digests import pack_string, unpacked
from nearcell.operators import sieve, skew
from nearcell.operators.frames import literal_table
from nearcell.operators.pairs import build_pair_table
from tests.builders import make_points_df
from tests.comparing import assert_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched, unmatched = sieve.BloomFilter.of(spark.range(50_000), ["id"]).split(
        spark.range(150_000), ["id"]
    )
    assert matched.filter("id < 50000").count() == 50_000
    assert 99_000 < unmatched.count() == 150_000 - matched.count()


@pytest.mark.parametrize("blocks", [1, sieve.MAX_BLOCKS], ids=["overfull", "roomy"])
def test_reduce_duplicates_matches_full_aggregation(spark, monkeypatch, blocks):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    df = spark.range(1100).select(
        F.nullif(F.col("id") % 1000, F.lit(7)).alias("key"), F.col("id").alias("n")
    )
    assert_rows(
        sieve.reduce_duplicates(df, ["key"], sum_by_key),
        map(tuple, sum_by_key(df).collect()),
    )


def test_string_packing_round_trips(spark):
    texts = [
        None,
        "",
        "ab",
        "AB",
        "abc",
        "0abc",
        "6162",
        " ab",
        "ab\n",
        "a\n",
        "\x01",
        "\ufeffñ",
        "0f" * 5000,
    ]
    packed = literal_table(spark, zip(texts), "text string").withColumn(
        "short", pack_string("text")
    )
    assert_rows(packed.select("text", unpacked("short")), zip(texts, texts))
    assert packed.agg(F.max(F.length("short"))).first()[0] == 5001


def test_packed_ids_are_paired_in_original_string_order(spark):
    ids = ["", "00", "0f0", "FF", "ab", "abc", "ff", "zz"]
    points = make_points_df(
        spark,
        [(name, i % 3.0, 0.0, name or None) for i, name in enumerate(ids)],
        "comuna string",
    )
    assert_rows(
        build_pair_table(points, pack=["id", "comuna"]),
        map(tuple, build_pair_table(points).collect()),
    )


def test_partitioning_by_key_keeps_hot_key_spread_across_tasks(spark, monkeypatch):
    def count_tasks_per_key(df):
        return (
            df.withColumn("task", F.spark_partition_id())
            .groupBy("key")
            .agg(F.count_distinct("task"))
        )

    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    df = spark.range(400, numPartitions=4).select(
        F.least(F.col("id") % 10, F.lit(2)).alias("key")
    )
    assert_rows(
        skew.apply_partitioned_by_keys(df, ["key"], count_tasks_per_key),
        [(0, 1), (1, 1), (2, 4)],
    )
