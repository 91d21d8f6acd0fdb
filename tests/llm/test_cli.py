"""Parquet-to-Parquet tests for each CLI command. All texts, addresses, turns and credentials are synthetic."""

import struct
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from nearcell.llm import queries
from nearcell.llm.cli import main
from nearcell.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_words, table

SAMPLE_TEXT = " ".join(generate_words(1, 80))


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"table{next(counter)}")


@pytest.fixture
def saved(spark, new_path):
    def write_parquet(rows, schema=DOCUMENT_SCHEMA):
        path = new_path()
        table(spark, rows, schema).write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path):
    def run_command(command, input_path, *options):
        output_path = new_path()
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                output_path,
                *map(str, options),
            ],
            spark,
        )
        return output_path

    return run_command


def test_quality_filter_then_near_duplicate_removal(spark, saved, run):
    rows = [
        (1, SAMPLE_TEXT, "a"),
        (2, f"{SAMPLE_TEXT} more", "a"),
        (3, "too short", "a"),
        (4, " ".join(generate_words(2, 80)), "a"),
    ]
    filtered_path = run(
        "quality",
        saved(rows, f"{DOCUMENT_SCHEMA}, domain string"),
        "--host-column",
        "domain",
    )
    assert_rows(
        spark.read.parquet(run("near-duplicates", filtered_path)), [rows[0], rows[3]]
    )


def test_lines_removes_repeated_lines(spark, saved, run):
    deduplicated_path = run(
        "lines", saved([(1, "again"), (2, "again\nnew")]), "--min-chars", 5
    )
    assert_rows(spark.read.parquet(deduplicated_path), [(1, "again"), (2, "new")])


def test_pseudonyms_round_trips_and_rejects_existing_output(
    spark, saved, run, tmp_path
):
    key_file = tmp_path / "key"
    rows = [(1, "Born 1984-02-29.")]
    key_file.write_text("key\n")
    pseudonymized_path = run("pseudonyms", saved(rows), "--key-file", key_file)
    assert spark.read.parquet(pseudonymized_path).first().text != rows[0][1]
    assert_rows(
        spark.read.parquet(
            run("pseudonyms", pseudonymized_path, "--key-file", key_file, "--restore")
        ),
        rows,
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(
            [
                "pseudonyms",
                "--input",
                saved(rows),
                "--output",
                pseudonymized_path,
                "--key-file",
                str(key_file),
            ],
            spark,
        )


def test_secrets_with_labelled_samples(spark, saved, run):
    samples_path = saved(
        [("qz" * 10, True), ("ab" * 10, False)] * 20, "token string, is_random boolean"
    )
    secrets_df = spark.read.parquet(
        run(
            "secrets", saved([(1, f"{'qz' * 8} {'ab' * 8}")]), "--samples", samples_path
        )
    )
    assert secrets_df.first().spans == [("random", 0, 16)]


def test_urls_applies_rules_and_default_verdict(spark, saved, run):
    rules_path = saved(
        [("allow", "example.org", "/")], "verdict string, host string, path string"
    )
    pages_path = saved(
        [(1, "http://a.example.org/x"), (2, "http://example.com/")],
        "page_id long, url string",
    )
    verdicts_df = spark.read.parquet(
        run("urls", pages_path, "--rules", rules_path, "--default", "block")
    )
    assert_rows(verdicts_df.select("page_id", "verdict"), [(1, "allow"), (2, "block")])


def test_chat_formats_turns(spark, saved, run):
    turns_path = saved(
        [(1, 0, "user", "hi")], "conv_id long, turn int, role string, text string"
    )
    assert (
        spark.read.parquet(run("chat", turns_path)).first().formatted
        == "<|im_start|>user\nhi<|im_end|>\n"
    )


def test_encoding_decoding_and_packing(spark, saved, run):
    documents_path = saved([(1, "Two words")])
    tokenizer_args = ("--tokenizer", resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    encoded_path = run("encode", documents_path, *tokenizer_args)
    assert_rows(
        spark.read.parquet(run("decode", encoded_path, *tokenizer_args)),
        [(1, "Two words")],
    )
    packed_df = spark.read.parquet(
        run(
            "pack",
            documents_path,
            *tokenizer_args,
            "--end-id",
            9,
            "--pad-id",
            7,
            "--window",
            4,
        )
    )
    assert struct.unpack("<4I", packed_df.first().ids) == (
        *spark.read.parquet(encoded_path).first().ids,
        9,
        7,
    )


def test_neighbours_returns_top_k(spark, saved, run):
    vectors_path = saved(
        [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 1.0])],
        "vec_id long, embedding array<float>",
    )
    neighbours_df = spark.read.parquet(
        run("neighbours", vectors_path, "--queries", vectors_path, "--k", 1)
    )
    assert_rows(neighbours_df.select("query_id", "vec_id"), [(1, 2), (2, 1), (3, 2)])
