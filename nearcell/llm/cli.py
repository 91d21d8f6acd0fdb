"""CLI for the corpus operators. Each command reads a Parquet table and writes its result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nearcell.llm.bpe import decode_documents, encode_documents
from nearcell.llm.chat import MAX_TURNS, format_conversations, with_text_parts
from nearcell.llm.multi_index import find_nearest_neighbours
from nearcell.llm.near_duplicates import drop_near_duplicates
from nearcell.llm.packing import CONTEXT_LENGTH, assemble_sequences, pack_documents
from nearcell.llm.pseudonyms import pseudonymize
from nearcell.llm.quality import filter_by_quality
from nearcell.llm.repeated_lines import MIN_CHARS, drop_repeated_lines
from nearcell.llm.secret_scan import (
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from nearcell.llm.shingles import MinHash
from nearcell.llm.urls import apply_url_rules
from nearcell.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session("nearcell corpus")
    options.job(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )


def _run_quality_filter(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep documents that pass all quality rules and whose host is not blocked."""
    return filter_by_quality(documents, options.host_column)


def _run_line_dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence."""
    return drop_repeated_lines(documents, options.min_chars)


def _run_near_dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(
        documents, MinHash(options.shingle_words, options.percent)
    )


def _run_pseudonymization(documents: DataFrame, options: Namespace) -> DataFrame:
    """Replace PII with format-preserving pseudonyms, or restore the original values."""
    return pseudonymize(
        documents,
        options.key_file.read_text(encoding="utf-8").strip(),
        restore=options.restore,
    )


def _run_secret_scan(documents: DataFrame, options: Namespace) -> DataFrame:
    """List the spans of each document that look like credentials."""
    samples = (
        documents.sparkSession.read.parquet(options.samples)
        if options.samples
        else build_training_samples(documents)
    )
    return scan_secrets(documents, RandomnessModel.train(samples))


def _run_url_rules(pages: DataFrame, options: Namespace) -> DataFrame:
    """Evaluate each page's URL against allow and block rules."""
    return apply_url_rules(
        pages, pages.sparkSession.read.parquet(options.rules), options.default
    )


def _run_chat_formatting(turns: DataFrame, options: Namespace) -> DataFrame:
    """Format conversation turns with a `parts` or plain `text` column as training examples."""
    turns_with_parts = turns if "parts" in turns.columns else with_text_parts(turns)
    return format_conversations(turns_with_parts, max_turns=options.max_turns)


def _run_encoding(documents: DataFrame, options: Namespace) -> DataFrame:
    """Encode text as token IDs with a byte-level BPE tokenizer."""
    return encode_documents(documents, options.tokenizer)


def _run_decoding(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Decode token IDs to text with a byte-level BPE tokenizer."""
    return decode_documents(encoded, options.tokenizer)


def _run_packing(documents: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize documents and pack them into padded training sequences."""
    chunks = pack_documents(
        documents, options.tokenizer, options.end_id, options.window
    )
    return assemble_sequences(chunks, options.pad_id, options.window)


def _run_neighbour_search(embeddings: DataFrame, options: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    return find_nearest_neighbours(
        embeddings, embeddings.sparkSession.read.parquet(options.queries), options.k
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m nearcell.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[DataFrame, Namespace], DataFrame], **options: dict
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="a Parquet file, folder or file pattern"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
        subparser.set_defaults(job=job)

    def int_option(default: int | None, help_text: str) -> dict:
        return {
            "type": int,
            "default": default,
            "required": default is None,
            "help": help_text,
        }

    tokenizer_option = {"required": True, "help": "the JSON file of a tokenizer"}
    add_command(
        "quality",
        _run_quality_filter,
        host_column={"default": "source", "help": "the column that names the host"},
    )
    add_command(
        "lines", _run_line_dedup, min_chars=int_option(MIN_CHARS, "shorter runs stay")
    )
    add_command(
        "near-duplicates",
        _run_near_dedup,
        shingle_words=int_option(MinHash.shingle_words, "words in a shingle"),
        percent=int_option(MinHash.percent, "the least overlap of two near duplicates"),
    )
    add_command(
        "pseudonyms",
        _run_pseudonymization,
        key_file={
            "type": Path,
            "required": True,
            "help": "a local file that holds the key",
        },
        restore={"action": "store_true", "help": "undo the pseudonyms"},
    )
    add_command(
        "secrets",
        _run_secret_scan,
        samples={
            "help": "a table of token and is_random; by default made from the input"
        },
    )
    add_command(
        "urls",
        _run_url_rules,
        rules={"required": True, "help": "a table of verdict, host and path"},
        default={
            "choices": ["allow", "block"],
            "default": "allow",
            "help": "the verdict where no rule fits",
        },
    )
    add_command(
        "chat",
        _run_chat_formatting,
        max_turns=int_option(MAX_TURNS, "a longer conversation gives several examples"),
    )
    add_command("encode", _run_encoding, tokenizer=tokenizer_option)
    add_command("decode", _run_decoding, tokenizer=tokenizer_option)
    add_command(
        "pack",
        _run_packing,
        tokenizer=tokenizer_option,
        end_id=int_option(None, "the id that ends a document"),
        pad_id=int_option(0, "the id that fills a sequence"),
        window=int_option(CONTEXT_LENGTH, "tokens in a sequence"),
    )
    add_command(
        "neighbours",
        _run_neighbour_search,
        queries={"required": True, "help": "a table of vec_id and embedding"},
        k=int_option(20, "neighbours for each query"),
    )
    return parser
