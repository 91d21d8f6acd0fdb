"""Pipeline that turns raw documents into packed training sequences using the `nearcell.llm` operators.

Each stage takes a session, the previous stage's output and the data directory. Every stage except the last preserves
its input columns. See each operator for how it handles nulls, empty text and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcell.llm.near_duplicates import drop_near_duplicates
from nearcell.llm.packing import pack_documents
from nearcell.llm.pseudonyms import pseudonymize
from nearcell.llm.quality import filter_by_quality
from nearcell.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    get_pseudonym_key,
    read_table,
)
from nearcell.llm.repeated_lines import drop_repeated_lines
from nearcell.llm.scratch import ScratchStorage, store
from nearcell.llm.vocabulary import resolve_tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence. Drop documents that become empty."""
    return drop_repeated_lines(docs, keep_emptied=False)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a 4096-token sequence."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchStorage(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
