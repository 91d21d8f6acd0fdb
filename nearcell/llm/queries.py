"""Predefined corpus queries. Each takes a SparkSession and a directory of tables stored as `<table>.parquet`.

When an operator's output is large, the query returns digests, which are sufficient to compare two runs. Constants
ending in `_SQL` are simple DuckDB reference queries that the tests validate the Spark results against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcell.llm import chat
from nearcell.llm.bpe import decode_documents, encode_documents
from nearcell.llm.multi_index import find_nearest_neighbours
from nearcell.llm.near_duplicates import find_near_duplicate_groups
from nearcell.llm.packing import pack_documents
from nearcell.llm.pseudonyms import pseudonymize
from nearcell.llm.quality import evaluate_document_quality
from nearcell.llm.repeated_lines import drop_repeated_lines
from nearcell.llm.secret_scan import (
    PATTERNS,
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from nearcell.llm.shingles import MinHash
from nearcell.llm.urls import apply_url_rules
from nearcell.llm.vocabulary import resolve_tokenizer_path
from nearcell.operators.frames import literal_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Spark config entry for the pseudonymization key. The default key is public: it is for demos and offers no protection.
PSEUDONYM_KEY_CONF = "spark.nearcell.pseudonyms.secret"
_DEMO_KEY = "nearcell demonstration"

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key configured in `PSEUDONYM_KEY_CONF`, falling back to the demo key."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles, and whether it is retained."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), MinHash(shingle_words=4)
    )


TEXT_METRICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using its source as the host.

    `base_failed` flags documents that are too short or repetitive.
    """
    quality_df = evaluate_document_quality(read_table(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repetitive"])
    ).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reasons = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        reasons,
        "host",
        "host_rate",
        "host_blocked",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines and return each document's text and number of removed lines."""
    deduped_df = drop_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text"), report="deleted"
    )
    return deduped_df.select(
        "doc_id", "text", F.size("deleted").cast("long").alias("n_removed_lines")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token IDs."""
    chunks_df = pack_documents(
        read_table(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turns with a plain `text` column, then hash the turns and loss-span text parsed from the output.

    Partial digests cannot be combined, so conversations that were split into sections are reassembled before hashing.
    """
    parsed_df = chat.format_conversations(chat.with_text_parts(turns)).select(
        "conv_id",
        "section",
        chat.parse_turns("formatted").alias("turns"),
        chat.extract_span_texts(F.col("formatted"), F.col("loss_spans")).alias(
            "trained"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    sections = F.sort_array(F.collect_list(F.struct("section", "turns", "trained")))
    reassembled_df = (
        parsed_df.filter(F.isnotnull("section"))
        .groupBy("conv_id")
        .agg(
            F.flatten(sections["turns"]),
            F.flatten(sections["trained"]),
            F.sum("formatted_chars"),
        )
    )
    conversations_df = (
        parsed_df.filter(F.isnull("section")).drop("section").union(reassembled_df)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join("trained", "")
    return conversations_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES`, and allow/block verdict."""
    rules_df = literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th vector, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_documents(
        read_table(spark, data_dir), tokenizer_path
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256),
        }
    )
    return (
        decode_documents(encoded_df, tokenizer_path)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII values replaced."""
    pseudonymized_df = pseudonymize(
        read_table(spark, data_dir).select("doc_id", "text"),
        get_pseudonym_key(spark),
        report="kinds",
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("kinds")), ",").alias("kinds")
    return pseudonymized_df.select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced"), kinds
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets detected in each document.

    Returns the match count per pattern, a digest of the pattern spans, and all spans including model detections.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    documents = read_table(spark, data_dir)
    return scan_secrets(
        documents, RandomnessModel.train(build_training_samples(documents))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
