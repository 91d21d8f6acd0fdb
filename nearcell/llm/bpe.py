"""Byte-level BPE encoding and decoding using lookup tables of distinct words and token pieces.

Texts are split into words, and each distinct word in the corpus is tokenized once. Token IDs are mapped back to word
positions in two ways. A bounded set of the most frequent words, which includes all hot keys, is broadcast. Only the
remaining occurrences go through a shuffle join, while each document is held as a compressed array of word indices.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.llm.batches import concatenate_runs, lengths_to_offsets, split_batch
from nearcell.llm.columns import DOCUMENT_KEY_COLUMNS, document_key, null_to_empty
from nearcell.llm.scratch import ScratchStorage, store
from nearcell.llm.vocabulary import load_tokenizer, token_ids

# Limits on the number of broadcast words and on the byte length of each.
MAX_COMMON_WORDS = 400_000
_MAX_COMMON_WORD_BYTES = 32

# Non-ASCII characters with the Unicode White_Space property.
_UNICODE_SPACE_CODE_POINTS = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_PUNCTUATION = ".,;:!?"

# Slice sizes within a task: bytes of text to split, and words or IDs to look up.
_SLICE_BYTES = 8 << 20
_SLICE_ITEMS = 400_000

_KEY_SCHEMA = ", ".join(f"{name} long" for name in DOCUMENT_KEY_COLUMNS)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each input row, without adding special tokens.

    A special token's string in the text is encoded as that token. Null or empty text yields no tokens. Null or duplicate
    IDs and duplicate rows are encoded normally, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    _require_byte_level(tokenizer_path)
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        *document_key(),
        null_to_empty("text").alias("text"),
    )
    with ScratchStorage(spark) as scratch:
        words_df = scratch.store(build_word_table(texts_df, tokenizer_path))
        is_common = _is_common(words_df, common_words)
        common_words_bc = spark.sparkContext.broadcast(
            words_df.filter(is_common).toArrow().sort_by([("count", "descending")])
        )
        rare_words_df = _extract_rare_words(texts_df, common_words_bc).join(
            words_df.filter(~is_common).hint("merge"), "word"
        )
        # Duplicate rows share a document key, so collect_set deduplicates their word occurrences.
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
        rare_ids_df = store(
            rare_words_df.repartition(*DOCUMENT_KEY_COLUMNS)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(ordered_ids.alias("rare_ids"))
        )
    return _assemble_token_ids(
        _index_common_words(texts_df, common_words_bc).join(
            rare_ids_df, list(DOCUMENT_KEY_COLUMNS), "left"
        ),
        common_words_bc,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with the decoded `text`, including special tokens. Other columns are kept; `text` is overwritten.

    Null and unknown IDs are skipped, null or empty arrays decode to an empty string, and invalid UTF-8 becomes U+FFFD.
    The `build_piece_table` lookup is broadcast and applied within each array, preserving token order without a shuffle.
    """
    pieces_bc = encoded_df.sparkSession.sparkContext.broadcast(
        build_piece_table(tokenizer_path)
    )

    def decode(ids: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {"ids": ids, "size": pc.list_value_length(ids).fill_null(0)}
        )
        texts = []
        for chunk in split_batch(batch, batch["size"], _SLICE_ITEMS):
            pieces = pieces_bc.value["piece"].take(
                pc.index_in(chunk["ids"].flatten(), pieces_bc.value["id"])
            )
            pieces_by_row = pa.ListArray.from_arrays(
                lengths_to_offsets(chunk["size"]).astype(np.int32),
                pieces.fill_null(b""),
            )
            texts += (
                text_bytes.decode(errors="replace")
                for text_bytes in pc.binary_join(pieces_by_row, b"").to_pylist()
            )
        return pa.array(texts, pa.string())

    return encoded_df.withColumn(
        "text", F.arrow_udf(decode, "string")(F.col("ids").cast("array<int>"))
    ).drop("ids")


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words, keeping their leading whitespace. The result shares the input's data buffer.

    A word ends where ASCII whitespace starts or where punctuation follows an ASCII letter. The tokenizer always splits
    at these boundaries too, regardless of Unicode version, and makes any further splits within a word.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    )
    text_bytes = data_buffer[text_offsets[0] : text_offsets[-1]].to_pybytes()

    def is_one_of(characters: str) -> np.ndarray:
        return np.frombuffer(
            text_bytes.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )

    is_space = is_one_of(string.whitespace)
    is_word_start = np.zeros(len(text_bytes) + 1, bool)
    is_word_start[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_one_of(_PUNCTUATION)[1:] & is_one_of(string.ascii_letters)[:-1]
    )
    # Do not split after a non-ASCII whitespace character. Matching its last two bytes is accurate enough.
    byte_values = np.frombuffer(text_bytes, np.uint8)
    non_ascii_ends = np.flatnonzero(is_word_start[1:] & (byte_values > 0x7F))
    space_suffixes = [
        int.from_bytes(chr(code_point).encode()[-2:])
        for code_point in _UNICODE_SPACE_CODE_POINTS
    ]
    is_word_start[non_ascii_ends + 1] = ~np.isin(
        byte_values[non_ascii_ends - 1].astype(int) << 8 | byte_values[non_ascii_ends],
        space_suffixes,
    )
    is_word_start[text_offsets - text_offsets[0]] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32) + text_offsets[0]
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `word` in the documents with its `count` and token `ids`."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _split_batches_into_words(batches):
            yield pa.record_batch(
                words.flatten().value_counts().flatten(), ["word", "count"]
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = token_ids(tokenizer_bc.value, batch["word"].to_pylist())
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    partial_counts_df = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    return word_counts_df.mapInArrow(
        encode_words, "word string, count long, ids array<int>"
    )


def build_piece_table(tokenizer_path: str) -> pa.RecordBatch:
    """Build a lookup table from each vocabulary `id` to the bytes of its `piece`."""
    config = _require_byte_level(tokenizer_path)
    # Byte-level BPE maps printable bytes to themselves and the rest, in order, to characters starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in id_to_token.values()
    ]
    return pa.record_batch(
        {
            "id": pa.array(list(id_to_token), pa.int32()),
            "piece": pa.array(pieces, pa.binary()),
        }
    )


def _require_byte_level(tokenizer_path: str) -> dict:
    """Load the tokenizer config, raising ValueError unless word-by-word encoding matches full-text encoding."""
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_token = any(
        token["lstrip"]
        or token["rstrip"]
        or any(char.isspace() or char in _PUNCTUATION for char in token["content"])
        for token in config["added_tokens"]
    )
    if config["normalizer"] or not is_plain_byte_level or has_cross_word_token:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return config


def _is_common(words_df: DataFrame, max_words: int) -> Column:
    """Build a predicate selecting up to `max_words` of the most frequent short words, using a frequency histogram."""
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    frequency_bucket = F.floor(F.log2("count") * 8)
    total_words = 0
    for bucket, count in (
        words_df.filter(is_short)
        .groupBy(frequency_bucket.alias("level"))
        .count()
        .sort(F.desc("level"))
        .collect()
    ):
        total_words += count
        if total_words > max_words:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _split_batches_into_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield each batch slice without its `text` column, paired with the words of its documents."""
    for batch in batches:
        for chunk in split_batch(batch, pc.binary_length(batch["text"]), _SLICE_BYTES):
            yield chunk.drop_columns("text"), split_words(
                chunk["text"].cast(pa.string())
            )


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by key across the current and previous batch, so a task emits a long run of duplicates only once."""
    previous_keys = {}
    for batch in batches:
        index_by_key = {
            key: index
            for index, key in enumerate(
                zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY_COLUMNS))
            )
        }
        new_indices, previous_keys = [
            index for key, index in index_by_key.items() if key not in previous_keys
        ], index_by_key
        yield (
            batch
            if len(new_indices) == len(batch)
            else batch.take(pa.array(new_indices, pa.int64()))
        )


def _extract_rare_words(
    texts_df: DataFrame, common_words_bc: Broadcast[pa.Table]
) -> DataFrame:
    """Return each occurrence of a `word` missing from the broadcast table, with its document key and `position`."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, words in _split_batches_into_words(_drop_recent_duplicates(batches)):
            rare_indices = pc.indices_nonzero(
                pc.invert(pc.is_in(words.values, common_words_bc.value["word"]))
            ).cast(pa.int32())
            doc_indices = (
                np.searchsorted(
                    words.offsets.to_numpy(), rare_indices.to_numpy(), side="right"
                )
                - 1
            )
            occurrences = keys.take(doc_indices).append_column(
                "position", pc.subtract(rare_indices, words.offsets.take(doc_indices))
            )
            yield occurrences.append_column("word", words.values.take(rare_indices))

    return texts_df.drop("doc_id").mapInArrow(
        extract_occurrences, f"{_KEY_SCHEMA}, position int, word string"
    )


def _index_common_words(
    texts_df: DataFrame, common_words_bc: Broadcast[pa.Table]
) -> DataFrame:
    """Encode each document as `n_words` and an `outline` of compressed 1-based common-word indices (0 if rare)."""

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for chunk, words in _split_batches_into_words(batches):
            word_indices = (
                pc.index_in(words.values, common_words_bc.value["word"])
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            # Most indices are small, so grouping their bytes by significance (byte shuffling) improves compression.
            byte_planes = (
                indices.view(np.uint8).reshape(-1, 4).T
                for indices in np.split(word_indices, words.offsets.to_numpy()[1:-1])
            )
            compressed_indices = pa.array(
                [
                    codec.compress(planes.tobytes(), asbytes=True)
                    for planes in byte_planes
                ],
                pa.binary(),
            )
            yield chunk.append_column(
                "n_words", pc.list_value_length(words)
            ).append_column("outline", compressed_indices)

    return texts_df.mapInArrow(
        index_words, f"doc_id long, {_KEY_SCHEMA}, n_words int, outline binary"
    )


def _assemble_token_ids(
    indexed_df: DataFrame, common_words_bc: Broadcast[pa.Table]
) -> DataFrame:
    """Assemble token IDs in word order. The n-th zero in `outline` maps to the n-th entry of `rare_ids`."""

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        ids_type = pa.list_(pa.int32())
        common_ids = common_words_bc.value["ids"].cast(ids_type).combine_chunks()
        for chunk in (
            chunk
            for batch in batches
            for chunk in split_batch(batch, batch["n_words"], _SLICE_ITEMS)
        ):
            compressed_docs = zip(
                chunk["outline"].to_pylist(), chunk["n_words"].to_pylist()
            )
            byte_planes = [
                np.frombuffer(codec.decompress(payload, 4 * n_words), np.uint8).reshape(
                    4, n_words
                )
                for payload, n_words in compressed_docs
            ]
            word_indices = np.hstack(byte_planes).T.copy().view(np.int32).ravel() - 1
            rare_ids = chunk["rare_ids"].flatten().cast(ids_type)
            word_indices[word_indices < 0] = len(common_ids) + np.arange(len(rare_ids))
            ids_by_word = pa.concat_arrays([common_ids, rare_ids]).take(word_indices)
            yield pa.record_batch(
                [chunk["doc_id"], concatenate_runs(ids_by_word, chunk["n_words"])],
                ["doc_id", "ids"],
            )

    return indexed_df.drop(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        assemble_batches, "doc_id long, ids array<int>"
    )
