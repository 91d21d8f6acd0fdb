"""Pack tokenized documents into fixed-length training sequences.

Documents are tokenized once and stored as pieces. The packing plan is computed from the histogram of piece lengths,
which has at most `window` rows. The n-th piece of each length is assigned to the plan's n-th slot for that length, so
each task processes only its own pieces and token ids are shuffled only in the final join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from nearcell.llm.batches import concatenate_runs, lengths_to_offsets, split_batch
from nearcell.llm.columns import null_to_empty
from nearcell.llm.packing_plan import plan_layouts
from nearcell.llm.scratch import ScratchStorage, broadcast_if_small, store
from nearcell.llm.vocabulary import load_tokenizer, token_ids
from nearcell.operators.frames import literal_table

CONTEXT_LENGTH = 4096

# Per-task limits: bytes of text tokenized at a time, and approximate bytes of words held in the token id cache.
_SLICE_BYTES = 4 << 20
_MEMORY_BYTES = 16 << 20
_WORDS_PER_CALL = 200


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than the window are split,
    into full windows and a remainder. `start` is the piece's token offset in its document, `offset` is its token
    offset in its sequence, and `ids` holds its token ids as little-endian uint32 values.

    A null or empty text encodes to just `end_id`. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal length are assigned in id order. Other columns are ignored. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("the window must hold a token")
    pieces = _tokenize_and_split(documents, tokenizer_path, end_id, window).withColumn(
        "piece", F.monotonically_increasing_id()
    )
    pieces = store(pieces)
    assigned_pieces = pieces.join(
        broadcast_if_small(
            assign_pieces_to_sequences(
                pieces.select("length", "doc_id", "start", "piece"), window
            )
        ),
        "piece",
    )
    return assigned_pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id` into `ids` padded to the window and piece `lengths`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.call_function(
        "rpad", ids, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def assign_pieces_to_sequences(pieces: DataFrame, window: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each unique `piece` based on its `length`. Other columns break ties."""
    spark = pieces.sparkSession
    histogram = dict(pieces.groupBy("length").count().collect())
    schema = "length long, first long, last long, copies long, first_sequence long, first_offset long"
    placement_ranges = F.broadcast(
        literal_table(spark, _plan_placement_ranges(histogram, window), schema)
    )
    with ScratchStorage(spark) as scratch:
        numbered_pieces, _ = scratch.numbered(
            pieces, "number", "length", *pieces.drop("length").columns
        )
        assigned_pieces = numbered_pieces.join(placement_ranges, "length").filter(
            F.col("number").between(F.col("first"), F.col("last"))
        )
        return store(
            assigned_pieces.selectExpr(
                "piece",
                "first_sequence + (number - first) div copies AS sequence_id",
                "first_offset + (number - first) % copies * length AS offset",
            )
        )


def _plan_placement_ranges(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple]:
    """Yield the plan as index ranges over the pieces sorted by length. The window alone bounds the range count."""
    lengths = sorted(histogram)
    next_index = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    sequence_id = 0
    for _, contents, repeats in plan_layouts(histogram, window):
        offset = 0
        for length, count in contents:
            first_index = next_index[length]
            next_index[length] += count * repeats
            yield length, first_index, next_index[
                length
            ] - 1, count, sequence_id, offset
            offset += count * length
        sequence_id += repeats


def _tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    tokenizer = load_tokenizer(tokenizer_path)
    probe_ids, first_word_ids, second_word_ids = token_ids(
        tokenizer, [" One, \t\n\x0b\x0c\r two ", "One,", "two"]
    )
    if drops_whitespace := probe_ids == first_word_ids + second_word_ids:
        tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_uncached(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            token_ids(broadcast_tokenizer.value, texts.to_pylist()),
            pa.list_(pa.uint32()),
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (
            _CachingWordEncoder(broadcast_tokenizer.value).encode_texts
            if drops_whitespace
            else encode_uncached
        )
        for batch in batches:
            for sub_batch in split_batch(
                batch, pc.binary_length(batch["text"]), _SLICE_BYTES
            ):
                encoded = encode(sub_batch["text"])
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(
                    encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id
                )
                token_counts = np.diff(offsets).astype(np.int64) + 1
                piece_counts = -(-token_counts // window)
                doc_indices = np.repeat(np.arange(len(sub_batch)), piece_counts)
                starts = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(piece_counts)[doc_indices]
                ) * window
                lengths = np.minimum(token_counts[doc_indices] - starts, window)
                piece_bytes = pa.array(
                    [
                        piece.tobytes()
                        for piece in np.split(ids, lengths_to_offsets(lengths)[1:-1])
                    ]
                )
                columns = [
                    sub_batch["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    token_counts[doc_indices],
                    piece_bytes,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class _CachingWordEncoder:
    """An encoder that caches the token ids of recently seen words. Requires a tokenizer that drops whitespace.

    Cache misses are tokenized in newline-delimited batches, so the tokenizer must have a dedicated newline token.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dictionary_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.dictionary.take(cache_misses))
        ids = self._ids.take(cache_indices)
        if self._words.nbytes > _MEMORY_BYTES:
            self._words, self._ids = words.dictionary, ids
        return concatenate_runs(
            ids.take(words.indices), pc.list_value_length(word_lists)
        )

    def _learn(self, words: pa.Array) -> None:
        texts, ids = words.to_pylist(), []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            ids += token_ids(
                self._tokenizer,
                ["\n".join(texts[start : start + _WORDS_PER_CALL]) + "\n"],
            )[0]
        ids = np.array(ids, np.uint32)
        newline_indices = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        offsets = np.append(
            0, newline_indices - np.arange(len(newline_indices))
        ).astype(np.int32)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.ListArray.from_arrays(offsets, np.delete(ids, newline_indices)),
            ]
        )
