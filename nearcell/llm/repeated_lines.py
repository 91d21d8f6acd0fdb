"""Deduplicate repeated runs of lines using a suffix array over line IDs.

A unique line cannot be part of a repeat, so each document is split into runs of lines that occur more than once.
Identical runs are deduplicated to their first occurrence, which handles very large duplicate groups, and the suffix
array is built over the distinct runs. No text is shuffled until the deletions are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcell.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    let,
    updated_text_columns,
    total,
)
from nearcell.llm.scratch import ScratchStorage, broadcast_if_small, store
from nearcell.llm.suffixes import BLOCK_SUFFIXES, find_longest_earlier_matches

# Shorter runs, such as a lone "Yes." or a closing brace, recur by chance.
MIN_CHARS = 30

_DIGEST_COLUMNS = ("digest_high", "digest_low")


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_lines: int = 1,
    keep_emptied: bool = True,
    report: str | None = None,
    block: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Remove runs of at least `min_lines` lines and `min_chars` characters that also start earlier in the corpus.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by document ID, then line number, so
    the first occurrence of a line is always retained. A document with all its lines removed gets empty text, or is
    dropped if `keep_emptied` is false. Only `text` and `n_chars` are modified. If set, `report` names an output column
    for the zero-based numbers of the removed lines.

    Null and empty texts are unchanged. Null IDs sort last. Rows with the same ID and text are treated as one document
    and get the same result; other ID ties are broken by a hash of the text. Empty input produces empty output.
    """
    if min(min_chars, min_lines) < 1:
        raise ValueError("a run needs at least one line and one character")
    with ScratchStorage(documents.sparkSession) as scratch:
        spans_df = _find_duplicate_spans(
            documents, min_chars, min_lines, block, scratch
        )
        line_numbers = F.sort_array(
            F.array_distinct(
                F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1)))
            )
        )
        deletions_df = store(
            spans_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(line_numbers.alias("deleted"))
        )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    joined_df = documents.select(F.struct("*").alias("row"), *document_key()).join(
        broadcast_if_small(deletions_df), list(DOCUMENT_KEY_COLUMNS), "left"
    )
    is_unchanged = F.col("deleted").isNull()
    text = F.col("row.text")
    if not keep_emptied:
        joined_df = joined_df.filter(
            is_unchanged | (F.size("deleted") < F.size(F.split(text, "\n")))
        )
    joined_df = joined_df.withColumn(
        "text",
        F.when(is_unchanged, text).otherwise(let(F.split(text, "\n"), rebuild_text)),
    )
    columns = {
        name: F.col("row")[name] for name in documents.columns
    } | updated_text_columns(documents, F.col("text"))
    if report:
        columns[report] = F.coalesce("deleted", F.array())
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))


def _find_duplicate_spans(
    documents: DataFrame,
    min_chars: int,
    min_lines: int,
    block: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Find maximal line spans [`start`, `end`) that meet the length thresholds and also start earlier in the corpus."""

    def is_long_enough(line_lengths: Column) -> Column:
        return (F.size(line_lengths) >= min_lines) & (total(line_lengths) >= min_chars)

    runs_df = scratch.store(
        _find_repeated_line_runs(documents, scratch).filter(
            is_long_enough(F.col("chars"))
        )
    )
    location = F.struct(*DOCUMENT_KEY_COLUMNS, "start")
    distinct_runs_df = runs_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(location).alias("first"),
        F.any_value("symbols").alias("symbols"),
        F.any_value("chars").alias("chars"),
    )
    distinct_runs_df = scratch.ranked(distinct_runs_df, "sequence", "first")
    full_duplicates_df = runs_df.join(
        distinct_runs_df.select(*_DIGEST_COLUMNS, "first"), list(_DIGEST_COLUMNS)
    ).filter(location != F.col("first"))

    matches_df = find_longest_earlier_matches(
        distinct_runs_df.select("sequence", "symbols"), scratch, block
    )
    matches_by_end = matches_df.groupBy(
        "sequence", (F.col("position") + F.col("length")).alias("end")
    )
    maximal_matches_df = matches_by_end.agg(F.min("position").alias("position")).join(
        distinct_runs_df, "sequence"
    )
    partial_duplicates_df = maximal_matches_df.filter(
        is_long_enough(
            F.slice("chars", F.col("position") + 1, F.col("end") - F.col("position"))
        )
    )
    partial_duplicates_df = partial_duplicates_df.select("first.*", "position", "end")
    return full_duplicates_df.select(
        *DOCUMENT_KEY_COLUMNS, "start", (F.col("start") + F.size("chars")).alias("end")
    ).union(
        partial_duplicates_df.select(
            *DOCUMENT_KEY_COLUMNS,
            F.col("start") + F.col("position"),
            F.col("start") + F.col("end"),
        )
    )


def _find_repeated_line_runs(
    documents: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Find maximal runs of repeated lines, with `start`, line IDs (`symbols`), line lengths (`chars`) and a digest."""
    keyed_df = documents.select(*document_key(), "text")
    lines_df = keyed_df.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    lines_df = scratch.store(
        lines_df.select(
            *DOCUMENT_KEY_COLUMNS,
            "number",
            F.length("line").alias("chars"),
            *_digest("line"),
        )
    )
    repeated_digests_df = (
        lines_df.groupBy(*_DIGEST_COLUMNS).count().filter(F.col("count") > 1)
    )
    line_ids_df = scratch.ranked(
        repeated_digests_df.drop("count"), "symbol", *_DIGEST_COLUMNS
    )

    # Duplicate rows share a key, so deduplicate their lines before the window shuffles that key to a single task.
    repeated_lines_df = (
        lines_df.join(broadcast_if_small(line_ids_df), list(_DIGEST_COLUMNS))
        .drop(*_DIGEST_COLUMNS)
        .distinct()
    )
    run_id = F.col("number") - F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("number")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "symbol", "chars")))
    runs_df = (
        repeated_lines_df.withColumn("skipped", run_id)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "skipped")
        .agg(sorted_lines.alias("lines"))
    )
    return runs_df.select(
        *DOCUMENT_KEY_COLUMNS,
        F.col("lines")[0]["number"].alias("start"),
        F.col("lines.symbol").alias("symbols"),
        "lines.chars",
        *_digest("lines.symbol"),
    )


def _digest(column: str) -> list[Column]:
    """Return a 128-bit hash as two columns, wide enough to make collisions negligible over a trillion values."""
    return [
        F.xxhash64(F.lit(seed), column).alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
