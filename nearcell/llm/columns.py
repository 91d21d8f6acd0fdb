"""Shared column expressions for strings and arrays. None of them uses a Python UDF."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Names of the columns returned by `document_key`.
DOCUMENT_KEY_COLUMNS = ("key_id", "key_text")

_MAX_LONG = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> list[Column]:
    """Return non-null join keys. The text hash distinguishes rows that share a `doc_id`, and null IDs sort last."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))
    return [
        doc_id.alias(DOCUMENT_KEY_COLUMNS[0]),
        F.xxhash64(null_to_empty("text")).alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def in_sample(key: Column | str, sample_size: int, num_rows: int) -> Column:
    """Return a predicate that samples about `sample_size` of `num_rows` rows by key hash, regardless of partitioning."""
    fraction = min(1.0, sample_size / max(num_rows, 1))
    return F.shiftrightunsigned(F.xxhash64(key), 11) < fraction * 2**53


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element re-evaluation in higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array."""
    return _prefix_scan(
        numbers, lambda current, previous: current + F.coalesce(previous, F.lit(0))
    )


def running_maxima(numbers: Column) -> Column:
    """Return the inclusive prefix maxima of an integer array."""
    return _prefix_scan(numbers, F.greatest)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, avoiding n copies of a growing array.

    `combine` receives null as its second argument for positions before the start of the array.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(acc, lambda x, i: combine(x, F.get(acc, i - stride)))

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<long>"), scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of `start`, `end` and `value`.

    Offsets are zero-based code point offsets with exclusive ends. The pattern must not match the empty string.
    """

    def with_offsets(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        end_offsets = running_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            end_offsets,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` with the n-th element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, value: F.concat_ws("", gap, value),
    )
    return F.array_join(segments, "")


def updated_text_columns(documents: DataFrame, text: Column) -> dict[str, Column]:
    """Return the column updates that replace `text` and recompute `n_chars` if that column exists."""
    length_columns = {
        name: F.length(text).cast(dtype)
        for name, dtype in documents.dtypes
        if name == "n_chars"
    }
    return {"text": text} | length_columns
