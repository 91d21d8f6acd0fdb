"""Tests for the suffix array and line deduplication, compared with brute-force implementations."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from nearcell.llm import queries
from nearcell.llm.repeated_lines import MIN_CHARS, drop_repeated_lines
from nearcell.llm.scratch import ScratchStorage
from nearcell.llm.suffixes import (
    find_longest_earlier_matches,
    build_suffix_array,
    with_common_prefix_lengths,
)
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, brute_force_deduplicate_lines

_RNG = random.Random(2)
SEQUENCES = [[7] * 19, [1, 2] * 9, [1, 2] * 4, [], [3], [7] * 19]
SEQUENCES += [_RNG.choices([1, 2, 7], k=_RNG.randint(1, 16)) for _ in range(60)]
SUFFIXES = [
    (symbols[offset:], seq_id, offset)
    for seq_id, symbols in enumerate(SEQUENCES)
    for offset in range(len(symbols))
]


def sequences(spark):
    return table(spark, enumerate(SEQUENCES), "sequence long, symbols array<long>")


def test_suffix_array_is_sorted_with_correct_lcp_lengths(spark):
    sorted_suffixes = sorted(SUFFIXES)
    expected = [
        (
            rank,
            seq_id,
            offset,
            len(commonprefix([symbols, sorted_suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (symbols, seq_id, offset) in enumerate(sorted_suffixes)
    ]
    with ScratchStorage(spark) as scratch:
        assert_rows(
            with_common_prefix_lengths(
                build_suffix_array(sequences(spark), scratch)[0], sequences(spark)
            ),
            expected,
        )


def test_finds_longest_earlier_matches_across_many_blocks(spark):
    expected = [
        (
            seq_id,
            offset,
            max(
                (
                    len(commonprefix([symbols, earlier]))
                    for earlier, _, _ in SUFFIXES[:i]
                ),
                default=0,
            ),
        )
        for i, (symbols, seq_id, offset) in enumerate(SUFFIXES)
    ]
    with ScratchStorage(spark) as scratch:
        assert_rows(
            find_longest_earlier_matches(sequences(spark), scratch, block=5),
            [row for row in expected if row[2]],
        )


def test_sample_documents_match_brute_force(spark, sample_dir, sample_texts):
    deduplicated_df = queries.deduplicated_lines(spark, sample_dir)
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        brute_force_deduplicate_lines(sample_texts, MIN_CHARS),
    )
    assert deduplicated_df.filter("n_removed_lines > 0").count() > 100


def test_removes_short_lines_only_within_long_repeated_runs(spark):
    rng = random.Random(4)
    lines = ["", "yes", "no", "}", "a longer line"]
    texts = [
        "\n".join(rng.choices([*lines, str(rng.random())], k=rng.randint(1, 25)))
        for _ in range(120)
    ]
    documents = list(
        enumerate([*texts, *texts[:5] * 30, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    deduplicated_df = drop_repeated_lines(
        table(spark, documents), min_chars=20, min_lines=3, block=64
    )
    assert_rows(deduplicated_df, brute_force_deduplicate_lines(documents, 20, 3))


def test_removes_very_long_repeated_runs(spark):
    lines = [f"line {i}" for i in range(5000)]
    documents = [
        (1, "\n".join(lines)),
        (2, "\n".join([*lines[2500:], *lines[:2500], "new"])),
    ]
    assert_rows(
        drop_repeated_lines(table(spark, documents)), [documents[0], (2, "new")]
    )


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    line = "a line that is long enough to count"
    rows = [(None, f"{line}\nend"), (1, line), (1, line), (2, line), (3, None), (4, "")]
    documents_df = table(spark, rows).withColumns(
        {"n_chars": F.lit(-1), "deleted": F.lit("mine"), "row": F.lit(0)}
    )
    expected = [
        (None, "end", 3),
        (1, line, 35),
        (1, line, 35),
        (3, None, None),
        (4, "", 0),
    ]
    assert_rows(
        drop_repeated_lines(documents_df, keep_emptied=False),
        [(*row, "mine", 0) for row in expected],
    )


def test_empty_table(spark):
    assert_rows(drop_repeated_lines(table(spark, []), report="deleted"), [])


def test_deduplicates_line_repeated_within_one_document(spark):
    line = "a line that is long enough to count\n"
    assert_rows(drop_repeated_lines(table(spark, [(1, line * 5000)])), [(1, line)])
