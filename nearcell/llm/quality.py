"""Quality rules for documents and for the hosts that they come from, in built-in functions only.

Each document is measured once, within its own row. Failures are counted per host, and each host's rate is shrunk
towards a beta prior that is fitted to all hosts, so that three bad pages do not condemn a host but three thousand do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    let,
    null_to_empty,
)
from nearcell.llm.scratch import broadcast_if_small, store

SYMBOL_PATTERN = "[#*$%&|<>]"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# The prior weighs as much as this many documents at least and at most.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """The limits for one document, and the shrunk share of failing documents above which a host is blocked."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.6

    def failures(self) -> dict[str, Column]:
        """For each rule, whether a row with the `MEASURES` breaks it."""
        words, (shortest, longest) = F.col("n_words"), self.word_length
        return {
            "too_short": words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                shortest * words, longest * words
            ),
        }


def evaluate_document_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row: `doc_id`, `host`, the `MEASURES`, `failed_rules`, `host_rate`, `host_blocked`, `kept`.

    A document is kept if it breaks no rule and its host is not blocked. A null or empty text has no words, and so is
    too short. Documents with a null host are judged on their own and have a null `host_rate`. A null id is like any
    other, each of several equal rows counts, other columns are ignored, and an empty table gives an empty one.
    """
    return _apply_quality_rules(documents, host, rules).drop(*DOCUMENT_KEY_COLUMNS)


def filter_by_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns unchanged."""

    def host_key(column: str) -> Column:
        return F.xxhash64(F.col(column).cast("string")).alias("key_host")

    rejected = store(
        _apply_quality_rules(documents, host, rules)
        .filter(~F.col("kept"))
        .select(*DOCUMENT_KEY_COLUMNS, host_key("host"))
    )
    keyed = documents.select(
        F.struct("*").alias("row"), *document_key(), host_key(host)
    )
    return keyed.join(
        broadcast_if_small(rejected), rejected.columns, "left_anti"
    ).select("row.*")


def evaluate_hosts(outcomes: DataFrame, max_rate: float) -> DataFrame:
    """From rows with `host` and `failed`: each host's `documents`, `failures`, `host_rate` and `host_blocked`."""
    by_host = outcomes.filter(F.col("host").isNotNull()).groupBy("host")
    hosts = store(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumns({"host_rate": rate, "host_blocked": rate > max_rate})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit the beta distribution of the hosts' true failure rates by its moments.

    Every host counts once, so a giant does not set the prior. The part of the variance of the observed rates that
    small samples would show anyway is taken off. Where the hosts say nothing about their spread, the prior is weak.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    if variance is None or noise == 1 or mean in (0, 1):
        return weakest / 2, weakest / 2
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = (
        min(max(1 / correlation - 1, weakest), strongest)
        if correlation > 0
        else strongest
    )
    return mean * strength, (1 - mean) * strength


def compute_text_metrics(text: Column) -> Column:
    """A struct of the `MEASURES` of a text that is not null.

    Lines count only if they have a word, and a duplicate line equals an earlier one. A repeat word lies in a window of
    three words that the text has more than once.
    """

    def measure(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.when(F.size(words) > 3, _count_repeated_words(words)).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values, strict=True)
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    worded_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != ""
    )
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: measure(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows puts equal ones side by side. The leading hash only makes comparing them cheap."""

    def window(at: Column) -> Column:
        content = F.concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return F.struct(
            F.xxhash64(content).alias("hash"), content.alias("content"), at.alias("at")
        )

    def covered(ordered: Column) -> Column:
        def words_of_both(place: Column) -> Column:
            return F.array(
                *(
                    ordered[place - back]["at"] + step
                    for back in (0, 1)
                    for step in range(3)
                )
            )

        later = F.sequence(F.lit(1), F.size(ordered) - 1)
        repeats = F.filter(
            later,
            lambda place: ordered[place]["content"] == ordered[place - 1]["content"],
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, words_of_both))))

    return let(
        F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)),
        covered,
    )


def _apply_quality_rules(
    documents: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    measures = F.inline(F.array(compute_text_metrics(null_to_empty("text"))))
    measured = store(
        documents.select(
            "doc_id",
            *document_key(),
            F.col(host).cast("string").alias("host"),
            measures,
        )
    )
    broken = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in rules.failures().items()))
    )
    outcomes = measured.withColumns(
        {"failed_rules": broken, "failed": F.size(broken) > 0}
    )
    hosts = evaluate_hosts(outcomes, rules.max_host_failure_rate).select(
        "host", "host_rate", "host_blocked"
    )
    judged = outcomes.join(broadcast_if_small(hosts), "host", "left").fillna(
        {"host_blocked": False}
    )
    kept = (~F.col("failed") & ~F.col("host_blocked")).alias("kept")
    return judged.select(
        "doc_id",
        *DOCUMENT_KEY_COLUMNS,
        "host",
        *METRIC_COLUMNS,
        "failed_rules",
        "host_rate",
        "host_blocked",
        kept,
    )
