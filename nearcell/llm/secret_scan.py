"""Detect credentials in text using only built-in Spark functions.

Regex patterns match well-known formats. Other long tokens are scored by the log-likelihood ratio of two character-level
Markov chains: one for random strings and one for ordinary words and identifiers. Spark counts the transitions in
labelled samples. The log ratios form a fixed-size lookup table embedded as a literal, so the scan needs no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.llm.columns import find_all, in_sample, let, null_to_empty, running_maxima

# Maps each kind to (regex, secret capture group, minimum secret length). Spans with the same start sort in this order.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
KINDS = (*PATTERNS, "random")

# Valid token characters. The Markov chains have one extra state for the start of a token and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1

# Approximate number of documents sampled by `build_training_samples`.
SAMPLE_DOCUMENTS = 2000

_WORD_PAIR_PATTERN = r"(?<![\p{L}\p{N}])[A-Za-z][a-z]++ [a-z]++(?![\p{L}\p{N}])"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, in bits, of each state transition in random versus ordinary strings."""

    bits: tuple[float, ...]

    @staticmethod
    def train(samples: DataFrame) -> RandomnessModel:
        """Fit both Markov chains on the `token` and `is_random` columns, skipping rows where either is null.

        Transition probabilities are smoothed towards each chain's overall state frequencies, so rare states have
        little influence. With no samples, all log ratios are zero.
        """
        transitions_df = samples.dropna(subset=["token", "is_random"]).select(
            "is_random", F.explode(_encode_transitions(F.col("token")))
        )
        counts = {label: [0] * _NUM_STATES**2 for label in (True, False)}
        for label, transition, count in (
            transitions_df.groupBy(transitions_df.columns).count().collect()
        ):
            counts[label][transition] = count
        probability_pairs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return RandomnessModel(
            tuple(
                math.log2(p_random / p_ordinary)
                for p_random, p_ordinary in probability_pairs
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio, in bits, under the random versus the ordinary chain."""
        log_ratios = F.expr(f"array({', '.join(f'{bits:.6f}D' for bits in self.bits)})")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 12,
) -> DataFrame:
    """Return `doc_id` and secret `spans` (`kind`, `start`, `end`) per input row, with spans sorted by start, then kind.

    Offsets are zero-based code point positions, and the end is exclusive. Spans from `PATTERNS` cover the full match,
    and spans of different kinds may overlap. A `random` span is a token of at least `min_length` characters from
    `ALPHABET` that scores above `min_bits` and is not contained in a pattern match.

    Rows are scanned independently, so IDs, ties and duplicate rows do not affect the result. Null or empty text has no
    spans. Other columns are ignored, and empty input produces empty output.
    """
    text = null_to_empty("text")

    def to_spans(kind: str, matches: Column) -> Column:
        order = F.lit(KINDS.index(kind)).alias("order")
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"), order, match["end"].alias("end")
            ),
        )

    def find_pattern_matches(pattern: str, group: int, min_chars: int) -> Column:
        return F.filter(
            find_all(text, pattern),
            lambda match: F.length(F.regexp_extract(match["value"], pattern, group))
            >= min_chars,
        )

    def is_random(token: Column) -> Column:
        return model.log_ratio(token["value"]) > min_bits

    def drop_contained_tokens(sorted_spans: Column) -> Column:
        """Drop `random` spans that are contained in a pattern match.

        Tokens never overlap each other, so any earlier span that extends to a token's end must be a pattern match.
        """

        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return (span["order"] < len(PATTERNS)) | (
                span["end"] > F.coalesce(prev_max_end, F.lit(0))
            )

        max_ends = running_maxima(sorted_spans["end"])
        return let(
            max_ends,
            lambda ends: F.filter(
                sorted_spans, lambda span, i: should_keep(span, F.get(ends, i - 1))
            ),
        )

    def label_span(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["order"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    matches_by_kind = {
        kind: find_pattern_matches(*rule) for kind, rule in PATTERNS.items()
    }
    matches_by_kind["random"] = F.filter(
        find_all(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"), is_random
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(to_spans(kind, matches) for kind, matches in matches_by_kind.items())
        )
    )
    return documents.select(
        "doc_id",
        F.transform(let(sorted_spans, drop_contained_tokens), label_span).alias(
            "spans"
        ),
    )


def build_training_samples(
    documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate labelled training samples from about `sample_documents` documents of an unlabelled corpus.

    Ordinary samples are adjacent words formatted as identifiers and paths, so the model learns the corpus's own
    languages. Random samples are digests in encodings commonly used for keys.
    """
    sample_df = documents.filter(
        in_sample(F.struct("doc_id"), sample_documents, documents.count())
    )
    word_pairs = F.regexp_extract_all(
        null_to_empty("text"), F.lit(_WORD_PAIR_PATTERN), 0
    )
    word_pairs = (
        sample_df.select(F.explode_outer(word_pairs).alias("pair")).dropna().distinct()
    )

    pair = F.col("pair")
    pair_hash = F.shiftrightunsigned(F.xxhash64("pair"), 1)
    first = F.substring_index(pair, " ", 1)
    second = F.substring_index(pair, " ", -1)
    ordinary_tokens = F.array(
        F.concat(first, second),
        F.concat(F.initcap(first), second),
        F.concat(first, F.initcap(second)),
        F.concat(F.initcap(first), F.initcap(second), pair_hash % 97),
        F.concat_ws("_", first, second),
        F.concat_ws("-", F.initcap(first), F.initcap(second)),
        F.concat_ws("-", first, second, 1950 + pair_hash % 89, pair_hash % 13),
        F.concat_ws("/", first, second, pair_hash % 1_000_003),
        F.upper(F.concat_ws("_", first, second)),
        F.upper(F.concat(first, second)),
    )
    digest = F.sha2(pair, 256)
    base64 = F.base64(F.unhex(F.substring(digest, 1, 48)))
    alphanumeric = F.translate(base64, "+/", "")
    random_tokens = F.array(
        F.substring(digest, 1, 32),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    selected = [
        choices[(pair_hash % F.size(choices)).cast("int")]
        for choices in (ordinary_tokens, random_tokens)
    ]
    return word_pairs.select(
        F.stack(F.lit(2), selected[0], F.lit(False), selected[1], F.lit(True))
    ).toDF("token", "is_random")


def _encode_transitions(token: Column) -> Column:
    """Encode each (previous state, next state) transition in a token as one integer, beginning at the start state."""

    def encode_state_pairs(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    characters = F.regexp_extract_all(token, F.lit("(?s)."), 0)
    return let(
        F.transform(
            characters, lambda character: F.position(character, F.lit(ALPHABET))
        ),
        encode_state_pairs,
    )


def _transition_probabilities(counts: list[int]) -> list[float]:
    """Return the smoothed probability of each transition given its previous state."""
    state_counts = [sum(counts[state::_NUM_STATES]) + 1 for state in range(_NUM_STATES)]
    prior = [
        _NUM_STATES * state_count / sum(state_counts) for state_count in state_counts
    ]
    rows = (
        counts[start : start + _NUM_STATES]
        for start in range(0, len(counts), _NUM_STATES)
    )
    return [
        (count + pseudocount) / (sum(row) + _NUM_STATES)
        for row in rows
        for count, pseudocount in zip(row, prior)
    ]
