"""Apply URL allowlists and blocklists of any size using only built-in Spark functions.

Each URL is expanded into candidate lookup keys, one per combination of host suffix and path prefix. Candidates are
equi-joined to the rules on a short prefix of their SHA-256 digests, matches are verified against the full digests,
and the most specific rule takes precedence.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.llm.columns import let, null_to_empty
from nearcell.llm.scratch import broadcast_if_small, store

# Number of leading hex digits of the digest used as the join key.
PREFIX_DIGITS = 8

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_digits: int = PREFIX_DIGITS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the applied `rule` (or null) and `verdict` for each (`page_id`, `url`) row.

    Rules have a `verdict` (allow or block), a `host` and a `path`. A rule matches URLs on its host or a subdomain
    whose path starts with the rule's path. The longest rule takes precedence, with ties going to block rules, then to
    the longer host. If no rule matches, `default` applies. Rules without a verdict or host are ignored, and rules
    without a path match every path.

    The host extends from the first `://` to the next `/`, `?`, `#` or the end, with ASCII letters lowercased. The path
    extends from there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`. Null IDs and duplicate
    rows are evaluated like any other row, other columns are ignored, and empty input produces empty output.
    """

    def build_digest_columns(lookup_key: Column, name: str) -> list[Column]:
        digest = F.sha2(lookup_key, 256)
        join_key = F.conv(F.substring(digest, 1, prefix_digits), 16, 10).cast("long")
        return [
            join_key.alias(f"{name}_prefix"),
            F.unhex(digest).alias(f"{name}_digest"),
        ]

    host = _ascii_lower(F.col("host"))
    path = null_to_empty("path")
    valid_rules_df = rules.filter(F.col("verdict").isNotNull() & (F.col("host") != ""))
    hashed_rules_df = store(
        valid_rules_df.select(
            "verdict",
            host.alias("rule_host"),
            path.alias("rule_path"),
            *build_digest_columns(_lookup_key(host, path), "rule"),
        )
    )

    url = null_to_empty("url")
    url_parts = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias(
        "host"
    ), F.regexp_extract(url, _URL_PATTERN, 2).alias("path")
    # Group duplicate rows only within their input partition, so no single task has to write every copy of a row.
    parsed_df = pages.select(
        "page_id", *url_parts, F.spark_partition_id().alias("partition")
    )
    exploded_df = parsed_df.select(
        "*",
        F.posexplode_outer(_candidate_lookup_keys(hashed_rules_df)).alias(
            "number", "expression"
        ),
    )
    candidates_df = exploded_df.select(
        *parsed_df.columns, "number", *build_digest_columns(F.col("expression"), "url")
    )
    # Deduplicate rules so each candidate matches at most once and counting first candidates gives a page's row count.
    precedence = F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"),
        (F.col("verdict") == "block").alias("blocks"),
        F.length("rule_host").alias("host_length"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "verdict",
    )
    deduped_rules_df = hashed_rules_df.groupBy(
        hashed_rules_df.drop("verdict").columns
    ).agg(F.max_by("verdict", precedence).alias("verdict"))
    # Use a range predicate instead of equality to keep the full digest out of the join key.
    is_digest_match = F.col("url_digest").between(
        F.col("rule_digest"), F.col("rule_digest")
    )
    joined_df = candidates_df.join(
        broadcast_if_small(store(deduped_rules_df)),
        (F.col("url_prefix") == F.col("rule_prefix")) & is_digest_match,
        "left",
    )
    best_matches_df = joined_df.groupBy(parsed_df.columns).agg(
        F.max(precedence).alias("best"),
        F.count_if(F.coalesce("number", F.lit(0)) == 0).alias("rows"),
    )
    with_duplicates_df = best_matches_df.select(
        "*", F.explode(F.sequence(F.lit(1), "rows"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return with_duplicates_df.select("page_id", "host", "path", "best.rule", verdict)


def _candidate_lookup_keys(rules_df: DataFrame) -> Column:
    """Build the array of lookup keys that could match a rule for `host` and `path`.

    The rules' host and path structure bounds the number of keys, regardless of URL length. Path prefixes end after
    each slash and at the length of each rule path that has no trailing slash.
    """
    ends_in_slash = F.col("rule_path").endswith("/")
    max_labels, max_slashes, partial_path_lengths = rules_df.agg(
        F.max(F.regexp_count("rule_host", F.lit(r"\.")) + 1),
        F.max(F.when(ends_in_slash, F.regexp_count("rule_path", F.lit("/")))),
        F.collect_set(F.when(~ends_in_slash, F.length("rule_path"))),
    ).first()

    def extract_substrings(
        col_name: str, separator: str, max_segments: int | None, direction: int
    ) -> Column:
        counts = F.sequence(
            F.lit(1),
            F.least(
                F.lit(max_segments or 1), F.size(F.split(col_name, f"[{separator}]"))
            ),
        )
        return F.transform(
            counts,
            lambda count: F.call_function(
                "substring_index", F.col(col_name), F.lit(separator), count * direction
            ),
        )

    directory_lengths = F.transform(
        extract_substrings("path", "/", max_slashes, 1),
        lambda directory: F.length(directory) + 1,
    )
    prefix_lengths = F.concat(
        directory_lengths, F.lit(sorted(partial_path_lengths)).cast("array<int>")
    )
    path_prefixes = F.array_distinct(
        F.transform(prefix_lengths, lambda length: F.left("path", length))
    )

    def build_keys(paths: Column) -> Column:
        host_suffixes = extract_substrings("host", ".", max_labels, -1)
        return F.flatten(
            F.transform(
                host_suffixes,
                lambda host: F.transform(paths, lambda path: _lookup_key(host, path)),
            )
        )

    return let(path_prefixes, build_keys)


def _lookup_key(host: Column, path: Column) -> Column:
    """Concatenate host and path with `#`, a delimiter that cannot appear in either URL component."""
    return F.concat(host, F.lit("#"), path)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
