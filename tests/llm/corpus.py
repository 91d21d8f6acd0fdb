"""Small test corpora and plain Python reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from itertools import combinations

from nearcell.operators.frames import literal_table
from tests.comparing import get_final_plan

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "word",
    "Two WORDS",
    "two\u00a0words ÉCOLE İstanbul 𝔘𝔫𝔦 😀😀 e\u0301\x85next\u2028line\x00nul\x1cfile",
    "it's  we'll\t\t'd <|endoftext|>  <|endoftext|>x <|ENDOFTEXT|> 12,5 a.b).,  \n \n end  ",
    "x" * 20_000,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return literal_table(spark, rows, schema).repartition(3)


def generate_words(seed, num_words):
    """Generate a list of random words that shares no phrase with the list from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrd", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|InArrow", get_final_plan(df))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_duplicates(documents, shingle_size):
    """Cluster near-duplicates (Jaccard similarity >= 0.8) by comparing all document pairs that share a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in documents:
        words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    cluster_ids = components(
        shingles,
        [
            (a, b)
            for a, b in pairs
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def brute_force_deduplicate_lines(documents, min_chars, min_lines=1):
    """Scan every span of consecutive lines in order, and remove repeats that meet `min_chars` and `min_lines`."""
    seen, cleaned = set(), []
    for doc_id, text in sorted(documents):
        lines, duplicate_indices = ([] if text is None else text.split("\n")), set()
        for start, end in combinations(range(len(lines) + 1), 2):
            span = tuple(lines[start:end])
            if (
                span in seen
                and len(span) >= min_lines
                and sum(map(len, span)) >= min_chars
            ):
                duplicate_indices.update(range(start, end))
            seen.add(span)
        cleaned.append(
            (
                doc_id,
                text
                and "\n".join(
                    line for i, line in enumerate(lines) if i not in duplicate_indices
                ),
            )
        )
    return cleaned
