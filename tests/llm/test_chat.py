"""Tests for chat formatting and round-trip parsing. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from nearcell.llm import chat, queries
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_udfs, table

TURN_SCHEMA = "conv_id long, turn long, role string"
PARTS_SCHEMA = f"{TURN_SCHEMA}, parts array<struct<{', '.join(f'{name}: {kind}' for name, kind in chat.PART_FIELDS.items())}>>"


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        yield conv_id, len(conv_turns), full_digest, len(
            assistant_text
        ), assistant_digest


def test_sample_conversations_match_expected_digests(spark, sample_dir):
    turns_df = queries.read_table(spark, sample_dir, "conversations")
    digests_df = queries.conversation_digests(turns_df).drop("formatted_chars")
    assert_rows(digests_df, expected_digests(turns_df.collect()))
    assert_no_python_udfs(digests_df)


def test_embedded_special_tokens_and_edge_cases_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "é😀",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|image|>",
    ]
    roles = ["user", "assistant", "assistant", None, "two\nlines\\", "<|im_end|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        "\\<|" * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(5000)),
    ]
    turns = [
        (rng.choice([1, 1, None, i]), i, rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    turns += [
        (-2, None, "assistant", "last"),
        *[(-2, 0, "user", "b")] * 2,
        (-2, 0, "user", "a"),
    ]
    conflicting_df = table(spark, turns, f"{TURN_SCHEMA}, text string").withColumns(
        {"parts": F.lit(1), "section": F.lit("x")}
    )
    assert_rows(
        queries.conversation_digests(conflicting_df).drop("formatted_chars"),
        expected_digests(turns),
    )


def test_attachments_become_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "é<"},
        {"type": "unheard of", "text": "|image|> "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
        {"type": "text", "text": "ok"},
    ]
    turns_df = table(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)],
        PARTS_SCHEMA,
    )
    (example,) = chat.format_conversations(turns_df).collect()
    assert example.formatted == (
        "<|im_start|>user\né<\\|image|> <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|><|image|>ok<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("image", None, 256),
    ]
    assert [
        tuple(attachment)[1:] for attachment in example.attachments
    ] == expected and example.attachment_tokens == 809
    encoded = example.formatted.encode()
    assert all(
        encoded.startswith(f"<|{attachment.type}|>".encode(), attachment.start)
        for attachment in example.attachments
    )
    assert [encoded[start:end] for start, end in example.loss_spans] == [
        b"<|document|><|image|>ok"
    ]

    sections = (
        chat.format_conversations(turns_df, max_turns=2).orderBy("section").collect()
    )
    assert (
        len(sections) == 2
        and "".join(section.formatted for section in sections) == example.formatted
    )


def test_splits_skewed_conversation_regardless_of_turn_numbers(spark):
    rows = [(7, None, "user", None)] * 250 + [
        (8, 10**exponent, "user", None) for exponent in range(9)
    ]
    examples_df = chat.format_conversations(
        table(spark, rows, PARTS_SCHEMA), max_turns=100
    )
    turn_counts_df = examples_df.select(
        "conv_id", "section", F.size(chat.parse_turns("formatted"))
    )
    assert_rows(turn_counts_df, [(7, 0, 100), (7, 1, 100), (7, 2, 50), (8, None, 9)])


def test_empty_table(spark):
    assert_rows(chat.format_conversations(table(spark, [], PARTS_SCHEMA)), [])
