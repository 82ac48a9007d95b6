"""Tests for chat formatting. All turns and attachments are synthetic."""

import random

from pyspark.sql import functions as F

from cratebook.llm import chat
from tests.helpers import create_df, collect_rows

TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"
PARTS_DDL = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in chat.PART_FIELDS.items())}>>"


def parse_formatted_chats(formatted):
    text = F.col("text")
    parsed = formatted.orderBy("conv_id", "segment").select(
        chat.parse_turns(text), chat.extract_span_text(text, F.col("loss_spans"))
    )
    return [
        (list(map(tuple, turns)), loss_text) for turns, loss_text in parsed.collect()
    ]


def test_special_tokens_in_text_and_roles_are_escaped_and_round_trip(spark):
    rng = random.Random(0)
    special_tokens = [
        chat.TURN,
        chat.SAYS,
        chat.END,
        "<|image|>",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
    ]
    fragments = [
        *special_tokens,
        "<",
        "[",
        "|",
        "\\",
        "s>",
        "<\\|",
        "$1",
        "\n",
        "🌙",
        "\ufeff",
        "a",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    messages = [
        (rng.choice(["user", "assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(600)
    ]
    messages.append(("assistant", "long <s> " * 50_000))
    turns = create_df(
        spark,
        TURNS_DDL,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
    )
    formatted = chat.format_conversations(turns.withColumn("parts", F.lit("extra")))
    assert parse_formatted_chats(formatted) == [
        (messages, "".join(text for role, text in messages if role == "assistant"))
    ]
    assert [formatted.first().text.count(x) for x in special_tokens] == [
        len(messages)
    ] * 3 + [0] * 6


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "ref": "cat.png", "width": 57, "height": 56},
        {"type": "text", "text": "What is <|image|>?"},
        {"type": "audio", "ref": "purr.wav", "seconds": 1.5},
        {"type": "document", "ref": "vet.pdf", "pages": 2},
    ]
    answer = [
        {"text": "A cat."},
        {"type": "image", "ref": "b.png"},
        {"type": "video"},
        None,
    ]
    rows = [(1, 0, "user", question), (1, 1, "assistant", answer), (1, 2, "user", None)]
    turns = create_df(
        spark, f"conv_id bigint, turn bigint, role string, content {PARTS_DDL}", rows
    )
    [row] = chat.format_conversations(turns, F.col("content")).collect()
    assert row.text == (
        "<|turn|>user<|says|><|image|>\nWhat is <\\|image|>?\n<|audio|>\n<|document|><|end|>"
        "<|turn|>assistant<|says|>A cat.\n<|image|>\n<|attachment|>\n<|end|>"
        "<|turn|>user<|says|><|end|>"
    )
    assert [
        (x.type, x.ref, row.text[x.start : x.end], x.tokens) for x in row.attachments
    ] == [
        ("image", "cat.png", "<|image|>", 6),
        ("audio", "purr.wav", "<|audio|>", 38),
        ("document", "vet.pdf", "<|document|>", 512),
        ("image", "b.png", "<|image|>", 1),
        ("video", None, "<|attachment|>", 1),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["A cat.", ""]
    assert row.expanded_tokens == 3 * 4 + 5 + 6 + 38 + 512 + 2


def test_ordering_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [(None, None, "user", "last"), (None, 0, "user", "b"), (None, 0, None, None)]
    rows += [(None, 0, "user", "a")] * 2
    assert parse_formatted_chats(
        chat.format_conversations(create_df(spark, TURNS_DDL, rows))
    ) == [
        ([("", ""), ("user", "a"), ("user", "a"), ("user", "b")], ""),
        ([("user", "last")], ""),
    ]


def test_splits_long_conversation_into_segments(spark):
    turns = create_df(spark, TURNS_DDL, [(1, n, "assistant", str(n)) for n in range(7)])
    segments = parse_formatted_chats(
        chat.format_conversations(turns, turns_per_segment=3)
    )
    assert [loss_text for _, loss_text in segments] == ["012", "345", "6"]


def test_empty_input(spark):
    assert (
        collect_rows(chat.format_conversations(create_df(spark, TURNS_DDL, []))) == []
    )
