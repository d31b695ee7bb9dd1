"""Tests for conversation threading and formatting. All messages are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

from tests.helpers import session_conf, values
from tests.llm.corpus import documents, generate_text
from tillwire.llm import queries
from tillwire.llm.quotations import format_conversations, build_transcripts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def formatted(spark, rows):
    return format_conversations(documents(spark, rows, TURNS_SCHEMA)).cache()


def test_threads_replies_by_quoted_text_and_strips_quotes(spark):
    texts = [
        "Which oven is best\nfor sourdough?\n\nAnd which flour?",
        "A new topic: bicycles.",
        "On Monday, Sam wrote:\r\n> which OVEN is\r\n> best for sourdough?\r\n\r\nA cast-iron pot.",
        "> A new topic: bicycles.\nI like mine.\n> never said by anyone\nWho said that?",
        "> Sam wrote:\n>> Which oven is best for sourdough?\n> > And which flour?\n"
        "> A cast-iron pot.\n\n  Agreed: 2 > 1.",
        "> lost message\n> > And which flour?\nRye.",
        "> Written later.\nToo early.",
        "Written later.",
    ]
    rows = [
        *((1, turn, "user", text) for turn, text in enumerate(texts)),
        (2, 9, "assistant", "> Rye.\nElsewhere."),
    ]
    result_df = formatted(spark, rows)
    columns = (
        "conv_id",
        "position",
        "turn",
        "reply_to",
        "thread_turn",
        "depth",
        "quote_levels",
        "text",
    )
    assert values(result_df, *columns) == [
        (1, 0, 0, None, 0, 0, 0, texts[0]),
        (1, 1, 2, 0, 0, 1, 1, "A cast-iron pot."),
        (1, 2, 5, 0, 0, 1, 2, "Rye."),
        (1, 3, 4, 2, 0, 2, 2, "  Agreed: 2 > 1."),
        (1, 4, 1, None, 1, 0, 0, texts[1]),
        (1, 5, 3, 1, 1, 1, 1, "I like mine.\nWho said that?"),
        (1, 6, 6, None, 6, 0, 1, "Too early."),
        (1, 7, 7, None, 7, 0, 0, texts[7]),
        (2, 0, 9, None, 9, 0, 1, "Elsewhere."),
    ]
    assert (
        result_df.filter("conv_id = 2").first().chat
        == "<|im_start|>assistant\nElsewhere.<|im_end|>\n"
    )


def test_long_branching_conversation_is_ordered_across_partitions(spark, at_scale):
    rng = random.Random(0)
    parents = [None]
    depths = [0]
    for turn in range(1, 200):
        parents.append(0 if turn < 60 else rng.randrange(turn - 8, turn))
        depths.append(depths[parents[-1]] + 1)
    rows = [
        (1, turn, "user", f"> message {parent}\nmessage {turn}")
        for turn, parent in enumerate(parents)
    ]
    expected_order = sorted(range(200), key=lambda turn: (depths[turn], turn))
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = values(formatted(spark, rows), "position", "turn", "reply_to", "depth")
    assert actual == [
        (position, turn, parents[turn], depths[turn])
        for position, turn in enumerate(expected_order)
    ]


def test_long_conversation_is_split_into_multiple_transcripts(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "bot", "> a\nc")]
    transcripts_df = build_transcripts(
        format_conversations(documents(spark, rows, TURNS_SCHEMA), "%s: %s;"),
        most_messages=2,
    )
    assert values(transcripts_df, "part", "n_messages", "transcript") == [
        (0, 2, "user: a;bot: c;"),
        (1, 1, "user: b;"),
    ]


def test_handles_nulls_duplicates_and_long_messages(spark):
    long_text = generate_text(50_000, 1)
    rows = [
        (None, None, None, None),
        (None, 1, "user", "hello"),
        *[(None, 2, "user", "> hello\nhi")] * 2,
        (1, 0, "user", long_text),
        (1, 1, "user", f"> {long_text}\n{'>' * 20_000}\nshort"),
        (2, 0, "user", "same"),
        (2, 0, "assistant", "same"),
    ]
    result_df = formatted(spark, rows)
    assert values(result_df, "conv_id", "position", "turn", "reply_to", "text") == [
        (None, 0, None, None, ""),
        (None, 1, 1, None, "hello"),
        (None, 2, 2, 1, "hi"),
        (1, 0, 0, None, long_text),
        (1, 1, 1, 0, "short"),
        (2, 0, 0, None, "same"),
        (2, 1, 0, None, "same"),
    ]
    assert (
        result_df.filter("turn IS NULL").first().role == "unknown"
        and formatted(spark, []).isEmpty()
    )


def test_conversations_without_quotes_preserve_order_and_text(spark, corpus):
    input_rows = values(
        queries.read(spark, corpus, "conversations"), "conv_id", "turn", "role", "text"
    )
    assert values(queries.chat_transcripts(spark, corpus), "conv_id", "transcript") == [
        (
            conv_id,
            "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in turns
            ),
        )
        for conv_id, turns in groupby(input_rows, lambda turn: turn[0])
    ]
