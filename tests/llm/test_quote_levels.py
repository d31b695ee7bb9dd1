"""Tests for quote level parsing. All messages are synthetic."""

from __future__ import annotations

import random
import re

import xxhash

from tests.llm.corpus import documents
from tillwire.llm.quote_levels import parse_quotes


def line_by_line(text):
    body = re.sub(
        r"(?m)^[^\n]*wrote:[ \t]*\n(?=(?:\s*\n)?[ \t]*>)",
        "",
        (text or "").replace("\r\n", "\n"),
    )
    lines = [
        (re.match(r"[> \t]*", line)[0].count(">"), line) for line in body.split("\n")
    ]
    passages = set()
    for level in dict(lines):
        normalized = "\n".join(
            "".join(line.lstrip("> \t").lower().split()) if line_level == level else ""
            for line_level, line in lines
        )
        for passage in filter(
            None,
            (
                part.replace("\n", "")
                for part in [normalized, *normalized.split("\n\n"), *normalized.split()]
            ),
        ):
            passages.add(
                (
                    level,
                    int.from_bytes(
                        xxhash.xxh3_64_digest(passage.encode()), signed=True
                    ),
                    len(passage),
                )
            )
    return (
        "\n".join(line for level, line in lines if not level).strip("\n"),
        max(lines)[0],
        passages,
    )


def parsed(spark, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", parse_quotes().alias("found"))
        .collect()
    )
    return [
        (text, levels, set(map(tuple, passages)))
        for _, (text, levels, passages) in sorted(rows)
    ]


def test_matches_line_by_line_reference_on_random_messages(spark, at_scale):
    rng = random.Random(0)
    parts = [
        *"\n\n\n> \t\r\xa0\u3000aAÉ語😀",
        "\r\n",
        "\n> ",
        "\n> ",
        "\n>> ",
        "\n > >",
    ]
    parts += ["Kim wrote:", " wrote: \n"]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)),
    ]
    assert parsed(spark, texts) == list(map(line_by_line, texts))


def test_texts_without_content_return_no_passages(spark):
    assert parsed(spark, [None, "\n", ">>"]) == [
        ("", 0, set()),
        ("", 0, set()),
        ("", 2, set()),
    ]
    assert parsed(spark, []) == []
