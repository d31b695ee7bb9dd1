from __future__ import annotations

import random

import numpy as np

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillwire.llm.line_dedup import dedup_lines, seen_twice


def brute_force_dedup_lines(rows: list[tuple[int, str | None]]) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        dropped = {
            n
            for n, key in enumerate(keys)
            if len(key) >= 10 and first_doc_ids.setdefault(key, doc_id) != doc_id
        }
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )
        results.append((doc_id, deduped_text, len(lines), sorted(dropped)))
    return results


def run_dedup_lines(spark, rows):
    return values(
        dedup_lines(documents(spark, rows)), "doc_id", "text", "n_lines", "dropped"
    )


def test_duplicate_line_is_kept_only_in_first_document(spark):
    first_text = "All rights reserved\nshort one\nAll rights reserved\nÉÉÉÉÉÉÉÉÉÉ"
    second_text = "\tALL RIGHTS RESERVED\r\nshort one\néééééééééé\nall rights reserved"
    assert run_dedup_lines(
        spark,
        [
            (7, second_text),
            (-3, first_text),
            (9, "all rights reserved"),
            (None, first_text),
        ],
    ) == [
        (-3, first_text, 4, []),
        (7, "short one\néééééééééé", 4, [0, 3]),
        (9, "", 1, [0]),
    ]


def test_matches_brute_force_with_edge_cases_skew_and_saturated_filters(
    spark, at_scale
):
    rng = random.Random(1)
    texts = [
        "\n".join(
            [
                "the same footer",
                *(generate_text(2, rng.randrange(400)) for _ in range(6)),
            ]
        )
        for _ in range(150)
    ]
    long_text = "\n".join(generate_text(3, n % 1500) for n in range(30_000))
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                long_text,
                "a line of its own",
            ]
        )
    )
    rows += [rows[-1], rows[5]]
    assert run_dedup_lines(spark, rows) == brute_force_dedup_lines(rows)


def test_empty_input_returns_no_rows(spark):
    assert run_dedup_lines(spark, []) == []


def test_seen_twice_finds_all_duplicates_with_few_false_positives():
    hashes = np.random.default_rng(0).permutation(
        np.append(np.arange(300_000), np.arange(1000))
    )
    candidates = seen_twice(hashes)
    assert np.isin(np.arange(1000), candidates).all() and len(candidates) < 2000
