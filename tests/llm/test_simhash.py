from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillwire.llm import queries, simhash


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_duplicates(rows) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    )


def test_corpus_near_duplicates_match_brute_force(spark, corpus):
    expected = brute_force_near_duplicates(
        values(queries.read(spark, corpus, "documents"), "doc_id", "text")
    )
    actual = values(
        queries.near_copies(spark, corpus), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    ]


def test_edge_cases_and_near_duplicates_match_brute_force(spark, at_scale):
    base = generate_text(600, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_text(60_000, 2),
        *[base] * 20,
        *(f"{base} {generate_text(n // 4, n)}" for n in range(60)),
    ]
    rows = [*enumerate(texts), (7, texts[7])]
    docs_df = documents(spark, [*rows, (None, base)])
    expected = brute_force_near_duplicates(rows)
    actual = values(
        simhash.find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert [
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ] == expected


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    base = generate_text(2000, 1)
    docs_df = documents(
        spark,
        [(3, base), (2, f"{base} more"), (4, "alone"), (4, "alone"), (None, base)],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and values(deduped_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
    ]


@pytest.mark.parametrize(
    ("most_bits", "segments", "bucket"),
    [(0, None, 3), (1, None, 3), (2, None, 999), (2, None, 3), (2, 4, 3), (3, 2, 3)],
)
def test_finds_all_pairs_within_hamming_distance_despite_bucket_skew(
    spark, monkeypatch, most_bits, segments, bucket
):
    monkeypatch.setattr(simhash, "MOST_PER_BUCKET", bucket)
    rng = random.Random(most_bits)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [0, 1, 2, 15, 16, 30, 31, 32, 33, 47, 48, 62, 63]
    flipped = (
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for _ in range(500)
    )
    fingerprints = dict(enumerate(sorted(set(flipped))))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges_df = simhash.find_similar_fingerprints(
        documents(spark, signed_rows, "node bigint, fingerprint bigint"),
        most_bits,
        segments,
    )
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= most_bits
    }
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == expected


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
