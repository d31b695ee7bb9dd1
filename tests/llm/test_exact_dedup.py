from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillwire.llm import cuckoo, exact_dedup
from tillwire.llm.exact_dedup import (
    ContentIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def make_digests(numbers) -> np.ndarray:
    return np.array(
        [sha256(b"%d" % number).digest() for number in numbers], cuckoo.DIGEST_DTYPE
    )


def brute_force_exact_duplicates(rows) -> list[tuple]:
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].add((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content).digest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    )


def test_cuckoo_filter_resizes_from_stored_keys_and_supports_deletes():
    digest_set = cuckoo.DigestSet()
    hits = sum(
        len(digest_set.insert(make_digests(range(start, start + 1000))))
        for start in range(0, 30_000, 1000)
    )
    assert (
        hits < 20
        and len(digest_set.keys) == 30_000
        and 30_000 < digest_set.filter.slots.size <= 65_536
    )
    digest_set = cuckoo.DigestSet(
        digest_set.filter.slots.tobytes(), digest_set.keys.tobytes()
    )
    digest_set.delete(make_digests(range(15_000, 200_000)))
    assert digest_set.filter.contains(make_digests(range(15_000))).all()
    assert digest_set.filter.contains(make_digests(range(15_000, 30_000))).sum() < 10


@settings(deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.lists(st.integers(0, 29)))))
def test_digest_set_handles_fingerprint_and_bucket_collisions(operations):
    def make_colliding_digests(numbers):
        return np.array(
            [bytes([n // 3]) * 16 + bytes([n % 3]) * 16 for n in numbers],
            cuckoo.DIGEST_DTYPE,
        )

    digest_set, expected = cuckoo.DigestSet(), set()
    for is_insert, numbers in operations:
        (digest_set.insert if is_insert else digest_set.delete)(
            make_colliding_digests(numbers)
        )
        expected = expected | set(numbers) if is_insert else expected - set(numbers)
        assert (
            digest_set.keys.tobytes()
            == make_colliding_digests(sorted(expected)).tobytes()
        )
        assert digest_set.filter.contains(digest_set.keys).all() and np.count_nonzero(
            digest_set.filter.slots
        ) == len(expected)


def test_matches_brute_force_on_edge_cases_and_skewed_group(spark, at_scale):
    long_text = generate_text(50_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "o n e",
        "on e ",
        "One",
        "o\xa0ne",
        long_text,
        long_text + "\n",
        long_text + ".",
        *["copy"] * 100,
    ]
    rows = list(enumerate([*texts, *(generate_text(3, n % 150) for n in range(200))]))
    rows += [rows[5], rows[6]]
    docs = documents(spark, [*rows, (None, "one")])
    expected = brute_force_exact_duplicates(rows)
    assert (
        values(
            find_exact_duplicates(docs),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            "digest",
        )
        == expected
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [
        (None,),
        *((doc_id,) for doc_id, _, _, is_kept, _ in expected if is_kept),
    ]


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    rows = [
        (1, "red"),
        (2, "red"),
        (2, "blue"),
        (3, "green"),
        (3, "gr een"),
        (3, "grey"),
        (4, "grey"),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, rows))
    assert values(deduped_df, "doc_id", "text") == [
        (1, "red"),
        (2, "blue"),
        (3, "gr een"),
        (3, "grey"),
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    real_sha2 = exact_dedup.F.sha2
    monkeypatch.setattr(
        exact_dedup.F,
        "sha2",
        lambda column, bits: real_sha2(exact_dedup.F.substring(column, 1, 1), bits),
    )
    decisions_df = find_exact_duplicates(
        documents(spark, enumerate(["ab", "ac", "a b"]))
    )
    assert values(decisions_df, "doc_id", "keep_id") == [(0, 2), (1, 1), (2, 2)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_reloaded_index_supports_inserts_and_deletes(spark, tmp_path):
    first_df = documents(spark, [(1, "red"), (2, "r e d"), (3, None)])
    second_df = documents(spark, [(4, "red"), (5, "blue")])
    ContentIndex.empty(spark, shards=3).insert(first_df).save(str(tmp_path))
    query_df = documents(spark, [(10, " red"), (11, "blue"), (12, ""), (13, "green")])
    index = ContentIndex.load(spark, str(tmp_path)).insert(second_df)
    assert values(index.matches(query_df), "doc_id", "keep_id") == [
        (10, 2),
        (11, 5),
        (12, 3),
    ]
    index = index.delete(documents(spark, [(2, "red"), (6, "never there")]))
    assert values(index.matches(query_df), "doc_id", "keep_id") == [(11, 5), (12, 3)]
    assert (
        sum(len(row.keys) for row in index.filters.collect())
        == 2 * cuckoo.DIGEST_DTYPE.itemsize
    )
