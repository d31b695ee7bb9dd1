from __future__ import annotations

import numpy as np

from tests.helpers import values
from tests.llm.corpus import documents
from tillwire.llm import bloom


def test_filter_has_no_false_negatives_and_few_false_positives():
    members = np.arange(-50_000, 50_000)
    non_members = np.arange(10**6, 2 * 10**6)
    bloom_filter = bloom.BloomFilter(len(members))
    bloom_filter.add(members)
    assert (
        bloom_filter.contains(members).all()
        and bloom_filter.contains(non_members).mean() < 0.01
    )


def test_task_emits_repeated_hashes_twice_and_unique_hashes_once():
    [hashes] = bloom.limit_hash_repeats(
        np.array([7, 7, 7, unique_hash]) for unique_hash in range(100, 200)
    )
    assert sorted(hashes) == [7, 7, *range(100, 200)]


def test_sliced_filter_behaves_like_single_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "HASHES_PER_SLICE", 100)
    matched_df = spark.range(20_000).filter(
        bloom.might_contain(spark.range(1000), "id")
    )
    assert matched_df.filter("id < 1000").count() == 1000 and matched_df.count() < 1300


def test_dedup_decisions_apply_correctly_with_saturated_filter(spark, at_scale):
    docs = documents(spark, [(n, "text") for n in [*range(500), 2, None, None]])
    deduped_df = bloom.apply_dedup_decisions(
        docs, spark.range(400).selectExpr("id AS doc_id", "id < 3 AS kept")
    )
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(deduped_df, "doc_id")] == [
        None,
        None,
        0,
        1,
        2,
        *range(400, 500),
    ]
