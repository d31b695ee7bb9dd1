from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import values
from tests.llm.corpus import documents
from tillwire.llm import top_k

SCHEMA = "vec_id bigint, embedding array<float>"
COLUMNS = ("query_id", "rank", "vec_id", "score")
small_vectors = st.lists(st.integers(-3, 3), min_size=3, max_size=3)


@pytest.mark.parametrize(
    "unit", [1, 2**24 + 1, 2**29 + 1], ids=["doubles", "longs", "big_integers"]
)
@settings(deadline=None)
@given(
    st.lists(small_vectors, min_size=1, max_size=60),
    st.lists(small_vectors, min_size=1),
    st.integers(1, 5),
)
def test_early_termination_preserves_results_and_ties(unit, vectors, queries, k):
    vectors, queries = unit * np.array(vectors), unit * np.array(queries)
    result = top_k.SortedListIndex(vectors).search(
        queries, k, np.arange(len(queries)) - 1
    )
    expected = []
    for query_idx, query in enumerate(queries):
        ranked = sorted(
            (query_idx, -(vector @ query), row)
            for row, vector in enumerate(vectors)
            if row != query_idx - 1
        )
        expected += ranked[:k]
    assert (
        list(zip(result.queries, -result.scores, result.rows, strict=True)) == expected
    )


def test_low_dimensional_search_prunes_most_vectors():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    assert (
        top_k.SortedListIndex(vectors)
        .search(np.array([[5, -7]]), 10, np.array([-1]))
        .scored[0]
        < 3000
    )


def test_batched_queries_terminate_independently():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    result = top_k.SortedListIndex(vectors).search(
        np.array([[1, 0], [5, 7], [0, 0]]), 10, np.full(3, -1)
    )
    sparse_count, dense_count, all_tied_count = result.scored
    assert sparse_count < 200 < dense_count < 5000 < all_tied_count == len(vectors)


def test_tiled_search_matches_brute_force_on_edge_case_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_QUERIES_PER_TEAM", 16)
    monkeypatch.setattr(top_k, "_ROWS_PER_PRODUCT", 7)
    rng = random.Random(0)
    valid_vectors = [[rng.randint(-4, 4) / 2048 for _ in range(4)] for _ in range(80)]
    valid_vectors += [
        *[[0.5] * 4] * 40,
        [0.0] * 4,
        [],
        [1.0],
        [2.0**40] * 4,
        [-(2.0**40)] * 4,
    ]
    invalid_vectors = [
        None,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf, 0.0],
        [-math.inf],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (0, valid_vectors[0]),
        (None, [9.0] * 4),
    ]
    vectors_df = top_k.quantize(documents(spark, rows, SCHEMA))
    quantized = [[math.floor(1024 * x) for x in vector] for vector in valid_vectors]
    expected = []
    for query_id, query in enumerate(quantized):
        dot_products = {
            n: sum(a * b for a, b in zip(query, candidate, strict=False))
            for n, candidate in enumerate(quantized)
        }
        ranked = sorted(
            (-max(min(p, 2**63 - 1), -(2**63)), n)
            for n, p in dot_products.items()
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(ranked[:10], start=1)
        ]
    assert (
        values(top_k.search(vectors_df, vectors_df, most_components=120), *COLUMNS)
        == expected
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = top_k.quantize(documents(spark, [(1, [1.0]), (2, [-0.5])], SCHEMA))
    assert values(
        top_k.search(vectors_df.filter("vec_id = 1"), vectors_df), *COLUMNS
    ) == [(1, 1, 2, -1024 * 512)]
    assert (
        top_k.search(vectors_df, vectors_df.limit(0)).isEmpty()
        and top_k.search(vectors_df.limit(0), vectors_df).isEmpty()
    )


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_by_id_is_independent_of_row_order(spark, step):
    rows = [(1, [2, 1]), (1, [1, 3]), (2, [5, 0]), (2, [4, 9]), (3, [1, 1])]
    vectors_df = spark.createDataFrame(
        rows[::step], "vec_id bigint, vector array<bigint>"
    )
    result_df = top_k.search(vectors_df.filter("vec_id = 1"), vectors_df)
    assert values(result_df, "rank", "vec_id", "score") == [(1, 2, 31), (2, 3, 4)]
