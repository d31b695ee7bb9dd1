"""Exact top-k inner-product search using the threshold algorithm.

Vectors are partitioned into shards and queries into blocks, and Spark pairs every block with every shard. Each task
sorts its shard by each dimension and scans the sorted lists best first. It stops once the upper bound at the current
depth falls below a query's k-th score, since no unseen vector can then beat it (Fagin, Lotem and Naor,
"Optimal Aggregation Algorithms for Middleware", 2003). Queries run in batches so that one matrix product scores a
batch's candidates, and each query terminates at its own threshold. A task emits at most k rows per query.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwire.session import register_pickle_by_value

_INT64_INFO = np.iinfo(np.int64)
# Sized so that each matrix product yields about a million scores.
_QUERIES_PER_TEAM = 128
_ROWS_PER_PRODUCT = 8192
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. Components are clamped to
    the int64 range.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_embeddings = embeddings.filter(F.isnotnull("vec_id") & is_finite)
    return valid_embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


class TopKResult(NamedTuple):
    """Parallel arrays of results, sorted by query and then best first. ``scored`` counts the rows scored per query."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


class SortedListIndex:
    """An index over a matrix of vectors that stores the row indices sorted by each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        # List d sorts dimension d in ascending order, and list dimensions + d in descending order.
        self._lists = np.concatenate([ascending, ascending[:, ::-1]])
        self._dimension_of_list = np.tile(np.arange(len(ascending)), 2)
        self._largest = np.abs(vectors.astype(float)).max(initial=0)

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> TopKResult:
        """Return each query's top ``k`` rows, skipping its excluded row (-1 for none). Ties go to the lower index."""
        size = len(self._vectors)
        # A row's cost is row - size * score: a single sort key for descending score, then ascending row index.
        sentinel = size * int(
            2 * np.abs(queries.astype(float)).sum(axis=1).max() * self._largest + 1
        )
        exact_dtype = (
            np.float64
            if sentinel < 2**53
            else np.int64 if sentinel < _INT64_INFO.max else object
        )
        queries, costs = queries.astype(exact_dtype), np.full(
            (len(queries), k), sentinel, exact_dtype
        )
        weights = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        # Zero-weight lists do not contribute to the bound, but an all-zero query must still scan one list.
        scan_mask = weights != 0
        scan_mask[:, 0] |= ~scan_mask.any(axis=1)
        active = np.arange(len(queries))
        n_scored = np.zeros(len(queries), int)
        seen = np.zeros(size, bool)
        depth = 0
        while len(active) and not seen.all():
            is_candidate = np.zeros_like(seen)
            start, depth = depth, min(max(k, 2 * depth), size)
            is_candidate[self._lists[scan_mask[active].any(axis=0), start:depth]] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen[new_rows] = True
            n_scored[active] += len(new_rows)
            for rows in np.array_split(
                new_rows, 1 + len(new_rows) // _ROWS_PER_PRODUCT
            ):
                candidate_costs = rows - size * _compute_inner_products(
                    queries[active], self._vectors[rows]
                )
                candidate_costs[excluded_rows[active, None] == rows] = sentinel
                costs[active] = np.partition(
                    np.hstack([costs[active], candidate_costs]), k - 1
                )[:, :k]
            frontier = self._vectors[self._lists[:, depth - 1], self._dimension_of_list]
            # An unseen row that equals the k-th score could still win the tie-break.
            active = active[
                -size * _compute_inner_products(weights[active], frontier)
                <= costs[active, -1]
            ]
        costs.sort()
        top_costs = costs[costs < sentinel]
        rows = (top_costs % size).astype(np.int64)
        scores = (-(top_costs // size)).astype(np.int64)
        return TopKResult(np.nonzero(costs < sentinel)[0], rows, scores, n_scored)


def _compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in the dtype of ``queries``. Only Python ints can exceed int64 and need clamping."""
    products = queries @ vectors.astype(queries.dtype).T
    return (
        products.clip(_INT64_INFO.min, _INT64_INFO.max)
        if products.dtype == object
        else products
    )


def _to_matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix of their zero-padded vectors."""
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    ids = table["vec_id"].to_numpy()
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        # Deduplicate deterministically: every tile must pick the same vector for an id, regardless of row order.
        order = np.lexsort([*matrix.T[::-1], ids])
        first_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, matrix[first_indices]


def _replicate_to_blocks(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it for every partition on the other side of the cogroup."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return df.select(
        "vec_id",
        "vector",
        partition_id.alias(partition_col),
        replica_id.alias(replica_col),
    )


def _parts(df: DataFrame, most_components: int) -> int:
    """Return the number of partitions needed once all vectors are padded to the maximum length."""
    count, max_length = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, ceil(count * (max_length or 1) / most_components))


def search(
    queries: DataFrame, vectors: DataFrame, k: int = 10, most_components: int = 2**22
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. A query never matches the vector with its own id, and
    ties go to the smaller ``vec_id``. For duplicate ids, the lexicographically smallest vector is used. Shorter vectors
    are zero-padded, and scores are clamped to the int64 range.

    Args:
        most_components: approximate maximum number of vector components per shard or query block. A task needs about
            80 bytes per component. Every shard is shuffled once per block, so larger values reduce shuffle volume.
    """

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block or not shard:
            return _RESULT_SCHEMA.empty_table()
        dimensions = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (block, shard)
            ),
        )
        ids, matrix = _to_matrix(shard, dimensions)
        query_ids, query_matrix = _to_matrix(block, dimensions)
        excluded_rows = np.where(
            np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        index, batch_results = SortedListIndex(matrix), []
        for start in range(0, len(query_matrix), _QUERIES_PER_TEAM):
            batch = slice(start, start + _QUERIES_PER_TEAM)
            result = index.search(query_matrix[batch], k, excluded_rows[batch])
            batch_results.append(
                [query_ids[batch][result.queries], ids[result.rows], result.scores]
            )
        return pa.table(
            list(np.concatenate(batch_results, axis=1)), schema=_RESULT_SCHEMA
        )

    register_pickle_by_value()
    n_blocks = _parts(queries, most_components)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(_parts(vectors, most_components), ceil(n_cores / n_blocks))
    query_groups = _replicate_to_blocks(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    vector_groups = _replicate_to_blocks(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
