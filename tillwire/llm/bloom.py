"""Bloom filters that are built in slices on the executors and broadcast to all tasks.

They avoid shuffling wide rows: a row that the filter rules out stays in its partition. Filter size is capped at
``MOST_FILTER_BYTES``. Beyond that capacity the false positive rate rises, which costs time but never affects results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.session import register_pickle_by_value

MOST_FILTER_BYTES = 128 * 2**20
# Target number of hashes per filter slice. Each slice is built by a single task.
HASHES_PER_SLICE = 2**20
# Each hash sets six bits in a single word. Four hashes per word give a false positive rate of about 0.4%.
_BITS_PER_HASH = 6
_HASHES_PER_WORD = 4


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes each output bit depend on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def limit_hash_repeats(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each hash at most twice per buffer of about a million, so frequent hashes do not skew the shuffle."""

    def cap_duplicates(buffer: list[np.ndarray]) -> np.ndarray:
        distinct, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return np.append(distinct, distinct[counts > 1])

    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch)
        if size >= HASHES_PER_SLICE:
            yield cap_duplicates(buffer)
            buffer, size = [], 0
    if buffer:
        yield cap_duplicates(buffer)


def _get_word_masks(
    hashes: np.ndarray, words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each hash, given the number of ``words`` in the filter."""
    mixed = mix64(hashes)
    remixed = mix64(mixed)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << ((remixed >> np.uint64(6 * i)) & np.uint64(63))
    return (mixed % np.uint64(words)).astype(np.int64), masks


class BloomFilter:
    """A Bloom filter over 64-bit hashes. Lookups may return false positives but never false negatives."""

    def __init__(self, capacity: int, max_bytes: int = MOST_FILTER_BYTES) -> None:
        self.words = np.zeros(
            max(1, min(ceil(capacity / _HASHES_PER_WORD), max_bytes // 8)), np.uint64
        )

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *_get_word_masks(hashes, len(self.words)))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        word_idx, masks = _get_word_masks(hashes, len(self.words))
        return self.words[word_idx] & masks == masks


@dataclass(frozen=True)
class BroadcastBloomFilter:
    """A Bloom filter broadcast as the words and offsets of its slices. A hash maps to slice ``hash mod slices``."""

    slices: Broadcast

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        words, offsets = self.slices.value
        slice_ids = hashes % (len(offsets) - 1)
        word_idx, masks = _get_word_masks(
            hashes, offsets[slice_ids + 1] - offsets[slice_ids]
        )
        return words[offsets[slice_ids] + word_idx] & masks == masks


def build_filter(
    hashes: DataFrame, selector: Callable[[np.ndarray], np.ndarray] = np.unique
) -> BroadcastBloomFilter:
    """Build a broadcast Bloom filter from the ``hash`` values that ``selector`` picks out of each complete slice.

    ``hashes`` is scanned twice and must not be heavily skewed towards any single value.
    """
    num_slices = max(1, ceil(hashes.count() / HASHES_PER_SLICE))
    max_slice_bytes = MOST_FILTER_BYTES // num_slices

    def build_slice(table: pa.Table) -> pa.Table:
        selected = selector(table["hash"].to_numpy())
        slice_filter = BloomFilter(len(selected), max_slice_bytes)
        slice_filter.add(selected)
        return pa.table(
            {"slice": table["slice"][:1], "words": [slice_filter.words.tobytes()]}
        )

    register_pickle_by_value()
    grouped = hashes.select(
        "hash", F.pmod("hash", F.lit(num_slices)).alias("slice")
    ).groupBy("slice")
    bytes_by_slice = dict(
        grouped.applyInArrow(build_slice, "slice bigint, words binary").collect()
    )
    slice_words = [
        np.frombuffer(bytes_by_slice.get(slice_id, bytes(8)), np.uint64)
        for slice_id in range(num_slices)
    ]
    words_and_offsets = np.concatenate(slice_words), np.cumsum(
        [0, *map(len, slice_words)]
    )
    return BroadcastBloomFilter(
        hashes.sparkSession.sparkContext.broadcast(words_and_offsets)
    )


def might_contain(keys: DataFrame, key: str) -> Column:
    """Return a predicate that is true for every row whose ``key`` column is in ``keys``, with some false positives.

    ``keys`` is scanned twice and should contain few or no duplicate keys.
    """
    key_hash = F.xxhash64(F.col(key).cast(keys.schema[key].dataType))
    bloom_filter = build_filter(keys.select(key_hash.alias("hash")))

    def probe_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.contains(hashes.to_numpy()))

    return F.arrow_udf(probe_filter, "boolean")(key_hash)


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Drop the documents rejected in ``decisions`` (``doc_id``, ``kept``) and keep one row per accepted document.

    The row with the longest text is kept, regardless of row order. Documents without a decision are retained, and
    nearly all of them bypass the shuffle.

    Args:
        extra_keys: additional join keys that distinguish documents with the same id, each mapping a column of
            ``decisions`` to an expression over ``docs``.
    """
    is_candidate = might_contain(decisions, "doc_id")
    keys = ["doc_id", *extra_keys]
    key_cols = (value.alias(name) for name, value in extra_keys.items())
    candidates = docs.filter(is_candidate & F.isnotnull("doc_id")).select(
        F.struct("*").alias("row"), "doc_id", *key_cols
    )
    longest = F.max_by(
        "row", F.struct(F.length("row.text"), F.xxhash64("row.text"))
    ).alias("row")
    deduped = (
        candidates.groupBy(*keys)
        .agg(longest)
        .join(decisions.filter("NOT kept").select(*keys), keys, "left_anti")
    )
    return docs.filter(~is_candidate | F.isnull("doc_id")).unionByName(
        deduped.select("row.*")
    )
