"""Exact deduplication using a sharded cuckoo filter index of SHA-256 digests.

Texts are compared by *content*: the text with all ASCII whitespace removed. Only digests are shuffled to the shards.
A digest with no filter hit is unique to one document, so that text need not be shuffled. Candidate duplicates are
grouped by digest and compared byte for byte, so hash collisions cannot affect the result.

``find_exact_duplicates`` processes a single table. ``ContentIndex`` retains the filters to support incremental inserts
and deletes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.llm.bloom import apply_dedup_decisions, limit_hash_repeats, might_contain
from tillwire.llm.cuckoo import DIGEST_DTYPE, DigestSet
from tillwire.llm.texts import (
    WHITESPACE,
    select_texts_with_id,
    pack,
    distribute_texts,
    unpack,
    sanitize_text,
)
from tillwire.operators.joins import salted_join
from tillwire.session import register_pickle_by_value, get_shuffle_partitions
from tillwire.sources.folders import Folder
from tillwire.sources.scratch import ScratchDir, checkpoint
from tillwire.sources.tables import empty_table

# A shard's keys take 32 MB at this size.
DIGESTS_PER_SHARD = 2**20

_DIGESTS_PER_BATCH = 2**13
_FILTERS_SCHEMA = "shard int, slots binary, keys binary"
_CONTENT_SCHEMA = "digest binary, content string, keep_id bigint, shard int"


def _remove_whitespace(text: Column | str) -> Column:
    return F.regexp_replace(text, f"[{WHITESPACE}]+", "")


def _compute_digest(content: Column | str) -> Column:
    return F.unhex(F.sha2(content, 256))


def _with_content_digest(texts: DataFrame) -> DataFrame:
    normalized = texts.select(
        "doc_id",
        F.length("text").alias("n_chars"),
        _remove_whitespace("text").alias("content"),
    )
    return normalized.withColumn("digest", _compute_digest("content"))


def _filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply dedup decisions by id and digest, so that other texts with the same id are unaffected."""
    return apply_dedup_decisions(
        docs, decisions, digest=_compute_digest(_remove_whitespace(sanitize_text()))
    )


def _compute_shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def _to_numpy(digests: pa.Array) -> np.ndarray:
    return unpack(digests)[0].view(DIGEST_DTYPE)


def _to_arrow(digests: np.ndarray) -> pa.Array:
    return pack(
        np.frombuffer(digests.tobytes(), np.uint8),
        np.arange(len(digests) + 1) * DIGEST_DTYPE.itemsize,
    )


def _insert(live: DigestSet, digests: np.ndarray) -> np.ndarray:
    batches = np.array_split(digests, 1 + len(digests) // _DIGESTS_PER_BATCH)
    return np.concatenate([live.insert(batch) for batch in batches])


def _lookup(live: DigestSet, digests: np.ndarray) -> np.ndarray:
    return digests[live.filter.contains(digests)]


def _delete(live: DigestSet, digests: np.ndarray) -> np.ndarray:
    live.delete(digests)
    return digests[:0]


def _apply_to_shards(
    filters: DataFrame,
    digests: DataFrame,
    shards: int,
    operation: Callable[[DigestSet, np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``operation`` to each shard's digests and return one row per shard with its new state and ``hits``."""

    def limit_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in limit_hash_repeats(
            _to_numpy(batch["digest"]) for batch in batches
        ):
            yield pa.record_batch({"digest": _to_arrow(chunk)})

    def process_shard(
        shard_key: tuple[pa.Scalar, ...], state: pa.Table, incoming: pa.Table
    ) -> pa.Table:
        live = DigestSet(**(state.drop_columns("shard").to_pylist() or [{}])[0])
        hits = _to_arrow(
            np.unique(operation(live, _to_numpy(incoming["digest"].combine_chunks())))
        )
        new_state = {
            "shard": pa.array(shard_key),
            "slots": [live.filter.slots.tobytes()],
            "keys": [live.keys.tobytes()],
        }
        return pa.table(
            {**new_state, "hits": pa.ListArray.from_arrays([0, len(hits)], hits)}
        )

    register_pickle_by_value()
    sharded = (
        digests.select("digest")
        .mapInArrow(limit_repeats, "digest binary")
        .withColumn("shard", _compute_shard_id(shards))
    )
    cogrouped = filters.groupBy("shard").cogroup(sharded.groupBy("shard"))
    return cogrouped.applyInArrow(
        process_shard, f"{_FILTERS_SCHEMA}, hits array<binary>"
    )


def _load_candidate_content(
    docs: DataFrame, digests: DataFrame, shard_results: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Rescan ``docs`` for the content of documents with a digest hit. May include a few false positives."""
    hits = shard_results.select(F.explode("hits").alias("digest"))
    candidate_ids = scratch.keep(
        salted_join(digests, hits, ["digest"], "doc_id", "left_semi")
        .select("doc_id")
        .distinct()
    )
    return scratch.keep(
        _with_content_digest(
            select_texts_with_id(docs)
            .filter(might_contain(candidate_ids, "doc_id"))
            .distinct()
        )
    )


def _resolve_duplicates(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each candidate duplicate."""
    spark = docs.sparkSession
    shards = max(
        get_shuffle_partitions(spark), ceil(digests.count() / DIGESTS_PER_SHARD)
    )
    shard_results = _apply_to_shards(
        empty_table(spark, _FILTERS_SCHEMA), digests, shards, _insert
    )
    with ScratchDir(spark) as scratch:
        candidates = _load_candidate_content(docs, digests, shard_results, scratch)
        longest_id = F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id"))
        groups = candidates.groupBy("digest", "content").agg(
            longest_id.alias("keep_id"), F.count("*").alias("group_size")
        )
        members = salted_join(
            candidates, scratch.keep(groups), ["digest", "content"], "doc_id"
        )
        return checkpoint(
            members.select("doc_id", "digest", "n_chars", "keep_id", "group_size")
        )


def _compute_document_digests(docs: DataFrame) -> DataFrame:
    return checkpoint(_with_content_digest(distribute_texts(docs)).drop("content"))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each document.

    Among documents with equal content, the one with the longest text in code points is kept, with ties broken by
    smallest id. Null text is treated as empty. Duplicate rows count once, different texts that share an id are
    evaluated independently, and rows with a null id are excluded.
    """
    digests = _compute_document_digests(docs)
    resolved = digests.distinct().join(
        _resolve_duplicates(docs, digests), digests.columns, "left"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return resolved.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row per document kept by ``find_exact_duplicates``. Rows with a null id are preserved."""
    decisions = _resolve_duplicates(docs, _compute_document_digests(docs))
    return _filter_by_decisions(
        docs, decisions.selectExpr("doc_id", "digest", "doc_id = keep_id AS kept")
    )


@dataclass(frozen=True)
class ContentIndex:
    """Incremental deduplication index with one filter per shard and text content partitioned by shard.

    The index is immutable: ``insert`` and ``delete`` return a new index, which can be saved to a new directory. Nulls,
    duplicate rows and shared ids are handled as in ``find_exact_duplicates``.
    """

    filters: DataFrame
    content: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> ContentIndex:
        """Create an empty index.

        Filters resize automatically, but ``shards`` is fixed: allow one per ``DIGESTS_PER_SHARD`` expected texts.
        """
        return cls(
            empty_table(spark, _FILTERS_SCHEMA),
            empty_table(spark, _CONTENT_SCHEMA),
            shards,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContentIndex:
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
        content = spark.read.schema(_CONTENT_SCHEMA).parquet(f"{path}/content")
        return cls(filters, content, int(Folder(spark, path).read_text("shards")))

    def save(self, path: str) -> None:
        """Write the index to a new directory. It cannot be loaded until the write completes."""
        self.filters.write.parquet(f"{path}/filters")
        self.content.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            f"{path}/content"
        )
        Folder(self.filters.sparkSession, path).publish_text("shards", str(self.shards))

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``digest`` and the matching ``keep_id`` for documents whose content is in the index."""
        digests = _compute_document_digests(docs)
        shard_results = _apply_to_shards(
            self.filters.drop("keys"), digests, self.shards, _lookup
        )
        with ScratchDir(docs.sparkSession) as scratch:
            candidates = _load_candidate_content(docs, digests, shard_results, scratch)
            shard_ids = [
                row[0]
                for row in candidates.select(_compute_shard_id(self.shards))
                .distinct()
                .collect()
            ]
            might_match = F.col("shard").isin(shard_ids) & might_contain(
                candidates.select("digest").distinct(), "digest"
            )
            matched = salted_join(
                candidates,
                self.content.filter(might_match),
                ["digest", "content"],
                "doc_id",
            )
            return checkpoint(matched.select("doc_id", "digest", "keep_id"))

    def insert(self, docs: DataFrame) -> ContentIndex:
        """Add texts that are not yet indexed, each under the id kept by ``find_exact_duplicates``."""
        new_docs = _filter_by_decisions(
            select_texts_with_id(docs),
            self.matches(docs).withColumn("kept", F.lit(False)),
        )
        sharded = _with_content_digest(
            drop_exact_duplicates(checkpoint(new_docs))
        ).withColumn("shard", _compute_shard_id(self.shards))
        added = checkpoint(
            sharded.withColumnRenamed("doc_id", "keep_id").drop("n_chars")
        )
        return self._after(_insert, added, self.content.unionByName(added))

    def delete(self, docs: DataFrame) -> ContentIndex:
        """Remove indexed texts that match ``docs``, so that they are treated as new if seen again."""
        removed = checkpoint(self.matches(docs).select("digest").distinct())
        return self._after(
            _delete, removed, self.content.join(removed, "digest", "left_anti")
        )

    def _after(
        self, operation: Callable, digests: DataFrame, content: DataFrame
    ) -> ContentIndex:
        filters = _apply_to_shards(self.filters, digests, self.shards, operation).drop(
            "hits"
        )
        return ContentIndex(checkpoint(filters), content, self.shards)
