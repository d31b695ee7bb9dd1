"""Deduplicate lines that repeat across documents, such as menus, footers and licence notices.

Most lines are unique and need not be shuffled. The first scan passes only 8-byte hashes through two Bloom filters: a
hash already in the once-seen filter is added to the twice-seen filter. The second scan selects candidate lines that
match the twice-seen filter. Only these are shuffled, compared exactly and kept in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.llm.bloom import (
    BloomFilter,
    BroadcastBloomFilter,
    limit_hash_repeats,
    build_filter,
    might_contain,
)
from tillwire.llm.texts import (
    WHITESPACE,
    iter_chunks,
    select_texts_with_id,
    prepare_text_tasks,
)
from tillwire.operators.joins import salted_join
from tillwire.sources.scratch import ScratchDir, checkpoint

_HASHES_PER_BATCH = 2**16


def dedup_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove lines that are duplicated across documents.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and the zero-based ``dropped`` line numbers
    for each document.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that appears in multiple documents is kept only in the one with the smallest id, which
    retains all its occurrences.

    Null or empty text counts as one empty line. Rows with a null id are excluded. Duplicate rows count as the same
    document: they are not deduplicated against each other, and each produces an output row.
    """
    texts = select_texts_with_id(docs)
    prepare_text_tasks()
    with ScratchDir(docs.sparkSession) as scratch:
        twice_seen = build_filter(
            scratch.keep(_extract_line_hashes(texts, min_length)), seen_twice
        )
        dropped = checkpoint(
            _find_duplicate_lines(
                scratch.keep(_find_candidate_lines(texts, twice_seen, min_length)),
                scratch,
            )
        )
    is_candidate = might_contain(dropped, "doc_id")
    # Use a shuffle hash join to avoid sorting the texts. The line numbers compress so well that their file size is
    # not a safe basis for a broadcast join.
    joined = texts.filter(is_candidate).join(
        dropped.hint("shuffle_hash"), "doc_id", "left"
    )
    return _remove_dropped_lines(
        joined.unionByName(texts.filter(~is_candidate), allowMissingColumns=True)
    )


def _extract_keyed_lines(chunk: pa.RecordBatch, min_length: int) -> pa.Table:
    """Return ``doc_id``, ``line``, the normalized ``key`` and its ``hash`` for lines long enough to deduplicate."""
    lines = pc.split_pattern(chunk["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE))
    doc_idx = lines.value_parent_indices().to_numpy()
    line_numbers = (
        np.arange(len(keys), dtype=np.int32) - lines.offsets.to_numpy()[doc_idx]
    )
    table = pa.table(
        {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "line": line_numbers,
            "key": keys.cast(pa.binary()),
        }
    )
    table = table.filter(pc.greater_equal(pc.utf8_length(keys), min_length))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, table["key"].to_numpy()), np.uint64, len(table)
    )
    return table.append_column("hash", pa.array(hashes.view(np.int64)))


def _extract_line_hashes(texts: DataFrame, min_length: int) -> DataFrame:
    """Emit each line's ``hash`` once per document that contains it.

    Each hash is limited to roughly two occurrences per task, since the filters only count up to two.
    """

    def hash_distinct_lines(chunk: pa.RecordBatch) -> np.ndarray:
        doc_hashes = (
            _extract_keyed_lines(chunk, min_length)
            .group_by(["doc_id", "hash"], use_threads=False)
            .aggregate([])
        )
        return doc_hashes["hash"].to_numpy()

    def emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"hash": hashes})
            for hashes in limit_hash_repeats(
                map(hash_distinct_lines, iter_chunks(batches))
            )
        )

    return texts.mapInArrow(emit_hashes, "hash bigint")


def seen_twice(hashes: np.ndarray) -> np.ndarray:
    """Return the hashes for the twice-seen filter: all repeated hashes, plus any Bloom filter false positives."""
    once_seen = BloomFilter(len(hashes))
    duplicates = []
    for batch in np.array_split(hashes, 1 + len(hashes) // _HASHES_PER_BATCH):
        distinct, counts = np.unique(batch, return_counts=True)
        duplicates.append(distinct[once_seen.contains(distinct) | (counts > 1)])
        once_seen.add(distinct)
    return np.unique(np.concatenate(duplicates))


def _find_candidate_lines(
    texts: DataFrame, twice_seen: BroadcastBloomFilter, min_length: int
) -> DataFrame:
    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lines = _extract_keyed_lines(chunk, min_length)
            yield from lines.filter(
                twice_seen.contains(lines["hash"].to_numpy())
            ).drop_columns("hash").to_batches()

    return texts.mapInArrow(filter_candidates, "doc_id bigint, line int, key binary")


def _find_duplicate_lines(candidates: DataFrame, scratch: ScratchDir) -> DataFrame:
    """For each document, return the numbers of the lines that also appear in a document with a smaller id."""
    id_ranges = candidates.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    # Materialize the aggregate: Spark can split a skewed join against a table, but not directly against an aggregate.
    duplicate_keys = scratch.keep(
        id_ranges.filter("first_id < last_id").drop("last_id")
    )
    duplicates = salted_join(
        candidates, duplicate_keys, ["key"], F.struct("doc_id", "line")
    ).filter("doc_id != first_id")
    return duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("dropped")
    )


def _remove_dropped_lines(texts: DataFrame) -> DataFrame:
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    with_lines = texts.select(
        "doc_id", "text", F.split("text", "\n").alias("lines"), dropped.alias("dropped")
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    rejoined = F.array_join(
        F.transform(kept_line_numbers, lambda line_number: F.get("lines", line_number)),
        "\n",
    )
    deduped_text = F.when(F.size("dropped") > 0, rejoined).otherwise(F.col("text"))
    return with_lines.select(
        "doc_id",
        deduped_text.alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        "dropped",
    )
