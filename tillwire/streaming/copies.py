"""Streaming deduplication that tolerates heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

# Number of Arrow batches a task deduplicates at a time, which bounds its memory use.
_ARROW_BATCHES_PER_CHUNK = 32


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each chunk of a partition, without a shuffle. Intended for narrow rows."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batched(batches, _ARROW_BATCHES_PER_CHUNK)
        ):
            yield from chunk.group_by(chunk.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop duplicate rows, including across micro-batches. If ``keys`` identify a row, only they are kept in state.

    Spark has no map-side deduplication for streams, and would shuffle every duplicate to the task holding its state.
    """
    return (deduplicate_locally(df) if df.isStreaming else df).dropDuplicates(keys)
