"""Replay a stored table through a stream to rebuild the stream's output tables or test restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwire.sources.scratch import ScratchDir
from tillwire.sources.tables import Source, zstd_writer
from tillwire.streaming.runner import read_landing_stream


def assign_batches(df: DataFrame, num_batches: int) -> DataFrame:
    """Assign each row of a file-based table to a batch by hashing its row index, regardless of content.

    This simulates worst-case arrival: a till's rows are out of order and duplicates are spread across batches.
    """
    return df.withColumn(
        "batch", F.pmod(F.xxhash64("_metadata.row_index"), F.lit(num_batches))
    )


def replay(
    source: Source,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Land a table in batches. After each one, restart the stream with ``start_query`` and wait for it to finish."""
    spark = source.spark
    with ScratchDir(spark) as scratch:
        zstd_writer(assign_batches(source.read(table), num_batches)).partitionBy(
            "batch"
        ).parquet(scratch.path)
        batch_dirs = [name for name in scratch.names() if name.startswith("batch=")]
        if not batch_dirs:
            # An empty table still needs one batch so that the stream creates its output tables.
            source.read(table).write.parquet(f"{scratch.path}/empty")
        for index, name in enumerate(batch_dirs or ["empty"]):
            scratch.move(name, f"landed/{index}")
            start_query(
                read_landing_stream(spark, table, f"{scratch.path}/landed")
            ).awaitTermination()
