"""Estimate input size and detect key skew, so that operators can choose an execution strategy.

Sizes are the estimates that Spark uses to plan broadcasts. They are exact for a freshly written table but
too high after a filter, join or aggregation, so checkpoint a small result before estimating its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum row count for a hot key. Such a key has hundreds of rows in the sample, so sampling will not miss it.
HOT_ROWS = 50_000
SAMPLE_FRACTION = 0.01
# Maximum number of hot keys to return. Any other key accounts for less than 0.1% of the rows.
MOST_HOT_KEYS = 1000

# The amount of compressed JSON that one core processes in a few tenths of a second.
_BYTES_PER_TASK = 128 * 2**10
# Spark's approximate minimum file split size. Parquet row groups are never split.
_BYTES_PER_SPLIT = 4 * 2**20
# Approximate ratio of row size in a hash table to row size in compressed Parquet.
DECODED_SIZE_FACTOR = 10


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, as shown by ``explain("cost")``."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``. Joins do not inflate this estimate."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether each row maps directly to a Parquet file row, so that ``_metadata`` gives its position."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows)


def can_broadcast_decoded(rows: DataFrame) -> bool:
    """Return whether the estimated decoded size of ``rows`` is within the broadcast threshold."""
    return estimate_size_bytes(rows) * DECODED_SIZE_FACTOR <= get_broadcast_threshold(
        rows
    )


def key_hash(keys: Sequence[str], reference_df: DataFrame) -> Column:
    """Hash ``keys`` after casting them to their types in ``reference_df``, so both sides of a join hash identically."""
    return F.xxhash64(
        *(F.col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample the key columns and return the ``key_hash`` of keys that have too many rows for one task.

    The result only affects partitioning, never query output. ``rows`` must be cheap to recompute.
    """
    if fits_broadcast(rows):
        return []
    sample = rows.sample(SAMPLE_FRACTION, seed=0).select(
        key_hash(keys, rows).alias("hash")
    )
    hot_keys = (
        sample.groupBy("hash")
        .count()
        .filter(F.col("count") >= HOT_ROWS * SAMPLE_FRACTION)
    )
    return [row.hash for row in hot_keys.orderBy(F.desc("count")).head(MOST_HOT_KEYS)]


def repartition_small_input(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition an input too small for Spark to split across cores, to parallelize expensive per-row work.

    Larger inputs and streams are returned unchanged, so their raw rows are never shuffled.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > 1 and 2 * size_bytes < num_cores * _BYTES_PER_SPLIT
        else rows
    )
