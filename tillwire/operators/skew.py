"""Skew-safe ranks, running aggregates and percentiles for groups of any size.

A window partitioned by till sorts that till in one task, and one till may hold a third of all rows. This module
splits each group into *blocks* of adjacent sort key values. Rows are sorted only within their block, and the
carry-over from other blocks comes from a window over one summary row per block. For large inputs even the
summaries are too many for one task, so they are split and aggregated recursively, in levels called *tiers*.

Group keys and sort keys must not be null, and rows with the same group and sort key must be merged beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwire.operators.sizing import (
    MOST_HOT_KEYS,
    estimate_size_bytes,
    find_hot_keys,
    key_hash,
    estimate_scan_bytes,
)

# Ids and sequence numbers are unique within a till, so a block holds at most 2 ** BLOCK_BITS rows.
BLOCK_BITS = 13
# A block, two tiers and the top-level window cover all 64 bits of an id, so none of these windows holds more
# than 2 ** TIER_BITS summaries, regardless of how many ids a till has or how sparse they are.
TIER_BITS = 17
AGGREGATION_LEVELS = 2
# Tables up to this size need no tiers: a single task could sort the summaries even if there were one per row.
UNTIERED_BYTES = 256 * 2**20
# Number of hash buckets per group when its rows have no natural ordering.
HASH_BLOCKS = 4096
# Maximum number of top-N candidate rows shuffled to one task, and the approximate input size of a scan task.
MAX_CANDIDATES = 1_000_000
BYTES_PER_SCAN = 128 * 2**20

_MIN_BLOCK_ID = -(2**63)


def number_block(number: Column | str) -> Column:
    """Return the block id for an id or a sequence number."""
    return F.shiftright(number, BLOCK_BITS)


def seconds_block(seconds: str) -> Column:
    """Return the block id for a duration. Blocks are wide enough to stay few over months, yet small enough to sort."""
    return F.floor(F.col(seconds).cast("double") / 16)


def hash_block(*columns: Column | str) -> Column:
    """Return a deterministic block id by hashing ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_BLOCKS))


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the rows preceding or following the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    forward: bool
    inclusive: bool

    def merge(self, left: Column, right: Column) -> Column:
        """Combine two partial results, either of which may be null."""
        if self.aggregate is F.sum:
            return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
        return {F.min: F.least, F.max: F.greatest}[self.aggregate](left, right)

    def matters(self, carry: Column) -> Column:
        """Return whether merging with ``carry`` can change a result."""
        return carry != 0 if self.aggregate is F.sum else carry.isNotNull()

    def within(
        self, keys: Sequence[str], order: Sequence[str], carry: Column
    ) -> Column:
        """Aggregate over a window partitioned by ``keys`` and merge in the ``carry`` from outside the partition."""
        return self.merge(
            carry,
            self.aggregate(self.value).over(
                _build_window_spec(keys, order, self.forward, self.inclusive)
            ),
        )


def agg_preceding(
    aggregate: Callable[[Column], Column], value: Column, inclusive: bool = False
) -> RunningAggregate:
    """Aggregate the rows preceding the current row. An empty frame yields 0 for sum and null for min or max."""
    return RunningAggregate(aggregate, value, True, inclusive)


def agg_following(
    aggregate: Callable[[Column], Column], value: Column, inclusive: bool = False
) -> RunningAggregate:
    """Aggregate the rows following the current row."""
    return RunningAggregate(aggregate, value, False, inclusive)


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], forward: bool, inclusive: bool
) -> WindowSpec:
    # Sort descending to aggregate following rows, as Spark recomputes an UNBOUNDED FOLLOWING frame for every row.
    window = Window.partitionBy(*keys).orderBy(
        *(order if forward else map(F.desc, order))
    )
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _assign_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column | None
) -> DataFrame:
    # Spark infers a not-null filter for the summaries. Applying it to the rows too lets both reuse one shuffle.
    non_null_rows = (
        rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        if keys
        else rows
    )
    return non_null_rows.withColumn(
        "_block", number_block(order[0]) if block is None else block
    )


def _get_aggregation_levels(rows: DataFrame, block: Column | None = None) -> int:
    """Return the number of tiers. Only number blocks need any, as hash and time blocks have bounded cardinality."""
    return (
        AGGREGATION_LEVELS
        if block is None and estimate_scan_bytes(rows) > UNTIERED_BYTES
        else 0
    )


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {name: agg.within(keys, order, F.lit(None)) for name, agg in folds.items()}
    )


def _aggregate_in_blocks(
    block_rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    folds: Mapping[str, RunningAggregate],
    num_tiers: int,
) -> DataFrame:
    """Compute running aggregates within each ``block`` and merge in the carry-over from the other blocks."""
    block_key = [*keys, block]
    summaries = block_rows.groupBy(*block_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in folds.items())
    )
    carry_aggs = {
        f"_carry_{name}": RunningAggregate(
            agg.aggregate, F.col(name), agg.forward, False
        )
        for name, agg in folds.items()
    }
    has_carry = reduce(
        or_, (agg.matters(F.col(name)) for name, agg in carry_aggs.items())
    )
    block_carries = (
        _aggregate_summaries(summaries, keys, block, carry_aggs, num_tiers)
        .filter(has_carry)
        .drop(*folds)
    )
    result_columns = {
        name: agg.within(block_key, order, F.col(f"_carry_{name}"))
        for name, agg in folds.items()
    }
    return (
        block_rows.join(block_carries, block_key, "left")
        .withColumns(result_columns)
        .drop(block, *carry_aggs)
    )


def _aggregate_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    block: str,
    folds: Mapping[str, RunningAggregate],
    num_tiers: int,
) -> DataFrame:
    if not num_tiers:
        return _aggregate_over_window(summaries, keys, [block], folds)
    # If this were nullable, Spark would push down a null check, causing an extra scan of the rows for every tier.
    tier_column = f"_tier_{num_tiers}"
    parent_block = F.coalesce(F.shiftright(block, TIER_BITS), F.lit(0))
    return _aggregate_in_blocks(
        summaries.withColumn(tier_column, parent_block),
        keys,
        [block],
        tier_column,
        folds,
        num_tiers - 1,
    )


def aggregate_across_blocks(
    summaries: DataFrame, keys: Sequence[str], block: str, **folds: RunningAggregate
) -> DataFrame:
    """Compute running aggregates over rows that each summarize one number ``block`` of their group."""
    return _aggregate_summaries(
        summaries, keys, block, folds, _get_aggregation_levels(summaries)
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate in ``folds``, partitioned by ``keys`` and sorted by ``order``.

    ``block`` must be non-decreasing in sort order; it defaults to the number block of the first sort column.
    """
    return _aggregate_in_blocks(
        _assign_blocks(rows, keys, order, block),
        keys,
        order,
        "_block",
        folds,
        _get_aggregation_levels(rows, block),
    )


def running_in_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates for groups that are nearly always small, such as the changes to one row.

    Such groups would produce as many block summaries as rows, so only hot keys found by sampling are split into
    blocks, and the rest use a plain window. ``rows`` must be cheap to rescan.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return _aggregate_over_window(rows, keys, order, folds)
    if len(hot_keys) == MOST_HOT_KEYS:
        # The list is at its size limit, so there may be more hot keys.
        return running(rows, keys, order, block, **folds)
    is_hot = key_hash(keys, rows).isin(hot_keys)
    hot_results = running(rows.filter(is_hot), keys, order, block, **folds)
    return _aggregate_over_window(rows.filter(~is_hot), keys, order, folds).unionByName(
        hot_results
    )


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    block: Column | None = None,
    after: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1, by block and then by ``order``, in a new column ``name``.

    Args:
        after: ``keys`` and ``last_id``; each group's numbering resumes after its ``last_id``.
        limit: the highest row number to keep; blocks beyond it are pruned before sorting.
    """
    block_rows = _assign_blocks(rows, keys, order, block)
    block_key = [*keys, "_block"]
    block_counts = block_rows.groupBy(*block_key).count()
    if after is not None:
        last_ids = _assign_blocks(after, keys, order, F.lit(_MIN_BLOCK_ID))
        block_counts = block_counts.unionByName(
            last_ids.withColumnRenamed("last_id", "count")
        )
    offset_aggs = {"_offset": agg_preceding(F.sum, F.col("count"))}
    offsets = _aggregate_summaries(
        block_counts, keys, "_block", offset_aggs, _get_aggregation_levels(rows, block)
    ).drop("count")
    if limit is None:
        with_offsets = block_rows.join(
            offsets.filter("_offset != 0"), block_key, "left"
        )
    else:
        with_offsets = block_rows.join(
            offsets.filter(F.col("_offset") < limit), block_key
        )
    row_number = F.coalesce("_offset", F.lit(0)) + F.row_number().over(
        Window.partitionBy(*block_key).orderBy(*order)
    )
    numbered = with_offsets.withColumn(name, row_number).drop("_block", "_offset")
    return numbered if limit is None else numbered.filter(F.col(name) <= limit)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, name: str
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``order`` in each group, numbered from 1 in column ``name``."""
    # Below this threshold each scan task applies the group limit, but a group's candidates still shuffle to one task.
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        limit >= threshold
        or estimate_size_bytes(rows) // BYTES_PER_SCAN * limit > MAX_CANDIDATES
    ):
        return add_row_numbers(rows, keys, [order], name, limit=limit)
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    )
    return ranked.filter(F.col(name) <= limit).withColumn(
        name, F.col(name).cast("bigint")
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    block: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``value`` at rank ``ceil(percentile * n / 100)`` for each named percentile.

    A histogram over the blocks locates the block that contains each rank. Only the distinct values of
    those blocks are sorted. Null values are ignored.
    """
    block_rows = _assign_blocks(
        rows.filter(F.col(value).isNotNull()), keys, [value], block
    )
    block_key = [*keys, "_block"]
    group_size = F.sum("count").over(Window.partitionBy(*keys))
    preceding_count = F.coalesce(
        F.sum("count").over(_build_window_spec(keys, ["_block"], True, False)), F.lit(0)
    )
    ranks_in_block = {
        name: F.ceil(group_size * percentile / 100) - preceding_count
        for name, percentile in percentiles.items()
    }
    histogram = block_rows.groupBy(*block_key).count().withColumns(ranks_in_block)
    target_blocks = histogram.filter(
        " OR ".join(f"{name} BETWEEN 1 AND count" for name in percentiles)
    ).drop("count")
    value_counts = (
        block_rows.groupBy(*block_key, value).count().join(target_blocks, block_key)
    )
    cumulative_counts = value_counts.withColumn(
        "_reached",
        F.sum("count").over(_build_window_spec(block_key, [value], True, True)),
    )
    percentile_columns = (
        F.min(F.when(F.col(name).between(1, F.col("_reached")), F.col(value))).alias(
            name
        )
        for name in percentiles
    )
    return cumulative_counts.groupBy(*keys).agg(*percentile_columns)
