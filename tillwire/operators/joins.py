"""Lookup joins that keep partitions balanced when the join key is skewed.

Use ``skew_safe_join`` when every key has many rows (tills), ``salted_join`` when nearly all keys have few (row keys),
and ``JoinProbe`` to join a small batch against large tables. All of them check sizes before broadcasting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwire.operators.id_sets import IdBitmap, are_integral_keys
from tillwire.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    find_hot_keys,
    key_hash,
)
from tillwire.session import get_shuffle_partitions

# Size of a broadcast row that holds one 64-bit hash.
_BYTES_PER_HASH = 16
# Maximum number of tills in an IN predicate. A batch with more touches nearly every table partition anyway.
_MAX_IN_LIST_TILLS = 2000
# Ids that differ only in this many low-order bits go to the same shuffle partition.
ID_BLOCK_BITS = 5


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    block: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, without shuffling all of a key's rows to one task.

    A lookup within the broadcast threshold is broadcast. Otherwise, each lookup row is replicated once per ``block``
    in which its key occurs, and the join runs on key and block. This scans the key columns of ``df`` twice.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    with_block = df.withColumn("_block", block)
    replicated_lookup = (
        with_block.select(*keys, "_block").distinct().join(lookup, list(keys))
    )
    return with_block.join(replicated_lookup, [*keys, "_block"], how).drop("_block")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column | str,
    how: str = "inner",
    broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting hot keys to distribute their rows across all tasks.

    Only the lookup rows of hot keys are replicated. Without hot keys this is a regular join.

    Args:
        salt: a value that varies between the rows of one key and is stable across task retries. Exact
            duplicates have no such value; pass ``spark_partition_id()`` to salt them by input partition.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        broadcast: whether Spark may broadcast a lookup that it estimates to be small.
    """
    hot_key_hashes = (
        [] if broadcast and fits_broadcast(lookup) else find_hot_keys(df, keys)
    )
    lookup = lookup if broadcast else lookup.hint("merge")
    if not hot_key_hashes:
        return df.join(lookup, list(keys), how)
    is_hot = key_hash(keys, df).isin(hot_key_hashes)
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(salt), F.lit(num_salts))).otherwise(0)
    )
    replicated_lookup = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_by_id_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``full`` join, partitioned by blocks of consecutive ids if ``keys`` are a till and an id.

    Adjacent log rows have similar keys and timestamps, so they compress far better in the same shuffle partition.
    """
    if not are_integral_keys(keys, left, right):
        return left.join(right, list(keys), how)
    till_key, id_key = keys
    same_block = (F.col(till_key) == F.col("_till")) & (
        F.shiftright(id_key, ID_BLOCK_BITS) == F.shiftright("_id", ID_BLOCK_BITS)
    )
    # Compare with XOR, since a plain equality would make Spark add the id to the shuffle key.
    same_id = F.col(id_key).bitwiseXOR(F.col("_id")) == 0
    joined = left.join(
        right.withColumnsRenamed({till_key: "_till", id_key: "_id"}),
        same_block & same_id,
        how,
    )
    return joined.withColumns(
        {till_key: F.coalesce(till_key, "_till"), id_key: F.coalesce(id_key, "_id")}
    ).drop("_till", "_id")


class JoinProbe:
    """Prefilters large tables by the join keys of a much smaller batch. The batch must be cheap to re-read.

    Spark cannot broadcast the preserved side of an outer or anti join, so even a small batch would cause a full scan
    and shuffle of each table. Instead, the batch's till ids and the range of each other key are pushed down to prune
    partitions, row groups and pages. The remaining rows are filtered by the batch's key hashes, if there are few enough
    to broadcast, or else by an ``IdBitmap``. Predicate pushdown requires ``keys`` to start with ``source_id``.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = batch, keys

    @cached_property
    def _tills(self) -> list[Row] | None:
        """Per-till row count (``size``) and min and max of each other key, or None if there are too many tills."""
        if self._keys[0] != "source_id":
            return None
        ranges = (
            F.array_compact(F.array(F.min(key), F.max(key))).alias(key)
            for key in self._keys[1:]
        )
        till_stats = (
            self._rows.groupBy("source_id")
            .agg(F.count("*").alias("size"), *ranges)
            .head(_MAX_IN_LIST_TILLS + 1)
        )
        return till_stats if len(till_stats) <= _MAX_IN_LIST_TILLS else None

    @cached_property
    def _is_small(self) -> bool:
        row_count = (
            self._rows.count()
            if self._tills is None
            else sum(stats.size for stats in self._tills)
        )
        return row_count * _BYTES_PER_HASH <= get_broadcast_threshold(self._rows)

    @cached_property
    def _ids(self) -> IdBitmap:
        return IdBitmap(self._rows, self._keys)

    def of_its_tills(self, table: DataFrame) -> DataFrame:
        """Prefilter ``table`` by the batch's tills. The result may still include other tills."""
        if fits_broadcast(table) or self._tills is None:
            return table
        till_ids = {stats.source_id for stats in self._tills} - {None}
        if num_groups := "till_group" in table.columns and table.schema[
            "till_group"
        ].metadata.get("groups"):
            table = table.filter(
                _build_in_predicate(
                    "till_group", {till_id % num_groups for till_id in till_ids}
                )
            )
        return table.filter(_build_in_predicate("source_id", till_ids))

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter ``table`` by the batch's keys. The result may still include non-matching rows."""
        if fits_broadcast(table):
            return table
        pruned = self.of_its_tills(table)
        for key in self._keys[1:]:
            bounds = [bound for stats in self._tills or () for bound in stats[key]]
            if bounds and table.schema[key].dataType == self._rows.schema[key].dataType:
                pruned = pruned.filter(F.col(key).between(min(bounds), max(bounds)))
        if not self._is_small:
            return (
                self._ids.keep(pruned) if self._ids.masks_apply_to(pruned) else pruned
            )
        hashes = self._rows.select(key_hash(self._keys, table).alias("_hash"))
        return pruned.join(
            F.broadcast(hashes), F.xxhash64(*self._keys) == F.col("_hash"), "left_semi"
        )


def _build_in_predicate(column: str, values: set[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"
