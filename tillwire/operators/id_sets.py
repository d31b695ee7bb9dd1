"""Filter a large table by a large set of ids without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwire.operators.sizing import get_broadcast_threshold, can_broadcast_decoded
from tillwire.sources.scratch import checkpoint

_BYTES_PER_MASK = 8


def are_integral_keys(keys: Sequence[str], *tables: DataFrame) -> bool:
    """Check whether ``keys`` are exactly two integral columns in all ``tables``, such as a till id and an entry id."""
    return len(keys) == 2 and all(
        isinstance(table.schema[key].dataType, IntegralType)
        for table in tables
        for key in keys
    )


class IdBitmap:
    """A bitmap of the (group, id) ``keys`` in ``df``, stored as one bitmask per 64 consecutive ids.

    Dense ids take about one bit each, so a set that is far too large to broadcast as rows can be broadcast as masks.
    Filtering is exact. It falls back to a regular join if the masks are also too large or the keys are not integral.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._ids = df.select(*keys)
        self._keys = list(keys)

    def masks_apply_to(self, table: DataFrame) -> bool:
        """Check whether the bitmasks are used to filter ``table``. They are not built for a small table or id set."""
        is_eligible = (
            are_integral_keys(self._keys, self._ids, table)
            and not can_broadcast_decoded(table)
            and not can_broadcast_decoded(self._ids)
        )
        return is_eligible and self._masks is not None

    def keep(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose keys are in the set."""
        return self._filter(table, "left_semi")

    def drop(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose keys are not in the set, including all rows with a null key."""
        return self._filter(table, "left_anti")

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into possible matches and definite non-matches, which a join with the set need not shuffle."""
        return (
            (self.keep(table), self.drop(table))
            if self.masks_apply_to(table)
            else (table, table.limit(0))
        )

    def _place(self) -> tuple[Column, Column, Column]:
        """Return a row's bitmap position: its group, word index and bit within that word."""
        group, id_col = (F.col(key).cast("bigint") for key in self._keys)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), id_col.bitwiseAND(63).cast("int")
        )
        return group, F.shiftright(id_col, 6), bit

    @cached_property
    def _masks(self) -> DataFrame | None:
        if (threshold := get_broadcast_threshold(self._ids)) < 0:
            return None
        group, word, bit = self._place()
        grouped_ids = self._ids.groupBy(group.alias("_group"), word.alias("_word"))
        masks = checkpoint(grouped_ids.agg(F.bit_or(bit).alias("_mask")))
        # Full masks compress to almost nothing, so estimate the size from the row count rather than the stored bytes.
        return masks if masks.count() * _BYTES_PER_MASK <= threshold else None

    def _filter(self, table: DataFrame, how: str) -> DataFrame:
        if not self.masks_apply_to(table):
            return table.join(self._ids, self._keys, how).select(*table.columns)
        group, word, bit = self._place()
        is_member = (
            (group == F.col("_group"))
            & (word == F.col("_word"))
            & (bit.bitwiseAND(F.col("_mask")) != 0)
        )
        return table.join(F.broadcast(self._masks), is_member, how)
