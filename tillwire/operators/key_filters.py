"""Filter a large table by a large set of keys, shuffling only the keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwire.functions.keys import pack_text_columns
from tillwire.operators.id_sets import IdBitmap
from tillwire.operators.joins import ID_BLOCK_BITS, salted_join
from tillwire.operators.sizing import (
    get_broadcast_threshold,
    can_broadcast_decoded,
    is_parquet_scan,
)

_ROW_POSITION_COLUMNS = ["_file", "_row"]


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    how: str,
    may_be_hot: bool = False,
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join without shuffling the full rows of the Parquet table ``df``.

    Only each row's key and position (file and row index) are shuffled. Matching positions form an ``IdBitmap`` that
    filters a second scan. Other inputs, and tables too large to broadcast at one bit per row, use a regular join.

    Args:
        may_be_hot: whether ``df`` may be skewed, with very many rows for a single key.
    """

    def apply_bitmap(bitmap: IdBitmap, table: DataFrame) -> DataFrame:
        return (
            bitmap.keep(table) if how == "left_semi" else bitmap.drop(table)
        ).select(*df.columns)

    keys_df = keys_df.select(*keys)
    if (bitmap := IdBitmap(keys_df, keys)).masks_apply_to(df):
        return apply_bitmap(bitmap, df)
    if _can_filter_by_position(df, keys_df):
        with_positions = df.withColumns(
            {
                "_file": F.xxhash64("_metadata.file_path"),
                "_row": F.col("_metadata.row_index"),
            }
        )
        matches = _find_matching_keys(
            pack_text_columns(with_positions.select(*keys, *_ROW_POSITION_COLUMNS)),
            pack_text_columns(keys_df),
            may_be_hot,
        )
        return apply_bitmap(IdBitmap(matches, _ROW_POSITION_COLUMNS), with_positions)
    if may_be_hot:
        return salted_join(
            df, keys_df.distinct(), keys, F.spark_partition_id(), how
        ).select(*df.columns)
    return df.join(keys_df.distinct(), list(keys), how).select(*df.columns)


def _can_filter_by_position(df: DataFrame, keys_df: DataFrame) -> bool:
    max_positions = 8 * get_broadcast_threshold(df)
    if max_positions < 0 or can_broadcast_decoded(df) or can_broadcast_decoded(keys_df):
        return False
    same_types = df.select(*keys_df.columns).dtypes == keys_df.dtypes
    return same_types and is_parquet_scan(df) and df.count() <= max_positions


def _find_matching_keys(
    positions: DataFrame, keys_df: DataFrame, may_be_hot: bool
) -> DataFrame:
    """Return ``positions`` rows with a key in ``keys_df``. Numeric subkeys, like ticket lines, shuffle in blocks."""
    *prefix_keys, subkey = keys_df.columns
    if subkey == "key2" or isinstance(keys_df.schema[subkey].dataType, IntegralType):
        block = F.coalesce(
            F.shiftright(
                F.col(subkey).cast("string").try_cast("bigint"), ID_BLOCK_BITS
            ),
            F.xxhash64(subkey),
        )
        block = F.when(F.length(subkey) > 0, block).otherwise(0)
        positions = positions.withColumn("_run", block)
        join_keys = [*prefix_keys, "_run"]
        is_member = f"array_contains(_parts, `{subkey}`)"
        lookup = (
            keys_df.withColumn("_run", block)
            .groupBy(*join_keys)
            .agg(F.collect_set(subkey).alias("_parts"))
        )
    else:
        lookup = keys_df.distinct()
        join_keys = keys_df.columns
        is_member = "true"
    if may_be_hot:
        return salted_join(
            positions, lookup, join_keys, "_row", broadcast=False
        ).filter(is_member)
    return positions.join(lookup.hint("merge"), join_keys).filter(is_member)
