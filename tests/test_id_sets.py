"""Tests that bitmap filters return the same rows as semi and anti joins."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from tillwire.operators.id_sets import IdBitmap
from tillwire.schemas import ENTRY_KEY


@pytest.mark.parametrize(("step", "masked"), [(1, True), (2**50, False)])
def test_id_bitmap_matches_semi_and_anti_joins_for_dense_and_sparse_ids(
    spark, few_broadcasts, step, masked
):
    df = spark.range(-300, 300).selectExpr(
        "nullif(pmod(id, 3), 2) AS source_id", f"nullif(id, 7) * {step} AS id"
    )
    df, keys_df = df.union(df), df.filter(
        "id IS NULL OR hash(id) % 2 = 0 OR pmod(id, 64) = 63"
    )
    bitmap = IdBitmap(keys_df.union(keys_df), ENTRY_KEY)
    assert bitmap.masks_apply_to(df) == masked
    assert_same_rows(bitmap.keep(df), df.join(keys_df, ENTRY_KEY, "left_semi"))
    assert_same_rows(bitmap.drop(df), df.join(keys_df, ENTRY_KEY, "left_anti"))
