"""Tests that shuffle-optimized joins match standard joins and that till edits do not shuffle unchanged rows."""

from __future__ import annotations

from uuid import UUID

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    measure_shuffle_bytes,
    make_entry,
    make_padding,
    values,
)
from tillwire.functions.keys import pack_text, unpack_text
from tillwire.operators.joins import join_by_id_blocks
from tillwire.operators.key_filters import filter_by_keys
from tillwire.operators.till_changes import TableEdit
from tillwire.schemas import ENTRY_KEY
from tillwire.sources.scratch import checkpoint

# Synthetic keys with similar text or byte representations, to check for collisions.
KEY = str(UUID(bytes=b"jklmnojklmnojklm"))
KEYS = [
    KEY,
    KEY.upper(),
    KEY + "\n",
    KEY.replace("-", ""),
    "jklmnojklmnojklm",
    "jklmnojklmnojklm\0",
    "",
    "é" * 8,
]


def test_pack_text_round_trips_without_collisions(spark):
    texts_df = spark.range(1).select(F.explode(F.lit([*KEYS, None])).alias("text"))
    round_trip_df = texts_df.withColumn("packed", pack_text(F.col("text"))).withColumn(
        "back", unpack_text(F.col("packed"))
    )
    rows = round_trip_df.collect()
    assert [row.back for row in rows] == [*KEYS, None] and len(
        {str(row.packed) for row in rows}
    ) == len(rows)


@pytest.mark.parametrize(
    "keys",
    [
        ["source_id", "key1"],
        ["source_id", "key1", "line"],
        ["source_id", "key1", "key2"],
    ],
)
@pytest.mark.parametrize(
    ("how", "may_be_hot"), [("left_semi", True), ("left_anti", False)]
)
def test_filter_by_keys_with_bitmasks_matches_standard_join(
    spark, as_on_a_cluster, few_broadcasts, keys, how, may_be_hot
):
    base_df = spark.range(0, 900, 1, 3).withColumn(
        "key1", F.get(F.lit(KEYS), F.expr("int(id % 9)"))
    )
    lines_df = base_df.selectExpr(
        "id",
        "nullif(id % 4, 3) AS source_id",
        "key1",
        "nullif(id % 5 * 20, 40) AS line",
    )
    key2 = F.expr("CASE line WHEN 60 THEN '' WHEN 80 THEN '020' ELSE string(line) END")
    df = checkpoint(lines_df.withColumn("key2", key2))
    keys_df = df.filter("id % 53 = 0").select(*keys)
    filtered_df = filter_by_keys(df, keys_df.union(keys_df), keys, how, may_be_hot)
    assert "_mask" in filtered_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(filtered_df, df.join(keys_df, keys, how))


@pytest.mark.parametrize("how", ["inner", "full"])
def test_join_by_id_blocks_matches_standard_join(spark, few_broadcasts, how):
    df = spark.range(-200, 200).selectExpr(
        "nullif(id % 3, 2) AS source_id", "nullif(id div 4, 5) AS id", "id AS a"
    )
    left_df = df.filter("a % 5 > 0")
    right_df = df.filter("a % 7 < 4").withColumnRenamed("a", "b")
    assert_same_rows(
        join_by_id_blocks(left_df, right_df, ENTRY_KEY, how),
        left_df.join(right_df, ENTRY_KEY, how),
    )


@pytest.mark.parametrize(
    ("dataset", "deletes"), [("payments", True), ("outbox", True), ("outbox", False)]
)
def test_table_edit_does_not_shuffle_unchanged_rows(
    spark, warehouse_over, few_broadcasts, tmp_path, dataset, deletes
):
    texts = {n: make_padding(n) if n % 4 else None for n in range(2000)}
    target_df = warehouse_over(
        outbox=[make_entry(n, msg=text) for n, text in texts.items()],
        payments=[{"id": f"p{n}", "note": text} for n, text in texts.items()],
    ).read(dataset)
    text_column = target_df.columns[-1]
    edited_dfs = []
    changes_df = target_df.filter(F.isnull(text_column)).select(
        *ENTRY_KEY, F.lit("new").alias(text_column)
    )
    edit = TableEdit(dataset, dataset, ENTRY_KEY, changes_df, deletes)
    assert (
        measure_shuffle_bytes(
            spark,
            tmp_path,
            lambda: edited_dfs.append(checkpoint(edit.applied_to(target_df))),
        )
        < 500_000
    )
    assert values(edited_dfs[0], text_column) == sorted(
        (text or "new",) for text in texts.values() if text or not deletes
    )
