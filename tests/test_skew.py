"""Test that skew-safe operators match standard windows and joins regardless of block boundaries."""

from __future__ import annotations

from collections import Counter
from math import ceil

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_query_plan, session_conf, values
from tillwire.operators import joins, sizing, skew


@pytest.fixture
def rows(spark, as_on_a_cluster):
    """Return skewed data: a hot key with two thirds of the rows, gaps and negatives in seq, and many null values."""
    return spark.range(600).selectExpr(
        "if(id % 3 = 0, id % 7, 0) AS key",
        "id * 2 - 300 + id div 50 * 90 AS seq",
        "if(id % 11 < 2, hash(id) % 50, NULL) AS value",
    )


@pytest.mark.parametrize(
    ("running", "hot_rows"),
    [
        (skew.running, 100),
        (skew.running_in_small_groups, 100),
        (skew.running_in_small_groups, 1000),
    ],
)
def test_running_aggregates_match_window_functions(
    rows, monkeypatch, running, hot_rows
):
    monkeypatch.setattr(sizing, "HOT_ROWS", hot_rows)
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("seq")
    actual = running(
        rows,
        ["key"],
        ["seq"],
        total=skew.agg_preceding(F.sum, value, inclusive=True),
        highest=skew.agg_preceding(F.max, value),
        lowest=skew.agg_following(F.min, value),
    )
    expected = rows.withColumns(
        {
            "total": F.coalesce(F.sum(value).over(window), F.lit(0)),
            "highest": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "lowest": F.min(value).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("room", "all_in_blocks"), [(1, True), (2, False)])
def test_small_groups_bypass_blocks_unless_hot_key_limit_is_reached(
    rows, monkeypatch, room, all_in_blocks
):
    monkeypatch.setattr(sizing, "HOT_ROWS", 100)
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", room)
    plan = get_query_plan(
        skew.running_in_small_groups(
            rows, ["key"], ["seq"], n=skew.agg_preceding(F.sum, F.lit(1))
        )
    )
    assert "_block" in plan and ("Union" not in plan) == all_in_blocks


def test_row_numbers_continue_from_last_id_and_top_n_respects_limit(spark, rows):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("seq"))
    last_ids_df = spark.createDataFrame([(0, 1000)], "key bigint, last_id bigint")
    numbered_df = skew.add_row_numbers(
        rows.repartition(7), ["key"], ["seq"], "n", after=last_ids_df
    )
    assert_same_rows(
        numbered_df, rows.withColumn("n", row_number + F.expr("if(key = 0, 1000, 0)"))
    )
    assert_same_rows(
        skew.top_n_per_group(rows, ["key"], "seq", 40, "n"),
        rows.withColumn("n", row_number).filter("n <= 40"),
    )


def test_tiered_aggregation_handles_full_64_bit_range(spark, monkeypatch):
    monkeypatch.setattr(skew, "UNTIERED_BYTES", 0)
    assert skew.BLOCK_BITS + (skew.AGGREGATION_LEVELS + 1) * skew.TIER_BITS >= 64
    bounds_df = spark.range(1).select(
        F.explode(F.lit([-(2**63), 2**63 - 1])).alias("seq")
    )
    sparse_df = (
        spark.range(3000)
        .selectExpr("shiftright(xxhash64(id), int(id % 60)) AS seq")
        .union(bounds_df)
        .distinct()
    )
    df = sparse_df.withColumn("key", F.lit(1))
    last_ids_df = spark.range(1).selectExpr("1 AS key", "7L AS last_id")
    expected = [
        (seq, row_number)
        for row_number, (seq,) in enumerate(values(df, "seq"), start=8)
    ]
    assert (
        values(
            skew.add_row_numbers(df, ["key"], ["seq"], "n", after=last_ids_df),
            "seq",
            "n",
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_matches_standard_join_and_splits_hot_key_into_blocks(
    spark, rows, how
):
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS extra")
    joined_df = joins.skew_safe_join(
        rows, lookup_df, ["key"], skew.number_block("seq"), how
    )
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))
    assert "_block" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_standard_join_with_different_key_types(
    spark, rows, monkeypatch, how, first_key
):
    monkeypatch.setattr(sizing, "HOT_ROWS", 100)
    lookup_df = spark.range(first_key, 4).selectExpr(
        "int(id) AS key", "id * 10 AS extra"
    )
    nullable_df = rows.withColumn("key", F.nullif("key", F.lit(2)))
    assert_same_rows(
        joins.salted_join(nullable_df, lookup_df, ["key"], "seq", how),
        nullable_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_only_hot_key_across_partitions(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(sizing, "HOT_ROWS", 100)
    joined_df = joins.salted_join(
        rows, spark.range(7).selectExpr("id AS key"), ["key"], "seq"
    )
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        row_counts = Counter(
            values(joined_df.withColumn("task", F.spark_partition_id()), "key", "task")
        )
    partitions_per_key = Counter(key for key, _ in row_counts)
    assert partitions_per_key.pop(0) > 3 and set(partitions_per_key.values()) == {1}
    assert max(row_counts.values()) < rows.count() / 3


def test_join_probe_prefilters_table_only_for_small_batch(spark):
    df = spark.range(10_000).selectExpr("id AS key")
    small_df, large_df = (
        spark.range(size).selectExpr("int(id * 2) AS key") for size in (5, 5000)
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert values(joins.JoinProbe(small_df, ["key"]).narrow(df), "key") == [
            (0,),
            (2,),
            (4,),
            (6,),
            (8,),
        ]
        assert joins.JoinProbe(large_df, ["key"]).narrow(df) is df


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.integers(-40, 40), min_size=1, max_size=60), st.integers(1, 100))
def test_percentiles_are_exact(spark, numbers, percent):
    df = spark.range(1).select(
        F.lit(1).alias("key"), F.explode(F.lit([*numbers, None])).alias("value")
    )
    actual = skew.exact_percentiles(
        df, ["key"], "value", skew.seconds_block("value"), {"low": percent, "top": 100}
    )
    assert values(actual, "low", "top") == [
        (sorted(numbers)[ceil(percent * len(numbers) / 100) - 1], max(numbers))
    ]
