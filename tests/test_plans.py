"""Check that physical query plans scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.helpers import get_query_plan
from tillwire.operators import skew
from tillwire.operators.capture import find_unlogged_keys
from tillwire.operators.queues import next_unapplied, next_unsent
from tillwire.operators.rows import hydrate_changes
from tillwire.plans.reports import REPORTS, ReportContext
from tillwire.queries.common import CATALOG, SETTINGS, read, tracked_tables


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_single_partitions(
    warehouse_over, odd_chain, as_on_a_cluster, name
):
    plan = get_query_plan(
        REPORTS[name](ReportContext(warehouse_over(odd_chain), SETTINGS))
    )
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    # Incidents are merged in a single partition, whose input is bounded to one row per calendar hour.
    assert plan.count("SinglePartition") == (1 if name == "service_incidents" else 0)


def test_queue_filters_are_pushed_down(spark, chain):
    outbox = read(spark, chain, "outbox")
    assert re.search(
        r"PushedFilters: .*IsNull\(status\)", get_query_plan(next_unsent(outbox, 500))
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(status,0\)",
        get_query_plan(next_unapplied(outbox, 500)),
    )


def test_queue_limit_applies_before_shuffle_and_per_block_for_large_inputs(
    spark, chain, monkeypatch
):
    outbox = read(spark, chain, "outbox")
    assert re.search(
        r"row_number\(\), 500, Partial", get_query_plan(next_unsent(outbox, 500))
    )
    monkeypatch.setattr(skew, "BYTES_PER_SCAN", 1)
    assert "_block" in get_query_plan(next_unsent(outbox, 500))


def test_tiering_applies_only_to_large_inputs_and_adds_no_scans(
    spark, chain, monkeypatch
):
    def get_final_plan() -> str:
        numbered = skew.add_row_numbers(
            read(spark, chain, "outbox").select("source_id", "id"),
            ["source_id"],
            ["id"],
            "n",
        )
        numbered.collect()
        return get_query_plan(numbered)

    def count_scans(plan: str) -> int:
        return plan.partition("== Initial Plan ==")[0].count("Scan parquet")

    untiered_plan = get_final_plan()
    monkeypatch.setattr(skew, "UNTIERED_BYTES", 0)
    tiered_plan = get_final_plan()
    assert "_tier" in tiered_plan and "_tier" not in untiered_plan
    assert count_scans(tiered_plan) == count_scans(untiered_plan) == 2


def test_find_unlogged_keys_parses_change_feed_once(spark, chain):
    outbox = read(spark, chain, "outbox")
    feed = read(spark, chain, "change_feed")
    assert (
        get_query_plan(
            find_unlogged_keys(tracked_tables(spark, chain), outbox, feed, CATALOG)
        ).count("from_json(")
        == 1
    )


def test_private_columns_are_pruned_from_scans(spark, chain):
    hydrated = hydrate_changes(
        read(spark, chain, "outbox"), tracked_tables(spark, chain), CATALOG
    )
    schemas = re.findall("ReadSchema: .*", get_query_plan(hydrated))
    assert any("datenew" in schema for schema in schemas) and not any(
        "attributes" in schema for schema in schemas
    )
