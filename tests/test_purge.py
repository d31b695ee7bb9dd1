from __future__ import annotations

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, make_entry, make_reply, table, values
from tillwire.catalog import PAYMENTS, RECEIPTS, TICKETS, TICKET_LINES
from tillwire.operators.retention import purge_plan
from tillwire.plans.booking import book_replies
from tillwire.plans.commands import run_commands
from tillwire.plans.purge import (
    find_expired_anchors,
    plan_purge,
    purge,
    get_datasets_to_purge,
    save_plan,
)
from tillwire.queries.common import CATALOG, SETTINGS

OLD = datetime(2024, 2, 1)
LAST_MOMENT = datetime(2024, 3, 2, 23, 59, 59)
RECENT = datetime(2024, 3, 3)


@pytest.fixture
def two_sales(warehouse_over):
    line_key = {"key1_name": "TICKET", "key2_name": "LINE", "key2_val": "0   "}
    return warehouse_over(
        outbox=[
            make_entry(1, RECEIPTS, "r1", status=1, updated_at=OLD),
            make_entry(2, TICKETS, "r1", status=2, updated_at=RECENT),
            make_entry(3, TICKET_LINES, "r1", status=-1, updated_at=OLD, **line_key),
            make_entry(4, "APP.VOUCHERS", "v1", status=1),
            make_entry(5, PAYMENTS, "p1", status=1, updated_at=LAST_MOMENT),
            make_entry(6, RECEIPTS, "r2", status=1, updated_at=OLD),
            make_entry(7, PAYMENTS, "p2", status=1, updated_at=RECENT),
            make_entry(8, PAYMENTS, "gone", status=1, updated_at=OLD),
            make_entry(9, TICKETS, "r1", op="U"),
        ],
        receipts=[{"id": "r1"}, {"id": "r2"}, {"id": "r1", "source_id": 2}],
        tickets=[{"id": "r1"}],
        ticketlines=[{"ticket": "r1", "line": 0}],
        payments=[{"id": "p1"}, {"id": "p2"}],
        taxlines=[
            {"receipt": "r1"},
            {"receipt": "r2"},
            {"receipt": "r2"},
            {"receipt": None},
        ],
    )


def test_purge_plan_lists_delivered_entries_up_to_anchor_in_descending_order(two_sales):
    plan = purge_plan(
        two_sales.read("outbox"), find_expired_anchors(two_sales, SETTINGS)
    )
    assert values(plan, "delete_order", "id", "anchor_id") == [
        (1, 5, 5),
        (2, 4, 5),
        (3, 2, 5),
        (4, 1, 5),
    ]


def test_purge_deletes_expired_sale_and_is_idempotent(two_sales):
    purge(two_sales, SETTINGS)
    assert values(two_sales.read("outbox"), "id") == [(3,), (6,), (7,), (8,), (9,)]
    assert values(two_sales.read("receipts"), "source_id", "id") == [
        (1, "r2"),
        (2, "r1"),
    ]
    assert values(two_sales.read("taxlines"), "receipt") == [(None,), ("r2",), ("r2",)]
    assert (
        two_sales.read("tickets").isEmpty()
        and two_sales.read("ticketlines").count() == 1
    )
    assert values(two_sales.read("purged_rowless_entries"), "id", "key1_val") == [
        (4, "v1")
    ]
    assert values(two_sales.read("last_ids"), "source_id", "last_id") == [(1, 9)]

    paths_before = [two_sales.paths(name) for name in get_datasets_to_purge(CATALOG)]
    purge(two_sales, SETTINGS)
    assert [
        two_sales.paths(name) for name in get_datasets_to_purge(CATALOG)
    ] == paths_before


def test_safe_purge_retains_row_referenced_by_unsent_entry(two_sales):
    purge(two_sales, SETTINGS, keep_pending=True)
    assert values(two_sales.read("outbox"), "id") == [
        (2,),
        (3,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert values(two_sales.read("tickets"), "id") == [("r1",)]


def test_purge_resumes_from_saved_plan_after_anchors_are_deleted(
    warehouse_over, odd_chain
):
    baseline = warehouse_over(odd_chain)
    interrupted = warehouse_over(odd_chain)
    purge(baseline, SETTINGS)
    purge(interrupted, SETTINGS, stop_after="payments")
    assert {"payments", "outbox", "receipts"} & set(interrupted.saved_tables) == {
        "payments"
    }
    with pytest.raises(RuntimeError, match="unfinished"):
        save_plan(interrupted, plan_purge(interrupted, SETTINGS))

    restarted = interrupted.reopen()
    purge(restarted, SETTINGS)
    assert restarted.paths("payments") == interrupted.paths("payments")
    for name in get_datasets_to_purge(CATALOG):
        assert_same_rows(restarted.read(name), baseline.read(name))


@pytest.mark.parametrize(
    ("keep_pending", "remaining"), [(False, [1, 3, 6]), (True, [1, 2, 3, 6])]
)
def test_resumed_purge_retains_entry_reopened_by_reply(
    spark, two_sales, keep_pending, remaining
):
    purge(two_sales, SETTINGS, stop_after="payments")
    book_replies(
        two_sales,
        table(
            spark, "service_replies", [make_reply(1, "apply", 1, {"error": "undone"})]
        ),
    )
    purge(two_sales, SETTINGS, keep_pending=keep_pending)
    assert [
        entry_id
        for (entry_id,) in values(two_sales.read("outbox").filter("id <= 6"), "id")
    ] == remaining
    assert values(two_sales.read("receipts", till=1), "id") == [("r1",), ("r2",)]


def test_run_commands_completes_interrupted_purge_first(two_sales):
    purge(two_sales, SETTINGS, stop_after="payments")
    run_commands(two_sales, SETTINGS, ["book"])
    assert two_sales.progress("purge") is None and two_sales.read("outbox").count() == 5
