from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal

import pytest

from tests.helpers import (
    JSON_CONTENT_TYPE,
    assert_same_rows,
    item,
    make_reply,
    run_duckdb_query,
    table,
    till,
    values,
)
from tests.one_by_one import shared
from tillwire.plans.inbound import receive_changes, retry_unapplied_entries
from tillwire.plans.receipts import deliver_receipts
from tillwire.queries.common import SETTINGS, load_duckdb_sql
from tillwire.queries.inbound import deliver_inbound_receipts
from tillwire.sources.service import Reply, Service


def test_receive_changes_is_idempotent(warehouse_over, odd_chain):
    warehouse = warehouse_over(odd_chain)
    snapshot_df = warehouse.read("products").filter("NOT is_current")
    receive_changes(warehouse, warehouse.read("service_replies"), SETTINGS)
    first_run_tables = warehouse.read_all(warehouse.saved_tables)

    expected_products = run_duckdb_query(
        odd_chain,
        f"SELECT * EXCLUDE (action), true AS is_current FROM ({load_duckdb_sql('upsert_products')})",
    )
    assert_same_rows(
        first_run_tables["products"].filter("is_current"), expected_products
    )
    assert_same_rows(first_run_tables["products"].filter("NOT is_current"), snapshot_df)

    receive_changes(warehouse, warehouse.read("service_replies"), SETTINGS)
    for name, expected_df in first_run_tables.items():
        assert_same_rows(warehouse.read(name), expected_df)


def test_rejected_messages_are_marked_quarantined_and_acknowledged(warehouse_over):
    bodies = [
        item("c1", "tea", PRICESELL="1.00"),
        item("c2", "tea", TITLE="Green tea", PRICESELL="4.995"),
        {"item": {"CHID": "c3"}},
        item("c1", "tea", PRICESELL="2.00"),
    ]
    warehouse = warehouse_over(
        tills=[till()],
        products=[{"id": "tea", "is_current": True, "title": "Tea"}],
        service_replies=[
            make_reply(seq, "poll", None, body) for seq, body in enumerate(bodies)
        ],
    )
    receive_changes(warehouse, warehouse.read("service_replies"), SETTINGS)

    assert values(warehouse.read("products"), "title", "pricesell") == [
        ("Tea", Decimal("2.00"))
    ]
    assert values(warehouse.read("inbox"), "id", "chid", "status", "msg") == [
        (2, "c2", -1, "bad_value"),
        (3, "c1", 1, "Data applied."),
    ]
    assert values(warehouse.read("quarantined_items"), "seq", "reason", "body") == [
        (1, "bad_value", json.dumps(bodies[1])),
        (2, "not_a_message", json.dumps(bodies[2])),
    ]
    receipts = [
        json.loads(payload)
        for (payload,) in values(warehouse.read("inbound_receipts"), "request")
    ]
    assert [
        (receipt["ServerSyncDataID"], receipt["SyncDataID"], receipt["Status"])
        for receipt in receipts
    ] == [
        ("c1", "3", "1"),
        ("c2", "2", "-1"),
    ]


def test_late_message_updates_only_columns_without_newer_values(spark, warehouse_over):
    warehouse = warehouse_over(
        products=[
            {
                "id": "tea",
                "is_current": True,
                "code": "007",
                "title": "Tea",
                "packsize": 1,
            }
        ]
    )
    for seq, body in [
        (9, item("c9", "tea", TITLE=None)),
        (3, item("c3", "tea", TITLE="Old tea", PACKSIZE="6")),
    ]:
        receive_changes(
            warehouse,
            table(spark, "service_replies", [make_reply(seq, "poll", None, body)]),
            SETTINGS,
        )
    assert values(warehouse.read("products"), "code", "title", "packsize") == [
        ("007", None, 6)
    ]


def test_unquoted_price_is_validated_as_raw_text(warehouse_over):
    bodies = [
        json.dumps(item(price, price, PRICESELL="?")).replace('"?"', price)
        for price in ("12345678.5", "1e2")
    ]
    warehouse = warehouse_over(
        service_replies=[
            make_reply(seq, "poll", None, body) for seq, body in enumerate(bodies)
        ]
    )
    receive_changes(warehouse, warehouse.read("service_replies"), SETTINGS)
    assert values(warehouse.read("products"), "pricesell") == [
        (Decimal("12345678.50"),)
    ]
    assert values(warehouse.read("quarantined_items"), "chid", "reason") == [
        ("1e2", "bad_value")
    ]


def test_retry_updates_only_entries_matching_change_id_table_and_key(warehouse_over):
    base_entry = {
        "chid": "c1",
        "table_name": "APP.PRODUCTS",
        "key_name": "ID",
        "key_val": "tea",
        "status": 0,
        "attempts": 2,
    }
    overrides = [
        {},
        {"status": 1},
        {"key_val": "milk"},
        {"key_name": "CODE"},
        {"table_name": "APP.TAXES"},
    ]
    warehouse = warehouse_over(
        inbox=[
            {**base_entry, "id": id, **override}
            for id, override in enumerate(overrides)
        ],
        service_replies=[
            make_reply(seq, "poll", None, item("c1", "tea", PACKSIZE=str(seq)))
            for seq in (1, 2, 2)
        ],
    )
    retry_unapplied_entries(warehouse, warehouse.read("service_replies"), SETTINGS)
    assert values(warehouse.read("inbox"), "id", "status", "attempts") == [
        *((id, 1, 3) for id in (0, 1)),
        *((id, 0, 2) for id in (2, 3, 4)),
    ]
    assert values(warehouse.read("products"), "id", "packsize") == [("tea", 2)]
    assert values(warehouse.read("unmatched_inbox_entries"), "id") == [(2,), (3,), (4,)]


def test_receipts_are_retried_in_order_until_delivered_across_restarts(
    warehouse_over, tmp_path
):
    polls = [
        make_reply(seq, "poll", None, item(f"c{seq}", "tea", TITLE="Tea"))
        for seq in (1, 2, 3)
    ]
    warehouse = warehouse_over(tills=[till()], service_replies=polls)
    log_path = tmp_path / "sent"
    receive_changes(
        warehouse, warehouse.read("service_replies"), SETTINGS, every_message=True
    )

    def send(request):
        with log_path.open("a") as log_file:
            log_file.write(json.loads(request.body)["SyncDataID"])
        return (
            None
            if 2 <= len(log_path.read_text()) <= 4
            else Reply(JSON_CONTENT_TYPE, "{}")
        )

    for stop_after, expected_log in [
        (3, "122"),
        (None, "1222"),
        (None, "122223"),
        (None, "122223"),
    ]:
        deliver_receipts(
            warehouse.reopen(),
            Service(send),
            replace(SETTINGS, failure_limit=3),
            stop_after,
        )
        assert log_path.read_text() == expected_log


@pytest.mark.parametrize("folder", ["chain", "odd_chain"])
def test_receipt_delivery_with_recorded_polls_matches_sequential_reference(
    spark, request, folder
):
    folder, expected = request.getfixturevalue(folder), []
    polls, messages = (shared(folder, name, "seq") for name in ("polls", "messages"))
    for source_id in (row["source_id"] for row in shared(folder, "named_tills")):
        outcomes = (
            poll["outcome"] != "error"
            for poll in polls
            if poll["source_id"] == source_id
        )
        consecutive_failures = 0
        for seq in (
            message["seq"] for message in messages if message["source_id"] == source_id
        ):
            times_sent, delivered = 0, False
            while not delivered and consecutive_failures < 10:
                times_sent = times_sent + 1
                delivered = next(outcomes)
                consecutive_failures = 0 if delivered else consecutive_failures + 1
            expected.append(
                {
                    "source_id": source_id,
                    "seq": seq,
                    "times_sent": times_sent,
                    "delivered": delivered,
                }
            )
    assert_same_rows(
        deliver_inbound_receipts(spark, folder).select(*expected[0]), expected
    )
