from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    change,
    make_entry,
    collect_rows,
    read_table_rows,
    table,
    values,
)
from tests.one_by_one import assert_consecutive_entry_ids, shared
from tillwire.catalog import PAYMENTS, RECEIPTS, TableSpec
from tillwire.plans import capture
from tillwire.queries.capture import backfill_outbox, backfill_tickets
from tillwire.queries.common import CATALOG, NOW, SETTINGS
from tillwire.schemas import ROW_KEY
from tillwire.sources.scratch import ScratchDir


def test_capture_feed_is_idempotent(warehouse_over, odd_chain):
    warehouse = warehouse_over(odd_chain)
    table_names = ["outbox", "last_ids", "captured_changes", "quarantined_changes"]
    capture.capture_feed(warehouse, SETTINGS)
    first_snapshot = warehouse.read_all(table_names)
    capture.capture_feed(warehouse.reopen(), SETTINGS)
    for name, df in warehouse.reopen().read_all(table_names).items():
        assert_same_rows(df, first_snapshot[name])

    invalid_changes = [
        row
        for row in shared(odd_chain, "changes")
        if row["first_key"] and not row["sound"]
    ]
    columns = ["source_id", "seq", "old_row", "new_row"]
    expected = [{name: row[name] for name in columns} for row in invalid_changes]
    assert_same_rows(first_snapshot["quarantined_changes"].select(*columns), expected)
    assert set(values(first_snapshot["quarantined_changes"], "reason")) == {
        ("bad_image",),
        ("bad_op",),
        ("no_key",),
    }


def test_late_arriving_change_gets_next_entry_id(spark, warehouse_over):
    changes = [change(seq, RECEIPTS, "I", {"ID": f"r{seq}"}) for seq in (1, 2, 3)]
    warehouse = warehouse_over(outbox=[make_entry(40)], change_feed=changes[::2])
    capture.capture_feed(warehouse, SETTINGS)
    with ScratchDir(spark) as scratch:
        warehouse.commit(
            *capture.prepare_capture(
                warehouse, table(spark, "change_feed", changes), CATALOG, scratch
            )[1]
        )
    assert values(warehouse.read("captured_changes"), "seq", "id") == [
        (1, 41),
        (2, 43),
        (3, 42),
    ]
    assert values(warehouse.read("last_ids"), "source_id", "last_id") == [(1, 43)]


def test_capture_creates_outbox_for_configured_tables(warehouse_over, tmp_path):
    feed = [
        change(1, "SHOP.VOUCHERS", "I", {"CODE": "v1"}, changed_by="APPSYNCSRV"),
        change(2, "SHOP.VOUCHERS", "I", {"CODE": "v2"}, changed_by="robot"),
        change(3, RECEIPTS, "I", {"ID": "r1"}),
    ]
    pq.write_table(
        make_arrow_table("change_feed", feed), tmp_path / "change_feed.parquet"
    )
    catalog = replace(
        CATALOG,
        tables=(TableSpec("SHOP.VOUCHERS", "vouchers", ("CODE",)),),
        sync_account="ROBOT",
    )
    warehouse = warehouse_over(str(tmp_path))
    capture.capture_feed(warehouse, replace(SETTINGS, catalog=catalog))
    assert values(
        warehouse.read("outbox"), "id", "key1_name", "key1_val", "key2_name"
    ) == [(1, "CODE", "v1", None)]


@pytest.mark.parametrize("folder", ["chain", "odd_chain"])
def test_backfill_enqueues_tickets_above_id_threshold_with_matching_receipt(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    receipt_keys = {
        (row["source_id"], row["id"]) for row in read_table_rows(folder, "receipts")
    }
    null_fields = dict.fromkeys(
        ["id", "key2_name", "key2_val", "updated_at", "status", "applied_at", "msg"]
    )
    expected = [
        {
            **make_entry(
                0, "APP.TICKETS", row["id"], source_id=row["source_id"], created_at=NOW
            ),
            **null_fields,
        }
        for row in read_table_rows(folder, "tickets")
        if (row["ticketid"] or 0) > 60000
        and (row["source_id"], row["id"]) in receipt_keys
    ]
    entries = collect_rows(backfill_tickets(spark, folder))
    assert_same_rows([{**row, "id": None} for row in entries], expected)
    assert_consecutive_entry_ids(folder, entries)


def test_backfill_preview_lists_all_payments_with_matching_receipt(
    spark, odd_chain, as_on_a_cluster
):
    receipt_keys = {
        (row["source_id"], row["id"]) for row in read_table_rows(odd_chain, "receipts")
    }
    expected = [
        {
            "source_id": row["source_id"],
            "table_name": PAYMENTS,
            "op": "I",
            "key1_val": row["id"],
            "status": None,
        }
        for row in read_table_rows(odd_chain, "payments")
        if (row["source_id"], row["receipt"]) in receipt_keys
    ]
    entries_df = backfill_outbox(spark, odd_chain)
    assert_same_rows(entries_df.select(*expected[0]), expected)
    assert_consecutive_entry_ids(odd_chain, collect_rows(entries_df))


def test_unlogged_rows_are_enqueued_once_in_dependency_order(
    warehouse_over, odd_chain, as_on_a_cluster
):
    def get_row_keys(rows: list[dict]) -> set[tuple]:
        return {tuple(row[name] for name in ROW_KEY) for row in rows}

    pending_changes = [
        row for row in shared(odd_chain, "changes") if row["sound"] and not row["echo"]
    ]
    unlogged_keys = (
        get_row_keys(shared(odd_chain, "current_rows"))
        - get_row_keys(shared(odd_chain, "entries"))
        - get_row_keys(pending_changes)
    )
    load_steps = {
        row["table_name"]: row["load_step"]
        for row in shared(odd_chain, "tracked", "load_step")
    }

    warehouse = warehouse_over(odd_chain)
    entries = collect_rows(
        capture.enqueue_unlogged(warehouse, SETTINGS).sort("source_id", "id")
    )
    assert get_row_keys(entries) == unlogged_keys and len(entries) == len(unlogged_keys)
    assert_consecutive_entry_ids(odd_chain, entries)
    order = [(row["source_id"], row["load_step"]) for row in entries]
    assert order == sorted(order) and all(
        row["load_step"] == load_steps[row["table_name"]] for row in entries
    )
    assert warehouse.read("outbox").count() == len(
        read_table_rows(odd_chain, "outbox")
    ) + len(entries)
    assert capture.enqueue_unlogged(warehouse.reopen(), SETTINGS).isEmpty()
