"""Small test cases with expected results computed by hand, so they cannot inherit bugs from the SQL."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import change, make_entry, item, make_reply, values, write_tables
from tillwire.catalog import PAYMENTS, PRODUCTS, TICKET_LINES
from tillwire.queries import capture, history, inbound, outbound, tables


def march(day: int) -> datetime:
    return datetime(2024, 3, day)


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **rows_by_table: query(
        spark, write_tables(tmp_path, **rows_by_table)
    )


# One payment is inserted, has its key changed twice and is deleted; another is inserted and updated.
LIFECYCLE_CHANGES = [
    change(1, PAYMENTS, "I", {"ID": "a", "TOTAL": "1.00"}, changed_at=march(20)),
    change(
        2,
        PAYMENTS,
        "U",
        {"ID": "b", "TOTAL": "1.00"},
        {"ID": "a", "TOTAL": "1.00"},
        changed_at=march(21),
    ),
    change(
        3,
        PAYMENTS,
        "U",
        {"ID": "c", "TOTAL": "2.00"},
        {"ID": "b", "TOTAL": "1.00"},
        changed_at=march(25),
    ),
    change(4, PAYMENTS, "D", None, {"ID": "c", "TOTAL": "2.00"}, changed_at=march(2)),
    change(5, PAYMENTS, "I", {"ID": "z", "TOTAL": "5.00"}, changed_at=march(27)),
    change(
        6,
        PAYMENTS,
        "U",
        {"ID": "z", "TOTAL": "6.00"},
        {"ID": "z", "TOTAL": "5.00"},
        changed_at=march(28),
    ),
]


def test_outbox_uses_old_key_for_deletes_and_new_key_for_renames(result_of):
    line_delete = change(
        7,
        TICKET_LINES,
        "D",
        {"TICKET": "new", "LINE": "9"},
        {"TICKET": "old", "LINE": " 03"},
    )
    outbox_df = result_of(
        capture.capture_to_outbox, change_feed=[*LIFECYCLE_CHANGES[:4], line_delete]
    )
    assert values(outbox_df, "id", "op", "key1_val", "key2_val") == [
        (1, "I", "a", None),
        (2, "U", "b", None),
        (3, "U", "c", None),
        (4, "D", "c", None),
        (5, "D", "old", "3"),
    ]


def test_point_in_time_restore_reverts_changes_from_cutoff_seq_despite_clock_skew(
    result_of,
):
    restored_df = result_of(
        history.payments_as_of,
        change_feed=LIFECYCLE_CHANGES,
        payments=[{"id": "z"}, {"id": "untouched"}],
    )
    assert values(restored_df, "id", "total", "restored") == [
        ("b", Decimal(1), True),
        ("untouched", None, False),
    ]


def test_key_lineage_resolves_each_old_key_to_final_key(result_of):
    lineage_df = result_of(history.key_lineage, change_feed=LIFECYCLE_CHANGES * 2)
    assert values(lineage_df, "old_key1", "final_key1", "last_seq", "hops") == [
        ("a", "c", 3, 2),
        ("b", "c", 3, 1),
    ]


def test_row_version_is_closed_by_rename_delete_or_update(result_of):
    versions_df = result_of(history.row_history, change_feed=LIFECYCLE_CHANGES)
    assert values(versions_df, "key1", "version", "from_seq", "to_seq", "ended_by") == [
        ("a", 1, 1, 2, "rename"),
        ("b", 1, 2, 3, "rename"),
        ("c", 1, 3, 4, "delete"),
        ("z", 1, 5, 6, "update"),
        ("z", 2, 6, None, None),
    ]


def test_reconciliation_detects_rows_inconsistent_with_change_feed(result_of):
    feed = [*LIFECYCLE_CHANGES, change(7, PAYMENTS, "I", {"ID": "m"})]
    payments = [{"id": "a"}, {"id": "z", "total": Decimal(5)}]
    findings_df = result_of(history.reconcile_feed, change_feed=feed, payments=payments)
    assert values(findings_df, "key1", "last_seq", "finding", "differing") == [
        ("a", 2, "undeleted", []),
        ("m", 7, "missing", []),
        ("z", 6, "different", ["TOTAL"]),
    ]


def test_audit_trail_preserves_formatting_of_unquoted_numbers(result_of):
    update = change(
        1, PAYMENTS, "U", {"ID": "a", "TOTAL": 12345678.5}, {"ID": "a", "TOTAL": "1.00"}
    )
    audit_df = result_of(history.column_changes, change_feed=[update])
    assert values(audit_df, "old_value", "new_value") == [("1.00", "12345678.5")]


def test_local_update_conflicts_with_next_inbound_message_for_same_column(result_of):
    update = change(
        1,
        PRODUCTS,
        "U",
        {"ID": "tea", "TITLE": "Ours", "CODE": "7"},
        {"ID": "tea"},
        changed_at=march(10),
    )
    messages = [
        (9, {"TITLE": "Early"}),
        (10, {"PACKSIZE": "6"}),
        (11, {"TITLE": "Theirs"}),
        (12, {"TITLE": "Later"}),
    ]
    replies = [
        make_reply(
            day, "poll", None, item(f"c{day}", "tea", **fields), replied_at=march(day)
        )
        for day, fields in messages
    ]
    conflicts_df = result_of(
        inbound.inbound_conflicts, change_feed=[update], service_replies=replies
    )
    assert values(conflicts_df, "column_name", "local_value", "inbound_value") == [
        ("TITLE", "Ours", "Theirs")
    ]


def test_sales_are_counted_from_created_at_inclusive_to_applied_at_exclusive(result_of):
    inbox_entry = {
        "id": 1,
        "chid": "c",
        "table_name": PRODUCTS,
        "key_name": "ID",
        "key_val": "tea",
        "status": 1,
    }
    line_items = [
        (9, "tea", 100),
        (10, "tea", 2),
        (10, "tea", 3),
        (11, "tea", -1),
        (11, "milk", 100),
        (12, "tea", 100),
    ]
    sales_df = result_of(
        inbound.sales_before_update,
        inbox=[{**inbox_entry, "created_at": march(10), "applied_at": march(12)}],
        receipts=[{"id": f"r{day}", "datenew": march(day)} for day in range(9, 13)],
        ticketlines=[
            {
                "ticket": f"r{day}",
                "line": line,
                "product": product,
                "units": Decimal(units),
            }
            for line, (day, product, units) in enumerate(line_items)
        ],
    )
    assert values(sales_df, "n_lines", "n_tickets", "units") == [(3, 2, 4)]


def test_strict_delivery_blocks_at_first_unsent_entry_with_missing_source_row(
    result_of,
):
    entries = [
        make_entry(1, key="gone", status=1),
        make_entry(2),
        make_entry(4),
        make_entry(5, key="gone", op="D"),
        make_entry(6),
    ]
    prefix_df = result_of(
        outbound.deliverable_prefix, outbox=entries, receipts=[{"id": "r1"}]
    )
    assert values(prefix_df, "id", "position", "blocker_id") == [(2, 1, 5), (4, 2, 5)]


def test_snapshot_diff_distinguishes_null_from_empty_string(result_of):
    before = {"same": None, "edited": None, "dropped": "Old"}
    after = {"same": None, "edited": "", "added": "New"}
    snapshots = (False, before), (True, after)
    products = [
        {"id": id, "title": title, "is_current": is_current}
        for is_current, rows in snapshots
        for id, title in rows.items()
    ]
    diff_df = result_of(capture.capture_snapshot_diff, products=products)
    assert values(diff_df, "id", "op", "title", "changed_columns") == [
        ("added", "I", "New", []),
        ("dropped", "D", "Old", []),
        ("edited", "U", "", ["title"]),
    ]


def test_clone_detection_is_transitive_and_matches_keys_only_within_a_table(result_of):
    receipts = [
        {"source_id": till_id, "id": id}
        for till_id, id in [(5, "x"), (3, "x"), (5, "y"), (3, "y"), (1, "own")]
    ]
    payments = [
        {"source_id": till_id, "id": id}
        for till_id, id in [(5, "p"), (8, "p"), (1, "x")]
    ]
    groups_df = result_of(tables.cloned_tills, receipts=receipts, payments=payments)
    assert values(groups_df, *groups_df.columns) == [
        (3, 3, 3, 2, 0),
        (5, 3, 3, 2, 1),
        (8, 3, 3, 0, 1),
    ]
