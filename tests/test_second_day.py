"""Test incremental command runs on an existing warehouse while till data keeps changing."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    change,
    make_entry,
    item,
    make_reply,
    result,
    till,
    values,
    write_tables,
)
from tests.odd_chain import generate_edge_case_tables
from tillwire.catalog import PAYMENTS, RECEIPTS
from tillwire.plans.commands import COMMANDS, NIGHTLY_COMMANDS
from tillwire.plans.export import store_requests
from tillwire.plans.sync import run_session, preview_pending_requests
from tillwire.queries.common import CATALOG, SETTINGS
from tillwire.settings import Settings
from tillwire.sources.folders import Folder
from tillwire.sources.service import Reply, Service
from tillwire.sources.tables import Source
from tillwire.sources.till_databases import TillDatabase
from tillwire.sources.warehouse import Warehouse
from tillwire.streaming.sync import send_outbound

OLD = datetime(2024, 1, 1)


def run(warehouse: Warehouse, *commands: str, settings: Settings = SETTINGS) -> None:
    for command in commands:
        COMMANDS[command](warehouse, settings)


@pytest.mark.parametrize(
    ("first_day", "streamed"), [(NIGHTLY_COMMANDS, False), (("stage", "purge"), True)]
)
def test_requests_after_purge_use_current_rows_without_restoring_purged_rows(
    warehouse_over, tmp_path, first_day, streamed
):
    base_tables = {
        "tills": [till()],
        "outbox": [make_entry(1, PAYMENTS, "old", status=1, updated_at=OLD)],
    }
    payments = [{"id": "old"}, {"id": "changed", "note": "before"}, {"id": "deleted"}]
    warehouse = warehouse_over(write_tables(tmp_path, **base_tables, payments=payments))
    run(warehouse, *first_day)

    feed = [
        change(1, PAYMENTS, "I", {"ID": "new"}),
        change(2, PAYMENTS, "U", {"ID": "changed"}),
        change(3, PAYMENTS, "D", old={"ID": "deleted"}),
        change(4, RECEIPTS, "I", {"ID": "r2"}),
    ]
    payments = [
        {"id": "old"},
        {"id": "changed", "note": "after"},
        {"id": "new", "note": "cash"},
    ]
    sale_tables = {"receipts": [{"id": "r2"}], "taxlines": [{"receipt": "r2"}] * 2}
    write_tables(
        tmp_path, **base_tables, **sale_tables, payments=payments, change_feed=feed
    )
    if streamed:
        send_outbound(warehouse, warehouse.read("change_feed"), SETTINGS)
    else:
        run(warehouse, "capture")

    for requests in [
        store_requests(warehouse, SETTINGS),
        *([warehouse.read("outbound_requests")] if streamed else []),
    ]:
        payloads = [
            json.loads(text)["SyncDataOutValues"]
            for _, text in values(requests, "id", "request")
        ]
        assert [(payload.get("ID"), payload.get("NOTE")) for payload in payloads] == [
            ("new", "cash"),
            ("changed", "after"),
            (None, None),
            ("r2", None),
        ]
    assert values(warehouse.read("payments"), "id") == [("changed",), ("new",)]
    assert warehouse.read("taxlines").count() == 2


@pytest.mark.parametrize("between", [(), ("book",), ("stage",)])
def test_ids_stay_unique_when_source_outbox_grows_after_noop_purge(
    warehouse_over, tmp_path, between
):
    warehouse = warehouse_over(write_tables(tmp_path, outbox=[make_entry(1)]))
    run(warehouse, "purge")
    write_tables(
        tmp_path,
        outbox=[make_entry(1), make_entry(2, key="r2")],
        change_feed=[change(1, RECEIPTS, "I", {"ID": "r3"})],
    )
    run(warehouse, *between, "capture")
    assert values(warehouse.read("outbox"), "id", "key1_val") == [
        (1, "r1"),
        (2, "r2"),
        (3, "r3"),
    ]


def test_live_service_does_not_require_recorded_replies(warehouse_over, tmp_path):
    for name in ["tills", "outbox", "products", *CATALOG.business_datasets]:
        rows = {"tills": [till()], "outbox": [make_entry(1)]}.get(name, [])
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    warehouse = warehouse_over(str(tmp_path))
    settings = replace(SETTINGS, service_url="https://service.invalid")
    run(warehouse, *NIGHTLY_COMMANDS, settings=settings)
    run_session(warehouse, Service(lambda request: Reply(replied_at=OLD)), settings)
    run(warehouse, "learn-failures", "score-tills", settings=settings)
    assert (
        warehouse.progress("failure_model")
        and warehouse.read("till_scores").count() == 1
    )


def test_park_and_unpark_round_trip_preserves_entries(warehouse_over):
    entries = [
        make_entry(1),
        make_entry(2, attempts=10),
        make_entry(3, key="r2"),
        make_entry(4, status=1, attempts=99),
        make_entry(5, status=0),
    ]
    warehouse = warehouse_over(outbox=entries)
    original_outbox = warehouse.read("outbox")
    run(warehouse, "park", "park")
    assert values(warehouse.read("parked_entries"), "id", "stuck_id") == [
        (2, 2),
        (5, 2),
    ]
    assert_same_rows(
        warehouse.read("outbox").unionByName(
            warehouse.read("parked_entries").drop("stuck_id")
        ),
        original_outbox,
    )
    assert values(warehouse.read("last_ids"), "last_id") == [(5,)]
    run(warehouse, "unpark")
    assert_same_rows(warehouse.read("outbox"), original_outbox)


def test_parked_entry_retains_its_row_and_precedes_later_changes(warehouse_over):
    entries = [
        make_entry(1, PAYMENTS, "p1", status=1, updated_at=OLD),
        make_entry(2, PAYMENTS, "p1", op="U", attempts=10),
    ]
    entries.append(make_entry(3, attempts=10))
    feed = [
        change(1, RECEIPTS, "U", {"ID": "r2"}),
        change(2, PAYMENTS, "U", {"ID": "p1"}),
    ]
    warehouse = warehouse_over(
        outbox=entries,
        payments=[{"id": "p1"}],
        receipts=[{"id": "r1"}],
        change_feed=feed,
    )
    run(warehouse, "park", "safe-purge", "enqueue-unlogged", "capture", "park")
    actual_ids = [
        values(warehouse.read(name), "id")
        for name in ("payments", "outbox", "parked_entries")
    ]
    assert actual_ids == [[("p1",)], [(1,), (4,)], [(2,), (3,), (5,)]]


@pytest.fixture
def with_a_parked_row(warehouse_over) -> Warehouse:
    """Return a warehouse with entry 1 parked and uncaptured changes to its row (future entry 2) and to another row."""
    feed = [
        change(1, RECEIPTS, "D", old={"ID": "r1"}),
        change(2, RECEIPTS, "I", {"ID": "r2"}),
    ]
    acks = [
        make_reply(entry_id, "store", entry_id, result("1")) for entry_id in (1, 2, 3)
    ]
    warehouse = warehouse_over(
        tills=[till()],
        outbox=[make_entry(1, attempts=10)],
        change_feed=feed,
        service_replies=acks,
    )
    run(warehouse, "park")
    return warehouse


@pytest.mark.parametrize("command", ["sync", "catch-up"])
def test_new_entry_for_parked_row_is_blocked_until_unparked(with_a_parked_row, command):
    run(with_a_parked_row, "capture", command)
    assert values(with_a_parked_row.read("outbox"), "id", "status") == [
        (2, None),
        (3, 1),
    ]
    run(with_a_parked_row, "unpark")
    pending_requests = preview_pending_requests(with_a_parked_row, SETTINGS).filter(
        "phase = 'store'"
    )
    assert values(pending_requests, "request_no", "entry_id") == [(1, 1), (2, 2)]


def test_stream_and_export_skip_entries_blocked_by_parked_entry(with_a_parked_row):
    send_outbound(with_a_parked_row, with_a_parked_row.read("change_feed"), SETTINGS)
    run(with_a_parked_row, "export-store")
    assert values(with_a_parked_row.read("outbound_changes"), "id", "requested") == [
        (2, False),
        (3, True),
    ]
    assert values(with_a_parked_row.read("store_requests_index"), "id") == [(3,)]


def test_write_back_updates_only_columns_changed_by_head_office_since_last_run(
    spark, tmp_path
):
    items = item("c1", "tea", TITLE="Tea"), item("c2", "jam", CODE="7")
    polls = [
        make_reply(seq, "poll", None, body) for seq, body in enumerate(items, start=1)
    ]
    source = Source(
        spark,
        write_tables(
            tmp_path, products=[{"id": "tea", "is_current": True, "code": "1"}]
        ),
    )
    warehouse = Warehouse(source, f"{tmp_path}/warehouse", 2)
    run(warehouse, "receive")

    def run_write_back(day: str, *products: dict) -> list[tuple]:
        write_tables(tmp_path, service_replies=polls)
        (tmp_path / day).mkdir()
        folder = write_tables(
            tmp_path / day,
            products=[{"is_current": True, **product} for product in products],
        )
        run(
            warehouse,
            "receive",
            "write-back",
            settings=replace(SETTINGS, till_databases=(TillDatabase(1, folder),)),
        )
        return values(
            Source(spark, folder).read("products"), "id", "code", "title", "pricesell"
        )

    edited = {"id": "tea", "code": "2"}
    added = {"id": "jam", "title": "Own jam"}
    assert run_write_back("monday", edited, added) == [
        ("jam", "7", "Own jam", None),
        ("tea", "2", "Tea", None),
    ]
    polls.append(make_reply(3, "poll", None, item("c3", "tea", PRICESELL="1.50")))
    assert run_write_back("tuesday", {**edited, "title": "Own tea"}) == [
        ("tea", "2", "Own tea", Decimal("1.50"))
    ]


def test_interrupted_write_back_resumes_and_syncs_tills_with_warehouse(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=7))
    root = f"{tmp_path}/warehouse"
    tills = TillDatabase(None, folder), TillDatabase(999, "jdbc:absent:till")
    warehouse = Warehouse(Source(spark, folder), root, 2)
    settings = replace(SETTINGS, till_databases=tills)
    run(warehouse, "book", "receive", "purge", settings=settings)
    original_move = Folder.move

    def fail_after_outbox_move(self, name, new_name):
        original_move(self, name, new_name)
        if name == "outbox.parquet":
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "move", fail_after_outbox_move)
        run(warehouse, "write-back", settings=settings)
    run(warehouse, "write-back", settings=settings)
    for name in ["outbox", "inbox", "products", *CATALOG.business_datasets]:
        assert_same_rows(warehouse.source.read(name), warehouse.read(name))
    assert values(
        warehouse.read("till_writes").filter("error IS NOT NULL"), "source_id"
    ) == [(999,)]

    files_before = sorted(tmp_path.glob("*.parquet/*"))
    run(warehouse, "write-back", settings=settings)
    assert (
        sorted(tmp_path.glob("*.parquet/*")) == files_before
        and warehouse.read("till_changes").isEmpty()
    )


def test_write_back_updates_tills_in_shared_folder_and_preserves_unread_till(
    spark, tmp_path
):
    polls = [
        make_reply(1, "poll", None, item("c1", "tea", TITLE="Tea"), source_id=source_id)
        for source_id in (1, 2)
    ]
    (tmp_path / "tills").mkdir()
    folder = write_tables(
        tmp_path / "tills", inbox=[{"source_id": 3, "id": 1, "chid": "own"}]
    )
    warehouse = Warehouse(
        Source(spark, write_tables(tmp_path, service_replies=polls)),
        f"{tmp_path}/warehouse",
        2,
    )
    settings = replace(
        SETTINGS,
        till_databases=tuple(
            TillDatabase(source_id, folder) for source_id in (1, 2, 3)
        ),
    )
    run(warehouse, "receive", "write-back", settings=settings)
    assert values(Source(spark, folder).read("inbox"), "source_id", "chid") == [
        (1, "c1"),
        (2, "c1"),
        (3, "own"),
    ]


def test_refresh_skips_tills_with_id_collisions(spark, tmp_path):
    tills = [till(1), till(2)]
    entries = [
        make_entry(id, source_id=source_id) for id in (1, 2) for source_id in (1, 2)
    ]
    folder = write_tables(
        tmp_path,
        tills=tills,
        outbox=entries[:2],
        receipts=[{"id": "unlogged", "source_id": 2}],
    )
    warehouse = Warehouse(Source(spark, f"{tmp_path}/none"), f"{tmp_path}/warehouse", 2)
    settings = replace(
        SETTINGS, till_databases=(TillDatabase(1, folder), TillDatabase(None, folder))
    )
    run(warehouse, "onboard", "enqueue-unlogged", settings=settings)
    write_tables(tmp_path, tills=tills, outbox=entries)
    run(warehouse, "refresh", "refresh", settings=settings)
    assert values(
        warehouse.read("outbox").filter("id = 2"), "source_id", "key1_val"
    ) == [(1, "r1"), (2, "unlogged")]
    assert values(warehouse.read("colliding_tills"), "source_id") == [(2,)]
