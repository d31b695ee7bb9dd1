from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_entry,
    collect_rows,
    read_table_rows,
    table,
    till,
    values,
)
from tests.one_by_one import shared
from tillwire.catalog import CASH_SESSIONS, PAYMENTS
from tillwire.operators.rows import encode_rows
from tillwire.plans import export
from tillwire.queries import inbound, outbound
from tillwire.queries.common import CATALOG, SETTINGS, tracked_tables


def drop_nulls(**fields: object) -> dict:
    return {name: value for name, value in fields.items() if value is not None}


def format_timestamp(timestamp) -> str | None:
    return timestamp and timestamp.isoformat(sep=" ", timespec="milliseconds")


def make_request(request_type: str, identity: dict, **fields: object) -> dict:
    return drop_nulls(
        syncServiceClientRequestType=request_type,
        POS_Name=identity["pos_name"],
        POS_HOST_Name=identity["host"],
        **fields,
    )


def make_store_request(row: dict, identity: dict) -> dict:
    header = drop_nulls(
        ID=str(row["id"]),
        CRDATE=format_timestamp(row["created_at"]),
        TABLENAME=row["table_name"],
        OTYPE=row["op"],
        TABLEKEY1IDNAME=row["key1_name"],
        TABLEKEY1IDVAL=row["key1_val"],
        TABLEKEY2IDNAME=row["key2_name"],
        TABLEKEY2IDVAL=row["key2_val"],
    )
    payload = {pair["name"]: pair["value"] for pair in row["payload"]}
    return make_request(
        "storeSyncOutData", identity, SyncDataOut=header, SyncDataOutValues=payload
    )


def queued(folder: str, phase: str) -> list[dict]:
    """Return each named till's queued entries for a phase, with their queue positions and expected requests."""
    entries = shared(folder, "hydrated", "id")
    rows = []
    for identity in shared(folder, "named_tills"):
        pending = [
            row
            for row in entries
            if row["source_id"] == identity["source_id"] and (row["status"] or 0) <= 0
        ]
        for position, row in enumerate(
            [row for row in pending if (row["status"] is None) == (phase == "store")],
            start=1,
        ):
            apply_request = make_request(
                "applySyncOutData", identity, SyncDataOut={"ID": str(row["id"])}
            )
            request = (
                make_store_request(row, identity) if phase == "store" else apply_request
            )
            rows.append({**row, **identity, "position": position, "request": request})
    return rows


def assert_same_requests(actual, expected: list[dict]) -> None:
    parsed = [
        {**row, "request": row["request"] and json.loads(row["request"])}
        for row in collect_rows(actual)
    ]
    assert_same_rows(
        parsed, [{name: row[name] for name in actual.columns} for row in expected]
    )


@pytest.fixture(params=["chain", "odd_chain"])
def folder(request) -> str:
    if request.param == "odd_chain":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


def test_poll_requests(spark, folder):
    expected = [
        {**identity, "request": make_request("getSyncIncData", identity)}
        for identity in shared(folder, "named_tills")
    ]
    assert_same_requests(outbound.build_poll_requests(spark, folder), expected)


def test_store_requests(spark, folder):
    expected = queued(folder, "store")
    assert_same_requests(outbound.build_store_requests(spark, folder), expected)
    assert_same_requests(
        outbound.export_store_requests(spark, folder),
        [row for row in expected if row["position"] <= 500],
    )


def test_apply_requests(spark, folder):
    expected = queued(folder, "apply")
    assert_same_requests(outbound.build_control_requests(spark, folder), expected)
    assert_same_requests(
        outbound.export_apply_requests(spark, folder),
        [row for row in expected if row["position"] <= 500],
    )


def test_inbound_receipts(spark, folder):
    pos_names = {
        identity["source_id"]: identity["pos_name"]
        for identity in shared(folder, "named_tills")
    }
    changes = {
        (message["source_id"], message["chid"]): {}
        for message in shared(folder, "messages")
    }
    changes |= {
        (row["source_id"], row["chid"]): row
        for row in sorted(read_table_rows(folder, "inbox"), key=lambda row: row["id"])
    }
    expected = []
    for (source_id, chid), row in changes.items():
        error = "no_entry" if not row else None if source_id in pos_names else "no_name"
        state = {name: row.get(name) for name in ("id", "status", "applied_at", "msg")}
        receipt = drop_nulls(
            POS_Name=pos_names.get(source_id),
            ServerSyncDataID=chid,
            SyncDataID=str(state["id"]),
            Status=None if state["status"] is None else str(state["status"]),
            AppliedDate=format_timestamp(state["applied_at"]),
            Msg=state["msg"],
        )
        expected.append(
            {
                "source_id": source_id,
                "chid": chid,
                **state,
                "error": error,
                "request": None if error else receipt,
            }
        )
    assert_same_requests(inbound.build_inbound_receipts(spark, folder), expected)


def test_request_files_are_partitioned_by_till_and_sorted_by_id(warehouse_over):
    outbox = [
        make_entry(id, key=f"r{id}", source_id=source_id)
        for source_id in (1, 2, 3)
        for id in range(120, 0, -1)
    ]
    warehouse = warehouse_over(
        tills=[till(1, "Каса".encode()), till(2), till(3, name=b"\xff")],
        outbox=[*outbox, make_entry(0, "APP.VOUCHERS")],
        receipts=[
            {"id": f"r{id}", "source_id": source_id}
            for source_id in (1, 2)
            for id in range(2, 121)
        ],
    )
    export.export_store_requests(warehouse, replace(SETTINGS, request_budget=100))

    (output_dir,) = map(Path, warehouse.paths("store_requests"))
    assert sorted(path.name for path in output_dir.glob("source_id=*")) == [
        "source_id=1",
        "source_id=2",
    ]
    lines = [
        line
        for path in sorted(output_dir.glob("source_id=1/part-*"))
        for line in path.read_text("utf-8").splitlines()
    ]
    assert [int(json.loads(line)["SyncDataOut"]["ID"]) for line in lines] == list(
        range(100)
    )
    assert '"POS_Name":"Каса"' in lines[0]
    assert values(warehouse.read("skipped_tills"), "source_id", "error") == [
        (3, "not_utf8")
    ]
    assert values(warehouse.read("rowless_entries"), "source_id", "id", "lookup") == [
        (1, 0, "unknown"),
        (1, 1, "missing"),
        (2, 1, "missing"),
    ]


def test_payloads_include_new_columns(spark, odd_chain):
    tables = tracked_tables(spark, odd_chain)
    tables["payments"] = table(spark, "payments", [{"id": "p"}]).withColumns(
        {"stamp": F.lit(b"\xab"), "tip.rate": F.lit(5)}
    )
    payload = (
        encode_rows(tables, CATALOG)
        .filter(F.col("table_name") == PAYMENTS)
        .first()
        .payload
    )
    assert dict(payload) == {
        "ID": "p",
        "NOTE": "",
        "RECEIPT": "",
        "STAMP": "ab",
        "TENDER": "",
        "TIP.RATE": "5",
        "TOTAL": "",
    }


def test_load_keeps_latest_request_per_key_and_quarantines_invalid_requests(
    spark, warehouse_over
):
    def make_request_line(
        entry_id: int, table_name: str, key: str, key_name: str = "ID", **payload: str
    ) -> str:
        row = make_entry(
            entry_id, table_name, key, key1_name=key_name, key2_name=None, key2_val=None
        )
        pairs = [{"name": name, "value": value} for name, value in payload.items()]
        return json.dumps(
            make_store_request(
                {**row, "payload": pairs}, {"pos_name": "One", "host": None}
            )
        )

    # Synthetic request lines; the last two are intentionally malformed.
    lines = [
        make_request_line(10, PAYMENTS, "p1", ID="p1", TOTAL="2.50"),
        make_request_line(9, PAYMENTS, "p1", ID="p1", TOTAL="1.00"),
        make_request_line(11, PAYMENTS, "p2", ID="p2", TOTAL="3.00"),
        make_request_line(12, PAYMENTS, "p2"),
        make_request_line(13, CASH_SESSIONS, "m1", "MONEY", MONEY="m1"),
        make_request_line(14, "APP.VOUCHERS", "v1", ID="v1"),
        make_request_line(15, PAYMENTS, "p3", ID="p3")[:-9],
        "{}",
    ]
    warehouse = warehouse_over()
    schemas = {
        name: df.schema for name, df in warehouse.read_all(CATALOG.datasets).items()
    }
    requests = spark.createDataFrame(
        [(1, line) for line in lines], "source_id bigint, request string"
    )
    export.load_store_requests(warehouse, requests, schemas, CATALOG)

    assert values(
        warehouse.read(export.get_loaded_table_name(PAYMENTS)),
        "id",
        "total",
        "entry_id",
    ) == [("p1", Decimal("2.50"), 10)]
    assert values(
        warehouse.read(export.get_loaded_table_name(CASH_SESSIONS)), "row_key", "image"
    ) == [("m1", '{"MONEY":"m1"}')]
    assert values(warehouse.read("quarantined_requests"), "reason", "request") == [
        ("malformed", lines[6]),
        ("malformed", lines[7]),
        ("names_no_row", lines[5]),
    ]
