"""Test till onboarding against in-memory Derby databases running in the test JVM."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from uuid import uuid4

import pytest

from tests.helpers import (
    JSON_CONTENT_TYPE,
    change,
    make_entry,
    item,
    result,
    till,
    values,
)
from tillwire.catalog import CASH_SESSIONS, PAYMENTS, RECEIPTS
from tillwire.cli import main
from tillwire.plans import onboarding
from tillwire.plans.capture import capture_feed
from tillwire.plans.export import store_requests
from tillwire.plans.purge import purge
from tillwire.plans.refresh import refresh_tills
from tillwire.plans.sync import run_session
from tillwire.plans.write_back import write_back
from tillwire.queries.common import CATALOG, SETTINGS
from tillwire.settings import load_settings
from tillwire.sources.service import Reply, Service
from tillwire.sources.tables import Source
from tillwire.sources.till_databases import TillDatabase
from tillwire.sources.warehouse import Warehouse

TEXT_TYPE = "VARCHAR(40)"
LOG_COLUMNS_DDL = f"""
    ID INT, STATUS INT, ATTEMPTSCOUNT INT DEFAULT 0, CRDATE TIMESTAMP, UPDATEDATE TIMESTAMP, APPLIEDDATE TIMESTAMP,
    TABLENAME {TEXT_TYPE}, MSG {TEXT_TYPE}
"""
KEY_COLUMNS_DDL = ", ".join(
    f"TABLEKEY{position}ID{suffix} {TEXT_TYPE}"
    for position in (1, 2)
    for suffix in ("NAME", "VAL")
)
TABLE_SCHEMAS = {
    "RESOURCES": f"ID {TEXT_TYPE}, NAME {TEXT_TYPE}, RESTYPE INT, CONTENT BLOB",
    "SYNCDATAOUT": f"{LOG_COLUMNS_DDL}, OTYPE {TEXT_TYPE}, {KEY_COLUMNS_DDL}",
    "SYNCDATAIN": f"{LOG_COLUMNS_DDL}, CHID {TEXT_TYPE}, KEYNAME {TEXT_TYPE}, KEYVAL {TEXT_TYPE}",
    "RECEIPT_PURPOSES": f"ID {TEXT_TYPE}",
    "CLOSEDCASH": f"MONEY {TEXT_TYPE}, DATESTART TIMESTAMP, DATEEND TIMESTAMP",
    "RECEIPTS": f"ID {TEXT_TYPE}, MONEY {TEXT_TYPE}, ATTRIBUTES BLOB",
    "TICKETS": f"ID {TEXT_TYPE}, TICKETID INT",
    "TICKETLINES": f"TICKET {TEXT_TYPE}, LINE INT",
    "RECEIPTS_PURPOSES": f"RECEIPT_ID {TEXT_TYPE}",
    "PAYMENTS": f"ID {TEXT_TYPE}, TOTAL DECIMAL(15, 3)",
    "TAXLINES": f"RECEIPT {TEXT_TYPE}",
    "PRODUCTS": f"ID {TEXT_TYPE}, TITLE {TEXT_TYPE}",
}
SEED_ROWS = [
    f"RESOURCES VALUES ('1', 'POS.clientSyncName', 0, CAST(X'{'Каса'.encode().hex()}' AS BLOB))",
    "RESOURCES VALUES ('2', 'Window.Logo', 1, CAST(X'ff' AS BLOB))",
    "CLOSEDCASH VALUES ('m1', '2024-03-01 08:00:00', NULL)",
    "RECEIPTS (ID, MONEY, ATTRIBUTES) VALUES ('r1', 'm1', CAST(X'01' AS BLOB))",
    "PAYMENTS VALUES ('p1', 4.995)",
    "PRODUCTS VALUES ('tea', 'Tea')",
    "SYNCDATAIN (ID, CHID, KEYVAL, STATUS, CRDATE) VALUES (3, 'c1', 'tea', 1, '2024-03-01 07:00:00')",
    f"""SYNCDATAOUT (ID, TABLENAME, OTYPE, TABLEKEY1IDNAME, TABLEKEY1IDVAL, ATTEMPTSCOUNT)
        VALUES (40, '{CASH_SESSIONS}', 'I', 'MONEY', 'm1', 2), (41, '{RECEIPTS}', 'I', 'ID', 'r1', 0)""",
]


def execute(spark, url: str, *statements: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()


def build_outbox_insert(entry_id: int, table: str, op: str, key: str) -> str:
    columns = "ID, TABLENAME, OTYPE, TABLEKEY1IDNAME, TABLEKEY1IDVAL"
    return f"INSERT INTO APP.SYNCDATAOUT ({columns}) VALUES ({entry_id}, '{table}', '{op}', 'ID', '{key}')"


@pytest.fixture
def database(spark, tmp_path):
    """Provide a factory that creates a seeded till database with optional schema overrides and returns its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "database.log")
    )

    def create(**schema_overrides: str) -> str:
        url = f"jdbc:derby:memory:{uuid4().hex}"
        ddl = [
            f"CREATE TABLE APP.{name} ({columns})"
            for name, columns in (TABLE_SCHEMAS | schema_overrides).items()
        ]
        execute(
            spark,
            f"{url};create=true",
            *ddl,
            *(f"INSERT INTO APP.{rows}" for rows in SEED_ROWS),
        )
        return url

    return create


def test_onboard_bootstraps_empty_warehouse_from_till_databases(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(onboarding, "TILLS_PER_COMMIT", 1)
    upgraded_url = database(RECEIPTS=f"{TABLE_SCHEMAS['RECEIPTS']}, LANE INT DEFAULT 4")
    config_path = tmp_path / "chain.toml"
    config_path.write_text(f"""
        warehouse = "{tmp_path}/warehouse"
        till_databases = [
            {{ source_id = 7, url = "{database()}", host = "till.invalid" }},
            {{ source_id = 8, url = "{upgraded_url}" }},
        ]
    """)
    main(["--config", str(config_path), "onboard"], spark)

    warehouse = Warehouse(Source(spark, str(tmp_path)), f"{tmp_path}/warehouse")
    payloads = [
        json.loads(row[-1])
        for row in values(
            store_requests(warehouse, SETTINGS), "source_id", "id", "request"
        )
    ]
    assert (payloads[0]["POS_Name"], payloads[0]["POS_HOST_Name"]) == (
        "Каса",
        "till.invalid",
    )
    assert payloads[0]["SyncDataOutValues"] == {
        "DATEEND": "",
        "DATESTART": "2024-03-01 08:00:00.000",
        "MONEY": "m1",
    }
    assert payloads[3]["SyncDataOutValues"] == {"ID": "r1", "LANE": "4", "MONEY": "m1"}
    assert values(warehouse.read("outbox", till=7), "id", "attempts") == [
        (40, 2),
        (41, 0),
    ]
    assert values(warehouse.read("inbox", till=8), "key_val", "created_at") == [
        ("tea", datetime(2024, 3, 1, 7))
    ]
    assert values(warehouse.read("products"), "source_id", "is_current") == [
        (7, True),
        (8, True),
    ]
    assert values(warehouse.read("tills", till=7).select("resources.name"), "name") == [
        (["POS.clientSyncName"],)
    ]


def test_onboard_skips_existing_and_unreadable_tills(warehouse_over, database, caplog):
    warehouse = warehouse_over(
        tills=[till(1)],
        outbox=[make_entry(5)],
        payments=[{"id": "p0", "total": Decimal("1.50")}],
        change_feed=[change(1, RECEIPTS, "I", {"ID": "r2"})],
    )
    capture_feed(warehouse, SETTINGS)
    urls = {
        1: database(),
        2: database(),
        3: "jdbc:derby:memory:off",
        4: database(TICKETLINES=f"TICKET {TEXT_TYPE}"),
    }
    settings = replace(
        SETTINGS, till_databases=tuple(TillDatabase(*pair) for pair in urls.items())
    )
    onboarding.onboard_tills(warehouse, settings)

    assert values(warehouse.read("outbox"), "source_id", "id") == [
        (1, 5),
        (1, 6),
        (2, 40),
        (2, 41),
    ]
    assert values(warehouse.read("last_ids"), "source_id", "last_id") == [
        (1, 6),
        (2, 41),
    ]
    assert values(warehouse.read("payments"), "total") == [
        (Decimal("1.500"),),
        (Decimal("4.995"),),
    ]
    assert (
        "till 3 is not onboarded" in caplog.text
        and "APP.TICKETLINES lacks the key column line" in caplog.text
    )

    version = warehouse.version
    onboarding.onboard_tills(warehouse, settings)
    assert warehouse.version == version


def test_refresh_and_write_back_round_trip_over_two_days(spark, database, tmp_path):
    urls = [database(), database(PRODUCTS=f"ID {TEXT_TYPE}, TITLE VARCHAR(3)")]
    catalog = replace(CATALOG, inbound=replace(CATALOG.inbound, columns=("TITLE",)))
    settings = replace(
        SETTINGS,
        catalog=catalog,
        till_databases=tuple(TillDatabase(*pair) for pair in enumerate(urls)),
    )
    warehouse = Warehouse(
        Source(spark, str(tmp_path)), f"{tmp_path}/warehouse", till_groups=2
    )
    responses = [
        json.dumps(item("c2", "tea", TITLE="Green tea")),
        json.dumps(result("1")),
    ]

    def send(request):
        return Reply(
            JSON_CONTENT_TYPE,
            responses[request.phase != "poll" or request.repeat > 0],
            datetime(2024, 1, 1),
        )

    def fetch_jdbc_rows(table: str, *columns: str, till: int = 0) -> list[tuple]:
        return values(spark.read.jdbc(urls[till], f"APP.{table}"), *columns)

    execute(
        spark,
        urls[0],
        build_outbox_insert(42, PAYMENTS, "I", "p1"),
        "INSERT INTO APP.TAXLINES VALUES 'r1', 'r1'",
    )
    refresh_tills(warehouse, settings)
    run_session(warehouse, Service(send), settings)
    purge(warehouse, settings)

    # Before write-back, the till records a new sale and closes the cash session just purged from the warehouse.
    execute(
        spark,
        urls[0],
        "INSERT INTO APP.PAYMENTS VALUES ('p2', 2.5)",
        "UPDATE APP.CLOSEDCASH SET DATEEND = '2024-03-01 20:00:00'",
        build_outbox_insert(43, PAYMENTS, "I", "p2"),
        build_outbox_insert(44, CASH_SESSIONS, "U", "m1").replace("'ID'", "'MONEY'"),
    )
    write_back(warehouse, settings)
    assert fetch_jdbc_rows("PRODUCTS", "TITLE") == [("Green tea",)] and fetch_jdbc_rows(
        "SYNCDATAIN", "ID", "CHID"
    )[1] == (4, "c2")
    assert fetch_jdbc_rows("SYNCDATAOUT", "ID") == [(43,), (44,)] and fetch_jdbc_rows(
        "PAYMENTS", "ID"
    ) == [("p2",)]
    assert fetch_jdbc_rows("RECEIPTS", "ID") == fetch_jdbc_rows(
        "TAXLINES", "RECEIPT"
    ) == [] and fetch_jdbc_rows("CLOSEDCASH", "MONEY")
    # The new title is too long for till 1's TITLE column, so the error is recorded and its write is rolled back.
    assert values(
        warehouse.read("till_writes").filter("error IS NOT NULL"), "source_id"
    ) == [(1,)]
    assert fetch_jdbc_rows("SYNCDATAOUT", "STATUS", till=1) == [(None,), (None,)]

    refresh_tills(warehouse, settings)
    requests = values(warehouse.read("outbound_requests"), "id", "request")
    payloads = [json.loads(body)["SyncDataOutValues"] for _, body in requests]
    assert (
        payloads[0] == {"ID": "p2", "TOTAL": "2.500"}
        and payloads[1]["DATEEND"] == "2024-03-01 20:00:00.000"
    )

    execute(spark, urls[0], "UPDATE APP.PRODUCTS SET TITLE = 'Local tea'")
    execute(
        spark,
        urls[1],
        f"ALTER TABLE APP.PRODUCTS ALTER TITLE SET DATA TYPE {TEXT_TYPE}",
    )
    write_back(warehouse, settings)
    assert [fetch_jdbc_rows("PRODUCTS", "TITLE", till=till) for till in (0, 1)] == [
        [("Local tea",)],
        [("Green tea",)],
    ]
    assert fetch_jdbc_rows("SYNCDATAOUT", "STATUS", "ATTEMPTSCOUNT", till=1) == [
        (1, 1),
        (1, 3),
    ]


def test_settings_reject_duplicate_till_source_ids():
    with pytest.raises(ValueError, match="till 1 more than once"):
        load_settings(
            overrides={
                "till_databases": [
                    {"source_id": 1, "url": url} for url in ("jdbc:a", "jdbc:b")
                ]
            }
        )
