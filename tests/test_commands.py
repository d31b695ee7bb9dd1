from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    change,
    make_entry,
    make_reply,
    result,
    run_duckdb_query,
    till,
    values,
)
from tillwire.catalog import PAYMENTS, RECEIPTS, TICKETS, ChildLink
from tillwire.cli import main
from tillwire.plans.commands import NIGHTLY_COMMANDS, run_commands
from tillwire.plans.reports import REPORTS, save_reports
from tillwire.plans.sync import run_session
from tillwire.queries.common import SETTINGS, load_duckdb_sql
from tillwire.settings import load_settings
from tillwire.sources.service import Service
from tillwire.sources.warehouse import Warehouse


def run(warehouse: Warehouse, *arguments: str, **settings: object) -> Warehouse:
    """Run the CLI against a warehouse and return the reopened warehouse."""
    settings = {
        "source": warehouse.source.location,
        "warehouse": warehouse.root,
        "as_of": SETTINGS.as_of,
        **settings,
    }
    main(
        [*arguments, *(f"--set={name}={value}" for name, value in settings.items())],
        warehouse.spark,
    )
    return warehouse.reopen()


def report(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.spark.read.parquet(f"{warehouse.root}/reports/{name}").drop("run")


def test_nightly_commands_are_idempotent_and_never_reuse_ids(warehouse_over):
    warehouse = warehouse_over(
        outbox=[make_entry(7, PAYMENTS, "p1")],
        payments=[{"id": "p1"}],
        service_replies=[
            make_reply(1, "store", 7, result("1")),
            make_reply(2, "store", 8, result("1")),
        ],
        change_feed=[change(1, RECEIPTS, "I", {"ID": "r2"})],
    )
    settings = replace(SETTINGS, retention_days=7)
    run_commands(warehouse, settings, ["BOOK", "Purge", "capture"])
    first_outbox_df = warehouse.read("outbox")
    assert values(first_outbox_df, "id", "key1_val", "status", "attempts") == [
        (8, "r2", None, 0)
    ]
    counts = values(
        warehouse.read("command_log").filter("dataset = 'outbox'"),
        "version",
        "command",
        "n_rows",
    )
    assert [row[1:] for row in counts] == [("book", 1), ("purge", 0), ("capture", 1)]

    run_commands(warehouse.reopen(), settings, NIGHTLY_COMMANDS)
    assert_same_rows(warehouse.reopen().read("outbox"), first_outbox_df)


def test_unknown_command_fails_before_any_command_runs(warehouse_over):
    warehouse = warehouse_over()
    with pytest.raises(ValueError, match="unknown command tidy"):
        run_commands(warehouse, SETTINGS, ["capture", "tidy"])
    assert warehouse.reopen().version == 0


def test_cli_syncs_by_default(spark, warehouse_over, tmp_path):
    replies = [make_reply(id, "store", id, result("1")) for id in (1, 2, 3)]
    warehouse = warehouse_over(
        tills=[till()],
        outbox=[make_entry(id) for id in (1, 2, 3)],
        service_replies=replies,
    )
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        f'source = "{warehouse.source.location}"\nwarehouse = "{warehouse.root}"\nrequest_budget = 1\n'
    )
    main(["--config", str(config_path), "--set", "request_budget=2"], spark)
    assert values(warehouse.reopen().read("outbox"), "id", "status") == [
        (1, 1),
        (2, 1),
        (3, None),
    ]


@pytest.mark.parametrize("commands", [("sync", "book"), ("book", "sync")])
def test_recorded_reply_counts_once_regardless_of_command_order(
    warehouse_over, commands
):
    replies = [
        make_reply(1, "store", 1, result("0")),
        make_reply(2, "apply", 1, {"error": "busy"}),
    ]
    warehouse = warehouse_over(
        tills=[till()], outbox=[make_entry(1)], service_replies=replies
    )
    assert values(run(warehouse, *commands).read("outbox"), "status", "attempts") == [
        (-1, 2)
    ]


def test_backfill_reads_table_and_predicate_from_settings(warehouse_over):
    tickets = [
        {"id": "r1", "ticketid": 5},
        {"id": "r2", "ticketid": 9},
        {"id": "no receipt", "ticketid": 9},
    ]
    warehouse = warehouse_over(tickets=tickets, receipts=[{"id": "r1"}, {"id": "r2"}])
    outbox_df = run(
        warehouse, "backfill", backfill_table=TICKETS, backfill_where="ticketid > 5"
    ).read("outbox")
    assert values(outbox_df, "id", "table_name", "key1_val") == [(1, TICKETS, "r2")]


def test_model_commands_save_results(warehouse_over, chain):
    warehouse = run(warehouse_over(chain), "learn-failures", "forecast", "score-tills")
    assert warehouse.read("failure_errors").first().n > 0
    days = [
        day
        for (day,) in values(
            warehouse.read("volume_outlook").select("day").distinct(), "day"
        )
    ]
    assert (days[0], len(days)) == (SETTINGS.now.date(), 7)
    assert warehouse.read("till_scores").count() >= warehouse.read("tills").count()


def test_every_report_is_saved_without_a_commit(warehouse_over, odd_chain):
    warehouse = run(
        warehouse_over(odd_chain),
        *(f"--report={name}" for name in REPORTS),
        retention_days=30,
    )
    assert {
        marker.parents[1].name
        for marker in Path(warehouse.root).glob("reports/*/run=*/_SUCCESS")
    } == set(REPORTS)
    assert warehouse.version == 0
    for name in (
        "queue_heads",
        "undelivered_takings",
        "till_outages",
        "inbound_conflicts",
        "purge_orphans",
    ):
        assert_same_rows(
            report(warehouse, name), run_duckdb_query(odd_chain, load_duckdb_sql(name))
        )


def test_reports_read_request_log_when_service_is_live(warehouse_over):
    warehouse = warehouse_over(tills=[till()], outbox=[make_entry(1)])
    settings = replace(SETTINGS, failure_limit=3, service_url="https://service.invalid")
    run_session(warehouse, Service(lambda request: None), settings)
    save_reports(warehouse, settings, ["till_outages"])
    outage = report(warehouse, "till_outages").first()
    assert (outage.failures, outage.runs, outage.recovered_at) == (
        6,
        1,
        None,
    ) and outage.started_at


def test_landing_folder_streams_share_one_outbox(warehouse_over, tmp_path):
    landing_data = {
        "change_feed": [change(1, RECEIPTS, "I", {"ID": "r2"})],
        "service_replies": [make_reply(1, "store", 1, result("1"))],
    }
    for name, rows in landing_data.items():
        (tmp_path / name).mkdir()
        pq.write_table(make_arrow_table(name, rows), tmp_path / name / "first.parquet")
    warehouse = warehouse_over(tills=[till()], outbox=[make_entry(1)])
    outbox_df = run(
        warehouse, "--follow=outbound", "--follow=delivery_state", landing=tmp_path
    ).read("outbox")
    assert values(outbox_df, "id", "key1_val", "status") == [
        (1, "r1", 1),
        (2, "r2", None),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["purge"],
        ["tidy"],
        ["--set", "colour=red"],
        ["--set", "source"],
        ["--report", "gossip"],
        ["--set", "source=here", "--set", "warehouse=there", "backfill"],
        ["--set", "source=here", "--set", "warehouse=there", "--follow", "inbound"],
    ],
)
def test_cli_exits_with_error_on_invalid_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "error:" in capsys.readouterr().err


@pytest.mark.parametrize(
    "overrides", [{}, *({"retention_days": days} for days in ("a week", -1, 7.5))]
)
def test_missing_or_invalid_retention_defaults_to_100_days(overrides):
    assert load_settings(overrides=overrides).retention_days == 100


def test_settings_file_can_define_custom_catalog(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("""
        retention_days = "7"
        as_of = 2024-04-01
        [catalog]
        sync_account = "ROBOT"
        closing_table = "SHOP.ORDERS"
        [[catalog.tables]]
        name = "SHOP.ORDERS"
        dataset = "orders"
        keys = ["NUMBER"]
        children = [{ dataset = "discounts", column = "order_number" }]
        """)
    settings = load_settings(str(config_path))
    assert (settings.retention_days, settings.now, settings.catalog.sync_account) == (
        7,
        datetime(2024, 4, 1),
        "ROBOT",
    )
    assert settings.catalog.table("SHOP.ORDERS").children == (
        ChildLink("discounts", "order_number"),
    )
