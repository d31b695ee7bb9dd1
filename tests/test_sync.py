from __future__ import annotations

import json
import os
from dataclasses import replace
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.helpers import (
    JSON_CONTENT_TYPE,
    assert_same_rows,
    change,
    make_entry,
    item,
    make_reply,
    result,
    collect_rows,
    session_conf,
    till,
    values,
    write_tables,
)
from tests.one_by_one import TillSimulator
from tillwire.plans import sync
from tillwire.plans.booking import book_replies
from tillwire.plans.commands import run_commands
from tillwire.queries import delivery
from tillwire.queries.common import SETTINGS
from tillwire.sources.service import Reply, Service
from tillwire.sources.tables import Source
from tillwire.sources.warehouse import Warehouse

LOG_COLUMNS = [
    "source_id",
    "phase",
    "request_no",
    "entry_id",
    "reply_seq",
    "ok",
    "streak",
]


def select_columns(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def test_session_outbox_state_matches_sequential_simulation(spark, chain):
    simulator = TillSimulator(chain, 500, 10)
    simulator.run_session()
    assert_same_rows(
        delivery.sync_run(spark, chain),
        select_columns(simulator.outbox, delivery.DELIVERY_STATE),
    )


def test_session_requests_match_simulation_for_edge_case_replies(
    warehouse_over, odd_chain, as_on_a_cluster
):
    settings = replace(SETTINGS, request_budget=25, failure_limit=4)
    warehouse = warehouse_over(odd_chain)
    simulator = TillSimulator(odd_chain, 25, 4)
    for run_id in (1, 2):
        assert (
            sync.run_session(
                warehouse, sync.get_sync_service(warehouse, settings), settings
            )
            == run_id
        )
        assert_same_rows(
            sync.read_session_log(warehouse, run_id).select(*LOG_COLUMNS),
            simulator.run_session(),
        )
        assert_same_rows(warehouse.read("outbox"), simulator.outbox)


@pytest.mark.parametrize("folder", ["chain", "odd_chain"])
def test_store_requests_are_retried_at_head_of_queue(spark, request, folder):
    folder = request.getfixturevalue(folder)
    simulator = TillSimulator(folder, 5000, 10)
    log = [
        {**row, "id": row["entry_id"]}
        for till_id in simulator.named
        for row in simulator.run_phase(till_id, "store")
    ]
    attempts_df = delivery.deliver_requests(spark, folder)
    assert_same_rows(attempts_df, select_columns(log, attempts_df.columns))


def test_resumed_session_reports_requests_before_and_after_restart(spark, chain):
    simulator = TillSimulator(chain, 500, 10)
    expected = []
    for till_id in simulator.named:
        for phase in ("store", "apply"):
            log = simulator.run_phase(till_id, phase)
            reason = (
                "failures"
                if log and log[-1]["streak"] == 10
                else "budget" if len(log) == 500 else "drained"
            )
            counts = {"requests": len(log), "succeeded": sum(row["ok"] for row in log)}
            expected.append(
                {"source_id": till_id, "phase": phase, **counts, "stop_reason": reason}
            )
    assert_same_rows(delivery.sync_run_resume(spark, chain), expected)


def test_restart_skips_committed_requests_and_completed_session_is_noop(
    warehouse_over, tmp_path
):
    warehouse = warehouse_over(
        tills=[till(1), till(2, name=None)],
        outbox=[make_entry(1), make_entry(2, key="r2"), make_entry(1, source_id=2)],
        receipts=[{"id": "r1", "money": "m1"}],
    )
    log_path = str(tmp_path / "sent")
    replies_by_phase = {
        "store": [result("0")],
        "apply": [{"error": "busy"}, result("1")],
        "poll": [item("c1", "tea", TITLE="Tea"), {}],
    }

    def send(request):
        with open(log_path, "a", encoding="utf-8") as log_file:
            log_file.write(request.body + "\n")
        return Reply(
            JSON_CONTENT_TYPE,
            json.dumps(replies_by_phase[request.phase][request.repeat]),
        )

    def read_sent_requests() -> list[dict]:
        return [
            json.loads(line) for line in (tmp_path / "sent").read_text().splitlines()
        ]

    run_id = sync.run_session(warehouse, Service(send), SETTINGS, stop_after="store")
    assert len(read_sent_requests()) == 4 and warehouse.saved_tables == ["request_log"]
    assert read_sent_requests()[2]["SyncDataOutValues"] == {
        "DATENEW": "",
        "ID": "r1",
        "MONEY": "m1",
    }
    with pytest.raises(RuntimeError, match="unfinished"):
        sync.run_session(warehouse.reopen(), Service(send), SETTINGS, run_id + 1)
    with pytest.raises(RuntimeError, match="unfinished"):
        sync.sync_until_drained(warehouse.reopen(), SETTINGS)

    reopened = warehouse.reopen()
    assert sync.run_session(reopened, Service(send), SETTINGS) == run_id
    assert [request["SyncDataOut"] for request in read_sent_requests()[4:]] == [
        {"ID": "1"},
        {"ID": "1"},
        {"ID": "2"},
        {"ID": "2"},
    ]
    assert values(reopened.read("outbox"), "source_id", "id", "status", "attempts") == [
        (1, 1, 1, 3),
        (1, 2, 1, 3),
        (2, 1, None, 0),
    ]
    assert values(reopened.read("products"), "id", "is_current", "title") == [
        ("tea", True, "Tea")
    ]
    assert values(reopened.read("inbox"), "chid", "status") == [("c1", 1)]
    assert (
        json.loads(reopened.read("inbound_receipts").first().request)[
            "ServerSyncDataID"
        ]
        == "c1"
    )
    assert values(reopened.read("skipped_tills"), "source_id", "error") == [
        (2, "unset")
    ]

    sync.run_session(reopened.reopen(), Service(send), SETTINGS, run_id)
    assert (
        len(read_sent_requests()) == 8 and reopened.reopen().version == reopened.version
    )


def test_retried_task_resends_in_order_and_records_requests_once(
    warehouse_over, tmp_path
):
    warehouse = warehouse_over(
        tills=[till()], outbox=[make_entry(id) for id in (1, 2, 3)]
    )
    log_path = tmp_path / "sent"
    applied_reply = Reply(JSON_CONTENT_TYPE, json.dumps(result("1")))

    def send(request):
        if request.entry_id == 3 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        with log_path.open("a") as log_file:
            log_file.write(f"{request.entry_id or ''}")
        return applied_reply

    run_id = sync.run_session(warehouse, Service(send), SETTINGS)
    assert log_path.read_text() == "12123"
    assert values(
        sync.read_session_log(warehouse, run_id).filter("phase = 'store'"), "entry_id"
    ) == [(1,), (2,), (3,)]
    assert values(warehouse.read("outbox"), "status", "attempts") == [(1, 1)] * 3


def test_dry_run_lists_pending_requests(spark, odd_chain):
    simulator = TillSimulator(odd_chain, 500, 10)
    expected = [(till_id, "poll", 1, None) for till_id in simulator.named] + [
        (till_id, phase, request_no, row["id"])
        for till_id in simulator.named
        for phase in ("store", "apply")
        for request_no, row in enumerate(simulator.queue(till_id, phase), start=1)
    ]
    pending_rows = collect_rows(delivery.waiting_requests(spark, odd_chain))
    requests = [
        (row["source_id"], row["phase"], row["request_no"], row["entry_id"])
        for row in pending_rows
    ]
    assert sorted(requests) == sorted(expected)


def test_live_delivery_falls_back_to_recorded_replies_without_service_url(
    spark, odd_chain
):
    sent_df = delivery.deliver_to_live_service(spark, odd_chain).filter(
        "answered_by = 'recording'"
    )
    outcomes_df = sent_df.selectExpr(
        "source_id", "phase", "request_no", "entry_id", "outcome = 'succeeded' AS ok"
    )
    assert_same_rows(
        outcomes_df,
        select_columns(
            TillSimulator(odd_chain, 500, 10).run_session(), outcomes_df.columns
        ),
    )


def test_live_delivery_recovers_from_timeout_and_task_failure_and_continues_next_run(
    spark, tmp_path, monkeypatch
):
    source_dir = write_tables(
        tmp_path, tills=[till()], outbox=[make_entry(id) for id in (1, 2, 3)]
    )
    log_path = tmp_path / "sent"

    class FakeConnection:
        """Fake HTTPS connection that times out once on entry 1 and crashes the task on the first send of entry 2."""

        def __init__(self, host, timeout):
            assert host == "service.invalid"

        def request(self, method, path, body, headers):
            with log_path.open("a") as log_file:
                log_file.write(json.loads(body).get("SyncDataOut", {}).get("ID", ""))

        def getresponse(self):
            if log_path.read_text() == "1":
                raise TimeoutError
            if log_path.read_text() == "112":
                os._exit(1)
            return SimpleNamespace(
                read=lambda: b'{"resultItem":{"STATE":"1"}}',
                getheader=lambda name: JSON_CONTENT_TYPE,
            )

        def close(self):
            pass

    monkeypatch.setattr("tillwire.sources.service.HTTPSConnection", FakeConnection)
    monkeypatch.setattr(delivery, "SETTINGS", replace(SETTINGS, request_budget=3))
    with session_conf(spark, {delivery.SERVICE_URL_SETTING: "https://service.invalid"}):
        with pytest.raises(ValueError, match=delivery.WAREHOUSE_SETTING):
            delivery.deliver_to_live_service(spark, source_dir)
        with session_conf(spark, {delivery.WAREHOUSE_SETTING: f"{tmp_path}/warehouse"}):
            first_run_df = delivery.deliver_to_live_service(spark, source_dir).filter(
                "phase = 'store'"
            )
            write_tables(
                tmp_path,
                tills=[till()],
                change_feed=[change(1, "APP.RECEIPTS", "I", {"ID": "r2"})],
            )
            run_commands(
                Warehouse(Source(spark, source_dir), f"{tmp_path}/warehouse"),
                SETTINGS,
                ["capture"],
            )
            second_run_df = delivery.deliver_to_live_service(spark, source_dir).filter(
                "phase = 'store'"
            )
    assert log_path.read_text() == "112" + "123" + "4"
    assert values(first_run_df, "entry_id", "outcome", "answered_by") == [
        (id, "succeeded", "service") for id in (1, 2, 3)
    ]
    assert values(second_run_df, "entry_id", "outcome") == [(4, "succeeded")]


def test_subsequent_session_writes_only_changed_entries(spark, warehouse_over):
    replies = [make_reply(id, "store", id, result("1")) for id in range(50)]
    warehouse = warehouse_over(
        tills=[till()],
        outbox=[make_entry(id) for id in range(50)],
        service_replies=replies,
    )
    settings = replace(SETTINGS, request_budget=2)
    for _ in range(2):
        sync.run_session(
            warehouse, sync.get_sync_service(warehouse, settings), settings
        )
    assert [spark.read.parquet(path).count() for path in warehouse.paths("outbox")] == [
        50,
        2,
    ]
    assert values(warehouse.read("outbox").filter("status = 1"), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_catch_up_session_count_matches_simulation(spark, chain):
    simulator = TillSimulator(chain, 500, 10)
    assert_same_rows(
        delivery.sync_until_drained(spark, chain),
        [simulator.drain(till_id) for till_id in simulator.named],
    )


def generate_interleaved_queues(seed: int) -> dict[str, list[dict]]:
    """Generate per-till queues of interleaved stored and unsent entries, with transient and rare permanent failures."""
    rng = Random(seed)
    tables = {"tills": [], "outbox": [], "service_replies": []}
    for source_id in range(150):
        tables["tills"].append(till(source_id))
        stored_fraction = rng.choice([0, 0.1, 0.5])
        failure_rate = rng.choice([0, 0.05, 0.3])
        for id in range(rng.choice([0, 5, 40, 90])):
            tables["outbox"].append(
                make_entry(
                    id,
                    source_id=source_id,
                    status=0 if rng.random() < stored_fraction else None,
                )
            )
            for phase, default_state in (("store", "0"), ("apply", "1")):
                bodies = [result(default_state)]
                if rng.random() < failure_rate:
                    final_bodies = (
                        []
                        if rng.random() < 0.06
                        else [
                            result(rng.choice([default_state, "1", "2"])),
                            result("0"),
                        ]
                    )
                    bodies = (
                        rng.choices(
                            [None, {"error": "busy"}], k=rng.choice([0, 1, 2, 9])
                        )
                        + final_bodies
                    )
                for body in bodies:
                    seq = len(tables["service_replies"])
                    tables["service_replies"].append(
                        make_reply(seq, phase, id, body, source_id=source_id)
                    )
    return tables


@pytest.mark.parametrize(("budget", "failure_limit"), [(7, 3), (2, 5), (30, 1)])
def test_catch_up_matches_simulation_for_interleaved_queues(
    warehouse_over, tmp_path, as_on_a_cluster, budget, failure_limit
):
    source_dir = write_tables(tmp_path, **generate_interleaved_queues(seed=budget))
    warehouse = warehouse_over(source_dir)
    simulator = TillSimulator(source_dir, budget, failure_limit)
    settings = replace(SETTINGS, request_budget=budget, failure_limit=failure_limit)
    sync.sync_until_drained(warehouse, settings)
    assert_same_rows(
        sync.build_catch_up_report(warehouse, settings),
        [simulator.drain(till_id) for till_id in simulator.named],
    )
    assert_same_rows(warehouse.read("outbox"), simulator.outbox)


def test_replies_consumed_by_catch_up_are_not_double_counted(warehouse_over):
    replies = [
        make_reply(1, "store", 1, None),
        make_reply(2, "store", 1, result("0")),
        make_reply(3, "apply", 1, {"error": "busy"}),
    ]
    warehouse = warehouse_over(
        tills=[till()], outbox=[make_entry(1)], service_replies=replies
    )
    sync.sync_until_drained(warehouse, SETTINGS)
    run_commands(warehouse, SETTINGS, ["catch-up"])
    book_replies(warehouse, warehouse.read("service_replies"))
    assert values(warehouse.read("outbox"), "status", "attempts") == [(-1, 2)]
    assert values(warehouse.read("quarantined_replies"), "seq", "reason") == [
        (1, "transport_failure")
    ]


def test_only_newer_replies_update_state_after_session(warehouse_over):
    resent = [
        make_reply(1, "store", 1, result("0")),
        make_reply(2, "store", 1, result("0")),
        make_reply(3, "apply", 1, result("1")),
    ]
    timed_out = [
        make_reply(4, "store", 2, result("0")),
        make_reply(5, "store", 2, result("1")),
        make_reply(6, "apply", 2, None),
    ]
    warehouse = warehouse_over(
        tills=[till()],
        outbox=[make_entry(1), make_entry(2)],
        service_replies=resent + timed_out,
    )
    sync.run_session(warehouse, sync.get_sync_service(warehouse, SETTINGS), SETTINGS)
    book_replies(warehouse, warehouse.read("service_replies"))
    assert values(warehouse.read("outbox"), "id", "status", "attempts") == [
        (1, 1, 3),
        (2, 1, 2),
    ]


@pytest.mark.parametrize(
    ("refused", "sessions", "statuses"),
    [(None, [1, 2], [1, 1]), (1, [1], [None, None])],
)
def test_sessions_repeat_until_queues_are_drained_or_blocked(
    warehouse_over, refused, sessions, statuses
):
    warehouse = warehouse_over(tills=[till()], outbox=[make_entry(1), make_entry(2)])
    reply_by_phase = {"poll": {}, "store": result("0"), "apply": result("1")}

    def send(request):
        is_rejected = request.phase == "store" and request.entry_id == refused
        return Reply(
            JSON_CONTENT_TYPE,
            json.dumps(
                {"error": "no"} if is_rejected else reply_by_phase[request.phase]
            ),
        )

    assert (
        sync.repeat_sessions(
            warehouse, Service(send), replace(SETTINGS, request_budget=1)
        )
        == sessions
    )
    assert [
        status for _, status in values(warehouse.read("outbox"), "id", "status")
    ] == statuses
