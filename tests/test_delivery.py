from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from http.client import RemoteDisconnected
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import (
    JSON_CONTENT_TYPE,
    make_entry,
    make_reply,
    result,
    collect_rows,
    session_conf,
    table,
    values,
)
from tillwire.operators.delivery import deliver_requests, classify_reply
from tillwire.operators.queues import next_unsent
from tillwire.operators.replies import (
    classify_acks,
    classify_replies,
    limit_attempts,
    merge_acks,
)
from tillwire.queries.common import read
from tillwire.session import get_shuffle_partitions
from tillwire.sources.service import HttpSender, Reply, Request, Service

APPLIED_AT = datetime(2024, 3, 1, 12, 0, 5)
APPLIED_REPLY_BODY = {"MSG": "Fine", "APPLIED_DATE": "2024-03-01 12:00:05"}


def test_classify_acks_maps_each_reply_type_to_expected_state(spark):
    no_ack = (False, False, None, None, None)
    cases = [
        ("store", None, no_ack),
        ("store", result("soon"), no_ack),
        ("store", result("0", APPLIED_DATE="n/a"), no_ack),
        ("apply", result("-1", APPLIED_DATE="n/a"), no_ack),
        (
            "store",
            {"error": ""},
            (True, False, None, "Server Sync Service Failed to store! Reason:", None),
        ),
        (
            "apply",
            {"error": "Full", **result("1")},
            (True, False, -1, "Server Sync Service Failed to apply! Reason:Full", None),
        ),
        (
            "apply",
            {},
            (
                True,
                False,
                -1,
                "Server Sync Service Failed to apply! Reason: no result item!",
                None,
            ),
        ),
        (
            "store",
            result("0", **APPLIED_REPLY_BODY),
            (True, True, 0, "Fine", APPLIED_AT),
        ),
        (
            "apply",
            result("0", **APPLIED_REPLY_BODY),
            (True, False, 0, "Fine", APPLIED_AT),
        ),
        ("apply", result(1, **APPLIED_REPLY_BODY), (True, True, 1, "Fine", APPLIED_AT)),
        ("store", result("2", **APPLIED_REPLY_BODY), (True, False, 2, "Fine", None)),
        (
            "store",
            result("-1", APPLIED_DATE="n/a"),
            (True, False, -1, "!NO SERVER STORE RESULT MESSAGE!", None),
        ),
        (
            "apply",
            result(None, APPLIED_DATE=""),
            (True, False, -1, "!NO SERVER APPLY RESULT MESSAGE!", None),
        ),
    ]
    replies_df = table(
        spark,
        "service_replies",
        [make_reply(seq, phase, 1, body) for seq, (phase, body, _) in enumerate(cases)],
    )
    acks = values(
        classify_acks(replies_df), "seq", "booked", "ok", "status", "msg", "applied_at"
    )
    assert [ack[1:] for ack in acks] == [expected for _, _, expected in cases]


def test_merge_acks_counts_distinct_acks_as_attempts_and_keeps_latest_status(spark):
    bodies = [
        ("store", result("0")),
        ("apply", None),
        ("apply", {"error": "busy"}),
        ("apply", result("1")),
    ]
    replies_df = table(
        spark,
        "service_replies",
        [make_reply(seq, phase, 1, body) for seq, (phase, body) in enumerate(bodies)],
    )
    merged_df = merge_acks(
        table(spark, "outbox", [make_entry(1), make_entry(2)]),
        classify_acks(replies_df.union(replies_df)),
    )
    assert values(merged_df, "id", "status", "attempts") == [(1, 1, 3), (2, None, 0)]


def test_limit_attempts_resets_failure_streak_on_success_and_stops_at_limit(spark):
    states = ["-1", "-1", "1", "-1", "-1", "-1", "1"]
    replies_df = table(
        spark,
        "service_replies",
        [
            make_reply(seq, "apply", 1, result(state))
            for seq, state in enumerate(states)
        ],
    )
    attempts = values(
        limit_attempts(replies_df, budget=100, failure_limit=3),
        "attempt_no",
        "streak",
        "stop_reason",
    )
    assert attempts == [
        (1, 1, None),
        (2, 2, None),
        (3, 0, None),
        (4, 1, None),
        (5, 2, None),
        (6, 3, "failures"),
    ]
    assert values(
        limit_attempts(replies_df, budget=3, failure_limit=3),
        "attempt_no",
        "stop_reason",
    )[-1] == (3, "budget")


@pytest.mark.parametrize("folder", ["chain", "odd_chain"])
def test_python_reply_classification_matches_spark(spark, request, folder):
    # Synthetic inputs to expose parser differences: a forged end sentinel, many leading zeros, and unusual numbers.
    bodies = [
        '{"resultItem":{"STATE":"1"}},{"tillwire_end":""}',
        result("0" * 5000 + "1"),
    ]
    bodies += [
        f'{{"resultItem":{{"STATE":{number}}}}}'
        for number in ("1.0", "1e0", "-0", "1" * 5000)
    ]
    edge_cases_df = table(
        spark,
        "service_replies",
        [make_reply(-seq, "store", 1, body) for seq, body in enumerate(bodies, 9000)],
    )
    replies_df = (
        read(spark, request.getfixturevalue(folder), "service_replies")
        .filter("phase != 'ping'")
        .union(edge_cases_df)
    )
    statuses_df = classify_acks(replies_df).select("source_id", "seq", "status")
    for row in collect_rows(
        classify_replies(replies_df).join(statuses_df, ["source_id", "seq"], "left")
    ):
        is_complete_by_phase = {
            "poll": row["ok"] and not row["has_item"],
            "store": row["status"] is not None,
            "apply": (row["status"] or 0) > 0,
        }
        actual = classify_reply(row["phase"], Reply(row["content_type"], row["body"]))
        assert actual == (row["ok"], is_complete_by_phase[row["phase"]]), row


def test_requests_are_sent_in_id_order_per_till(spark):
    requests_df = spark.range(300).selectExpr(
        "id % 3 AS source_id", "1000 - id AS id", "string(1000 - id) AS request"
    )
    last_id_by_till = {}

    def send(request):
        in_order = last_id_by_till.get(request.source_id, 0) < int(request.body)
        last_id_by_till[request.source_id] = int(request.body)
        return Reply(
            JSON_CONTENT_TYPE,
            json.dumps({"resultItem": {"STATE": "0" if in_order else "-1"}}),
        )

    log_df = deliver_requests(
        requests_df.repartition(5), "store", Service(send), budget=80, failure_limit=10
    )
    assert values(
        log_df.groupBy("source_id", "ok").count(), "source_id", "ok", "count"
    ) == [(source_id, True, 80) for source_id in range(3)]


def test_small_delivery_uses_all_shuffle_partitions(spark):
    def send(request):
        return Reply(
            JSON_CONTENT_TYPE,
            json.dumps({"error": str(TaskContext.get().partitionId())}),
        )

    outbox_df = table(
        spark,
        "outbox",
        [make_entry(1, source_id=source_id) for source_id in range(200)],
    )
    requests_df = next_unsent(outbox_df, 5).withColumn("request", F.lit("{}"))
    log_df = deliver_requests(
        requests_df, "store", Service(send), budget=1, failure_limit=1
    )
    assert len({row["body"] for row in collect_rows(log_df)}) == get_shuffle_partitions(
        spark
    )


def test_single_task_sends_concurrently_and_preserves_order_per_till(spark):
    requests_df = spark.range(60).selectExpr(
        "id % 6 AS source_id", "id", "'{}' AS request"
    )
    shared_state = {}

    def send(request):
        # Block until three requests are in flight concurrently.
        shared_state.setdefault("barrier", Barrier(3)).wait(timeout=20)
        return Reply(
            JSON_CONTENT_TYPE,
            json.dumps(
                {"resultItem": {"STATE": "0"}} if request.repeat else {"error": "busy"}
            ),
        )

    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        log_df = deliver_requests(
            requests_df,
            "store",
            Service(send, connections=3),
            budget=15,
            failure_limit=2,
        )
        attempts = values(log_df, "source_id", "request_no", "entry_id", "ok")
    assert attempts == [
        (source_id, n + 1, source_id + n // 2 * 6, n % 2 == 1)
        for source_id in range(6)
        for n in range(15)
    ]


def test_sender_thread_exception_fails_task(spark):
    def send(request):
        raise RuntimeError("broken sender")

    requests_df = spark.range(2).selectExpr("id AS source_id", "id", "'{}' AS request")
    with pytest.raises(Exception, match="broken sender"):
        deliver_requests(
            requests_df,
            "store",
            Service(send, connections=4),
            budget=1,
            failure_limit=1,
        ).collect()


def test_concurrent_requests_never_share_a_connection(monkeypatch):
    sender = HttpSender("https://service.invalid", timeout=5)
    barrier = Barrier(2)

    def get_response():
        barrier.wait(timeout=20)
        return Mock(read=lambda: b"{}")

    connections = [Mock(getresponse=get_response), Mock(getresponse=get_response)]
    monkeypatch.setattr(sender, "connect", Mock(side_effect=connections))
    with ThreadPoolExecutor(2) as pool:
        assert all(
            pool.map(
                sender,
                [Request(source_id, "poll", None, "{}") for source_id in range(6)],
            )
        )
    assert [connection.request.call_count for connection in connections] == [3, 3]


def test_http_sender_posts_utf8_and_reconnects_after_failure(monkeypatch):
    response = Mock(
        read=lambda: '{"error":"зайнято"}'.encode(),
        getheader={"Content-Type": JSON_CONTENT_TYPE}.get,
    )
    connections = [
        Mock(getresponse=Mock(side_effect=[response, TimeoutError()])),
        Mock(getresponse=Mock(side_effect=RemoteDisconnected())),
        Mock(getresponse=Mock(return_value=response)),
    ]
    sender = HttpSender(
        "https://service.invalid/sync/", timeout=5, headers={"X-Region": "north"}
    )
    monkeypatch.setattr(sender, "connect", Mock(side_effect=connections))

    replies = [
        sender(Request(1, "poll", None, '{"POS_Name":"Каса"}')) for _ in range(4)
    ]

    assert [reply and reply[:2] for reply in replies] == [
        (JSON_CONTENT_TYPE, '{"error":"зайнято"}'),
        None,
        None,
        (JSON_CONTENT_TYPE, '{"error":"зайнято"}'),
    ]
    assert [connection.close.called for connection in connections] == [
        True,
        True,
        False,
    ]
    method, path, body, headers = connections[0].request.call_args.args
    assert (method, path, body) == (
        "POST",
        "/sync/syncService",
        '{"POS_Name":"Каса"}'.encode(),
    )
    assert (
        headers["Content-Type"].startswith("application/json")
        and headers["X-Region"] == "north"
    )


def test_http_sender_rejects_non_http_url():
    with pytest.raises(ValueError, match="not an http"):
        HttpSender("service.invalid", timeout=5)
