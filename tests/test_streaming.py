from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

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
    collect_rows,
    measure_rows_read,
    session_conf,
    till,
    values,
    write_tables,
)
from tests.one_by_one import assert_consecutive_entry_ids, shared
from tillwire.catalog import PAYMENTS, RECEIPTS
from tillwire.queries import streams
from tillwire.queries.common import SETTINGS
from tillwire.schemas import ROW_KEY
from tillwire.settings import Settings
from tillwire.sources.tables import Source
from tillwire.sources.warehouse import Warehouse
from tillwire.streaming.copies import deduplicate_locally
from tillwire.streaming.follow import STREAMS
from tillwire.streaming.runner import read_landing_stream


class StreamHarness:
    """Writes rows to a new landing file and runs a stream until all available input is processed."""

    def __init__(
        self,
        landing_dir: Path,
        stream_name: str,
        warehouse: Warehouse,
        settings: Settings = SETTINGS,
    ) -> None:
        self.folder = landing_dir
        self.warehouse = warehouse
        self.table, start_stream = STREAMS[stream_name]
        self.start = lambda df: start_stream(df, warehouse.reopen(), settings)

    def run(self, *rows: dict) -> Warehouse:
        if rows:
            pq.write_table(
                make_arrow_table(self.table, rows),
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            )
        self.start(
            read_landing_stream(self.warehouse.spark, self.table, str(self.folder))
        ).awaitTermination()
        return self.warehouse.reopen()

    def crash_after_commit(self, monkeypatch, *rows: dict) -> None:
        """Fail after the batch is committed but before Spark checkpoints it, so that a restart replays it."""
        original_commit = Warehouse.commit

        def commit_and_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Warehouse, "commit", commit_and_fail)
            self.run(*rows)


def test_outbound_assigns_each_change_one_id_and_its_current_payload(
    spark, odd_chain, as_on_a_cluster
):
    payloads = {
        tuple(row[name] for name in ROW_KEY): row["payload"]
        for row in shared(odd_chain, "current_rows")
    }
    named_till_ids = {row["source_id"] for row in shared(odd_chain, "named_tills")}
    expected = []
    for row in shared(odd_chain, "changes"):
        if row["sound"] and not row["echo"]:
            payload = payloads.get(tuple(row[name] for name in ROW_KEY))
            payload_fields = {
                "row_found": payload is not None,
                "payload": payload if payload and row["op"] != "D" else [],
            }
            change_fields = {name: row[name] for name in (*ROW_KEY, "seq", "op")}
            expected.append(
                {
                    **change_fields,
                    **payload_fields,
                    "requested": row["source_id"] in named_till_ids,
                }
            )
    outbound_df = streams.stream_outbound(spark, odd_chain)
    assert_same_rows(outbound_df.drop("id"), expected)
    assert_consecutive_entry_ids(odd_chain, collect_rows(outbound_df))


def test_replayed_outbound_batch_does_not_duplicate_entries_or_requests(
    warehouse_over, tmp_path, monkeypatch
):
    first, second, late = (
        change(seq, RECEIPTS, "I", {"ID": f"r{seq}"}) for seq in (5, 6, 2)
    )
    harness = StreamHarness(
        tmp_path, "outbound", warehouse_over(tills=[till()], outbox=[make_entry(10)])
    )
    harness.crash_after_commit(
        monkeypatch, second, first, change(7, RECEIPTS, "I", {"ID": None})
    )
    harness.run()
    warehouse = harness.run(late, first)

    assert values(warehouse.read("outbox"), "id", "key1_val") == [
        (10, "r1"),
        (11, "r5"),
        (12, "r6"),
        (13, "r2"),
    ]
    requests = [
        json.loads(text)
        for (text,) in values(warehouse.read("outbound_requests"), "request")
    ]
    assert [request["SyncDataOut"]["ID"] for request in requests] == ["11", "12", "13"]
    assert values(warehouse.read("quarantined_changes"), "seq", "reason") == [
        (7, "no_key")
    ]


def test_multi_till_batch_writes_few_sorted_request_files(warehouse_over, tmp_path):
    till_ids, seqs = range(60), (9, 3, 5)
    harness = StreamHarness(
        tmp_path,
        "outbound",
        warehouse_over(tills=[till(till_id) for till_id in till_ids]),
    )
    changes = [
        change(seq, RECEIPTS, "I", {"ID": f"r{seq}"}, source_id=till_id)
        for seq in seqs
        for till_id in till_ids
    ]
    (segment_path,) = harness.run(*changes).paths("outbound_requests")
    files = [
        pq.read_table(path, columns=["source_id", "id"]).to_pylist()
        for path in Path(segment_path).rglob("*.parquet")
    ]
    keys_by_file = [[tuple(row.values()) for row in rows] for rows in files]
    assert len(files) < 20 and all(keys == sorted(keys) for keys in keys_by_file)
    assert sorted(key for keys in keys_by_file for key in keys) == [
        (till_id, id) for till_id in till_ids for id in (1, 2, 3)
    ]


def test_replayed_reply_batch_does_not_increment_attempts(
    warehouse_over, tmp_path, monkeypatch
):
    harness = StreamHarness(
        tmp_path, "delivery_state", warehouse_over(outbox=[make_entry(1)])
    )
    harness.crash_after_commit(monkeypatch, make_reply(1, "store", 1, result("0")))
    assert values(harness.run().read("outbox"), "status", "attempts") == [(0, 1)]


def test_inbound_deduplicates_changes_and_acknowledges_each_message_once(
    warehouse_over, tmp_path, monkeypatch
):
    harness = StreamHarness(tmp_path, "inbound", warehouse_over(tills=[till()]))
    poll_replies = [
        make_reply(seq, "poll", None, item("c1", "tea", PACKSIZE=str(seq)))
        for seq in (1, 2, 3)
    ]
    harness.crash_after_commit(monkeypatch, *poll_replies[:2])
    harness.run()
    warehouse = harness.run(*poll_replies[1:])
    assert values(warehouse.read("inbox"), "id", "chid", "status") == [(3, "c1", 1)]
    assert values(warehouse.read("products"), "id", "packsize") == [("tea", 3)]
    assert warehouse.read("inbound_receipts").count() == 3


def test_replayed_batch_does_not_double_count_payments(
    warehouse_over, tmp_path, monkeypatch
):
    harness = StreamHarness(tmp_path, "closed_sales", warehouse_over())
    payments = [
        change(seq, PAYMENTS, "I", {"ID": f"p{seq}", "RECEIPT": "r1", "TOTAL": "2.00"})
        for seq in (1, 2)
    ]
    harness.crash_after_commit(monkeypatch, payments[0])
    harness.run()
    sales_df = harness.run(*payments).read("closed_sales")
    assert values(sales_df, "sale", "n_payments", "paid", "complete") == [
        ("r1", 2, 4, False)
    ]


def test_alert_fires_at_consecutive_failure_limit_and_keeps_earliest_seq(
    warehouse_over, tmp_path
):
    harness = StreamHarness(
        tmp_path, "failure_alerts", warehouse_over(), replace(SETTINGS, failure_limit=3)
    )

    def get_alerts_after_failures(*seqs: int) -> list[tuple]:
        return values(
            harness.run(*(make_reply(seq, "store", 1, None) for seq in seqs)).read(
                "failure_alerts"
            ),
            "seq",
        )

    assert get_alerts_after_failures(62, 64, 200, 201) == []
    assert get_alerts_after_failures(202) == [(202,)]
    assert get_alerts_after_failures(63) == [(64,)]
    assert get_alerts_after_failures(199) == [(64,)]


def test_deduplicates_within_each_partition_and_preserves_distinct_rows(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id % 5) AS seq",
        "elt(int(id % 4) + 1, NULL, '', ' ', 'Каса') AS sale",
        "if(id % 2 = 0, NULL, -0.50) AS total",
        "timestamp_ntz'2024-03-31 02:30:00' AS changed_at",
    )
    with session_conf(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_same_rows(deduplicate_locally(df), collect_rows(df.distinct()) * 3)


@pytest.mark.parametrize(
    "stream", ["outbound", "delivery_state", "inbound", "apply_lag"]
)
def test_rows_read_for_single_till_batch_do_not_scale_with_till_count(
    spark, tmp_path_factory, stream
):
    def make_events(source_id: int, seqs: range) -> list[dict]:
        if stream == "outbound":
            return [
                change(seq, RECEIPTS, "U", {"ID": f"r{seq % 40}"}, source_id=source_id)
                for seq in seqs
            ]
        if stream == "inbound":
            return [
                make_reply(
                    n,
                    "poll",
                    None,
                    item(f"c{n}", f"p{n % 40}", TITLE="T"),
                    source_id=source_id,
                )
                for n in seqs
            ]
        return [
            make_reply(seq, "store", seq % 40, result("0"), source_id=source_id)
            for seq in seqs
        ]

    def count_rows_read(num_tills: int) -> int:
        keys = [(source_id, n) for source_id in range(num_tills) for n in range(40)]
        source_dir = write_tables(
            tmp_path_factory.mktemp("source"),
            tills=[till(source_id) for source_id in range(num_tills)],
            outbox=[make_entry(n, source_id=source_id) for source_id, n in keys],
            products=[
                {"source_id": source_id, "id": f"p{n}", "is_current": True}
                for source_id, n in keys
            ],
        )
        # As in a large retail chain, row groups and partitions grow in number rather than in size.
        receipts = make_arrow_table(
            "receipts",
            [{"source_id": source_id, "id": f"r{n}"} for source_id, n in keys],
        )
        pq.write_table(receipts, f"{source_dir}/receipts.parquet", row_group_size=40)
        warehouse = Warehouse(
            Source(spark, source_dir),
            str(tmp_path_factory.mktemp("warehouse")),
            till_groups=num_tills,
        )
        harness = StreamHarness(tmp_path_factory.mktemp("landing"), stream, warehouse)
        harness.run(
            *(
                event
                for source_id in range(num_tills)
                for event in make_events(source_id, range(0, 80, 2))
            )
        )
        with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
            return measure_rows_read(
                spark,
                tmp_path_factory.mktemp("log"),
                lambda: harness.run(*make_events(1, range(41, 44))),
            )

    assert 0 < count_rows_read(num_tills=20) < 1.5 * count_rows_read(num_tills=2)
