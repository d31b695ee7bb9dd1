"""Job that sends head office the receipts saved by the inbound job along with the changed rows.

Saved tables: ``receipt_log`` (every request with its reply) and ``skipped_tills``. A receipt stays pending until the
log records a success for it, so receipts left undelivered by one session are sent by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.operators.delivery import (
    REQUEST_LOG_SCHEMA,
    deliver_requests,
    make_replay_service,
)
from tillwire.operators.joins import skew_safe_join
from tillwire.operators.skew import top_n_per_group, number_block
from tillwire.plans.export import report_skipped_tills
from tillwire.plans.ledgers import filter_unprocessed_events
from tillwire.plans.sync import get_sync_service
from tillwire.schemas import ENTRY_KEY, EVENT_KEY
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.service import Service
from tillwire.sources.tables import empty_table
from tillwire.sources.warehouse import Append, Warehouse


def get_receipt_service(warehouse: Warehouse, settings: Settings) -> Service:
    """Return the service at the configured URL, or one that replays recorded poll replies no receipt has consumed."""
    if settings.service_url:
        return get_sync_service(warehouse, settings)
    polls = warehouse.read("service_replies").filter("phase = 'poll'")
    return make_replay_service(
        filter_unprocessed_events(polls, warehouse, "receipt_log")
    )


def _read_receipt_log(warehouse: Warehouse) -> DataFrame:
    receipt_log = warehouse.saved("receipt_log")
    return (
        empty_table(warehouse.spark, f"{REQUEST_LOG_SCHEMA}, run_id int")
        if receipt_log is None
        else receipt_log
    )


def deliver_receipts(
    warehouse: Warehouse,
    service: Service,
    settings: Settings,
    stop_after: int | None = None,
) -> None:
    """Send each till's pending receipts in message order, until none remain or the consecutive failure limit is hit.

    Args:
        stop_after: pause the session once a till has made this many requests. The next call resumes the session,
            carrying over the consecutive failure count.
    """
    if (receipts := warehouse.saved("inbound_receipts")) is None:
        return
    last_run = warehouse.progress("receipts") or {"run_id": 0, "finished": True}
    run_id = last_run["run_id"] + 1 if last_run["finished"] else last_run["run_id"]
    log = _read_receipt_log(warehouse)
    delivered = log.filter("ok").selectExpr("source_id", "entry_id AS id")
    pending = receipts.selectExpr("source_id", "seq AS id", "request").join(
        delivered, ENTRY_KEY, "left_anti"
    )
    state_aggs = F.max("request_no").alias("made"), F.max_by(
        "streak", "request_no"
    ).alias("streak")
    with ScratchDir(warehouse.spark) as scratch:
        run_state = scratch.keep(
            log.filter(F.col("run_id") == run_id).groupBy("source_id").agg(*state_aggs)
        )
        queues = skew_safe_join(
            pending, run_state, ["source_id"], number_block("id"), "left"
        ).fillna(0, ["made", "streak"])
        queues = queues.filter(F.col("streak") < settings.failure_limit)
        if stop_after is not None:
            queues = top_n_per_group(
                queues.filter(F.col("made") < stop_after),
                ["source_id"],
                "id",
                stop_after,
                "position",
            )
        sent = deliver_requests(
            scratch.keep(queues), "receipt", service, stop_after, settings.failure_limit
        )
        warehouse.commit(
            Append("receipt_log", sent.withColumn("run_id", F.lit(run_id))),
            report_skipped_tills(warehouse, settings),
            progress={"receipts": {"run_id": run_id, "finished": stop_after is None}},
        )


def get_receipt_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every saved receipt with its ``times_sent`` count and ``delivered`` flag."""
    attempts = _read_receipt_log(warehouse).groupBy(
        "source_id", F.col("entry_id").alias("seq")
    )
    totals = attempts.agg(
        F.count("*").alias("times_sent"), F.bool_or("ok").alias("delivered")
    )
    receipts = warehouse.read("inbound_receipts").join(totals, EVENT_KEY, "left")
    return receipts.fillna({"times_sent": 0, "delivered": False})
