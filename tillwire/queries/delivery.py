"""Queries for delivering requests and applying their replies to the outbox."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwire.functions.states import is_pending
from tillwire.operators import delivery, replies
from tillwire.operators.rows import union_all
from tillwire.plans import parking, sync
from tillwire.plans.booking import book_replies
from tillwire.plans.commands import NIGHTLY_COMMANDS, run_commands
from tillwire.plans.export import store_requests
from tillwire.queries.common import SETTINGS, fresh_warehouse, read
from tillwire.schemas import ENTRY_KEY, EVENT_KEY
from tillwire.sources.scratch import new_shared_path
from tillwire.sources.tables import Source
from tillwire.sources.warehouse import Append, Warehouse

DELIVERY_STATE = [*ENTRY_KEY, "status", "attempts", "updated_at", "applied_at", "msg"]
# Spark config keys for the service URL and the state directory used by ``deliver_to_live_service``.
SERVICE_URL_SETTING = "spark.tillwire.serviceUrl"
WAREHOUSE_SETTING = "spark.tillwire.warehouse"
CATCH_UP_BUDGET = 5000
NIGHTLY_RETENTION_DAYS = 7


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply's parsed fields, or the fault that prevented parsing."""
    parsed = replies.parse_replies(read(spark, data_dir, "service_replies"))
    return parsed.select(
        *EVENT_KEY,
        "phase",
        "fault",
        "error",
        "has_result",
        "state",
        "msg",
        "applied_date",
    ).distinct()


def classify_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, message and applied date that a till records for each store and apply reply."""
    return replies.classify_acks(read(spark, data_dir, "service_replies")).drop(
        "replied_at"
    )


def classify_store_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ack that a till records for each store reply."""
    return replies.classify_store_acks(read(spark, data_dir, "service_replies"))


def classify_apply_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ack that a till records for each apply reply."""
    return replies.classify_apply_acks(read(spark, data_dir, "service_replies"))


def merge_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ack merge: return the entries that the replies would change, with their updated values."""
    acks = replies.classify_acks(read(spark, data_dir, "service_replies"))
    return replies.merge_acks(read(spark, data_dir, "outbox"), acks, changed_only=True)


def record_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replies into the outbox, save it and return every entry's delivery state."""
    warehouse = fresh_warehouse(spark, data_dir)
    book_replies(warehouse, warehouse.read("service_replies"))
    return warehouse.read("outbox").select(*DELIVERY_STATE)


def limit_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each recorded run where it reaches the request budget or the consecutive failure limit."""
    recorded_replies = read(spark, data_dir, "service_replies")
    return replies.limit_attempts(
        recorded_replies, SETTINGS.request_budget, SETTINGS.failure_limit
    )


def deliver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the store requests to the replay service using the catch-up budget, and return the saved log."""
    warehouse = fresh_warehouse(spark, data_dir)
    settings = replace(SETTINGS, request_budget=CATCH_UP_BUDGET)
    service = delivery.make_replay_service(warehouse.read("service_replies"))
    requests = store_requests(warehouse, settings)
    log = delivery.deliver_requests(
        requests, "store", service, settings.request_budget, settings.failure_limit
    )
    warehouse.commit(Append("store_attempts", log))
    attempts = warehouse.read("store_attempts")
    return attempts.selectExpr(
        "source_id", "request_no", "entry_id AS id", "reply_seq", "ok", "streak"
    )


def waiting_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests a session would start with, numbered per till and phase, as a dry run."""
    return sync.preview_pending_requests(fresh_warehouse(spark, data_dir), SETTINGS)


def deliver_to_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a session's requests to the service at ``spark.tillwire.serviceUrl``; return each one's ``outcome``.

    If no URL is set, recorded replies are replayed, as shown in ``answered_by``. If ``spark.tillwire.warehouse`` is
    set, each call resumes from the previous one's state. A live service requires this to avoid duplicate deliveries.
    """
    url, root = (
        spark.conf.get(name, None) for name in (SERVICE_URL_SETTING, WAREHOUSE_SETTING)
    )
    if url and not root:
        raise ValueError(
            f"set {WAREHOUSE_SETTING} to the shared folder that remembers what has been delivered"
        )
    settings = replace(SETTINGS, service_url=url)
    warehouse = Warehouse(
        Source(spark, data_dir),
        root or new_shared_path(spark, "warehouse"),
        settings.till_groups,
    )
    run_id = sync.run_session(
        warehouse, sync.get_sync_service(warehouse, settings), settings
    )
    return sync.read_session_log(warehouse, run_id).selectExpr(
        "source_id",
        "phase",
        "request_no",
        "entry_id",
        "request",
        "CASE WHEN ok THEN 'succeeded' WHEN body IS NULL THEN 'no_reply' ELSE 'failed' END AS outcome",
        f"'{'service' if url else 'recording'}' AS answered_by",
    )


def park_stuck_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park the entries that block their queue; return each pending entry's ``parked`` flag and blocking entry ID."""
    warehouse = fresh_warehouse(spark, data_dir)
    parking.park_stuck_entries(warehouse, SETTINGS)
    pending = union_all(
        [
            warehouse.read("parked_entries"),
            warehouse.read("outbox").filter(is_pending()),
        ]
    )
    state_columns = [*ENTRY_KEY, "table_name", "status", "attempts"]
    return pending.selectExpr(
        *state_columns, "stuck_id IS NOT NULL AS parked", "stuck_id"
    )


def sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one session against the recorded replies and return every entry's delivery state."""
    warehouse = fresh_warehouse(spark, data_dir)
    sync.run_session(warehouse, sync.get_sync_service(warehouse, SETTINGS), SETTINGS)
    return warehouse.read("outbox").select(*DELIVERY_STATE)


def sync_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a session after its store phase, resume it from saved state, and return the store and apply outcomes."""
    warehouse = fresh_warehouse(spark, data_dir)
    service = sync.get_sync_service(warehouse, SETTINGS)
    run_id = sync.run_session(warehouse, service, SETTINGS, stop_after="store")
    reopened = warehouse.reopen()
    sync.run_session(reopened, service, SETTINGS, run_id)
    return sync.get_session_outcomes(reopened, SETTINGS, run_id, ("store", "apply"))


def sync_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sessions each named till needs until its queues are empty or make no more progress."""
    warehouse = fresh_warehouse(spark, data_dir)
    sync.sync_until_drained(warehouse, SETTINGS)
    return sync.build_catch_up_report(warehouse, SETTINGS)


def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replies, purge with seven-day retention, capture the feed, and return the final outbox."""
    warehouse = fresh_warehouse(spark, data_dir)
    run_commands(
        warehouse,
        replace(SETTINGS, retention_days=NIGHTLY_RETENTION_DAYS),
        NIGHTLY_COMMANDS,
    )
    return warehouse.read("outbox")
