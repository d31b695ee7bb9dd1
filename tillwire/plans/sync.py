"""Sync session: each till polls for changes, sends its unsent entries and asks the service to apply them.

Each phase's requests and replies are committed to ``request_log`` before the next phase begins. The
outbox, the inbox and the inbound target are derived from that log and written once, at the end. A
session interrupted between phases can therefore resume without repeating a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.functions.states import is_applied, is_pending, is_unapplied, is_unsent
from tillwire.operators.catch_up import catch_up
from tillwire.operators.delivery import (
    deliver_requests,
    summarize_phase_outcomes,
    make_replay_service,
)
from tillwire.operators.replies import decode_acks, merge_acks
from tillwire.operators.rows import union_all
from tillwire.operators.tills import named_tills
from tillwire.plans.export import (
    apply_requests,
    prepare_poll_requests,
    report_skipped_tills,
    store_requests,
)
from tillwire.plans.inbound import prepare_inbound
from tillwire.plans.ledgers import record_acks, filter_unconsumed_replies
from tillwire.plans.parking import get_sendable_entries
from tillwire.schemas import ENTRY_KEY
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.service import Service, http_service
from tillwire.sources.warehouse import Append, Replace, Upsert, Warehouse, Write

PHASES = ("poll", "store", "apply")
# Consecutive sessions compact their small writes once a table exceeds this many segments.
_MAX_TABLE_SEGMENTS = 30


def get_sync_service(warehouse: Warehouse, settings: Settings) -> Service:
    """Return the HTTP service if a URL is configured, otherwise one that replays unconsumed recorded replies."""
    if settings.service_url:
        return http_service(
            settings.service_url,
            settings.service_timeout,
            settings.service_headers,
            settings.service_connections,
        )
    return make_replay_service(
        filter_unconsumed_replies(warehouse.read("service_replies"), warehouse)
    )


def run_session(
    warehouse: Warehouse,
    service: Service,
    settings: Settings,
    run_id: int | None = None,
    stop_after: str | None = None,
) -> int:
    """Run or resume one session and return its run ID.

    Args:
        run_id: the session to run. By default, resumes an unfinished session or starts the next one.
            Passing the ID of a finished session is a no-op, so scheduler retries are idempotent.
        stop_after: the last phase to run in this call.
    """
    state = _get_last_session(warehouse)
    if run_id is None:
        run_id = state["run_id"] + 1 if state["finished"] else state["run_id"]
    if run_id > state["run_id"]:
        _require_finished(state)
        state = {"run_id": run_id, "phases": [], "finished": False}
    if run_id < state["run_id"] or state["finished"]:
        return run_id

    for phase in PHASES:
        if phase not in state["phases"]:
            requests = _build_phase_requests(warehouse, settings, run_id, phase)
            log = deliver_requests(
                requests,
                phase,
                service,
                settings.request_budget,
                settings.failure_limit,
            )
            state = {**state, "phases": [*state["phases"], phase]}
            log_with_run_id = log.withColumn("run_id", F.lit(run_id).cast("bigint"))
            warehouse.commit(
                Append("request_log", log_with_run_id), progress={"sync": state}
            )
        if phase == stop_after:
            return run_id

    replies = request_log_to_replies(read_session_log(warehouse, run_id))
    with ScratchDir(warehouse.spark) as scratch:
        warehouse.commit(
            _merge_session_acks(warehouse, decode_acks(replies)),
            *prepare_inbound(warehouse, replies, settings, scratch, every_message=True),
            report_skipped_tills(warehouse, settings),
            progress={"sync": {**state, "finished": True}},
        )
    return run_id


def repeat_sessions(
    warehouse: Warehouse, service: Service, settings: Settings
) -> list[int]:
    """Run sessions until the queues are empty or a session makes no progress, and return their run IDs.

    Replies only ever advance an entry's state, so the loop terminates even if the service rejects every request.
    """

    def count_pending_steps() -> int:
        pending = warehouse.read("outbox").filter(is_pending())
        return pending.agg(F.count("*") + F.count_if(is_unsent())).first()[0]

    run_ids, remaining = [], count_pending_steps()
    while remaining:
        run_ids.append(run_session(warehouse, service, settings))
        warehouse.merge_new_pieces(more_than=_MAX_TABLE_SEGMENTS)
        previous_remaining = remaining
        remaining = count_pending_steps()
        if remaining == previous_remaining:
            break
    return run_ids


def _get_last_session(warehouse: Warehouse) -> dict:
    return warehouse.progress("sync") or {"run_id": 0, "phases": [], "finished": True}


def _require_finished(state: dict) -> None:
    if not state["finished"]:
        raise RuntimeError(
            f"session {state['run_id']} is unfinished; resume it before starting another"
        )


def _build_phase_requests(
    warehouse: Warehouse, settings: Settings, run_id: int, phase: str
) -> DataFrame:
    if phase == "poll":
        return prepare_poll_requests(warehouse, settings)
    if phase == "store":
        return store_requests(warehouse, settings)
    # A store reply with a status is final for its entry, so the apply queue can be built before acks are merged.
    acks = decode_acks(request_log_to_replies(read_session_log(warehouse, run_id)))
    stored = acks.selectExpr("source_id", "entry_id AS id", "status")
    unapplied = (
        get_sendable_entries(warehouse, settings.catalog)
        .select(*stored.columns)
        .union(stored)
        .filter(is_unapplied())
    )
    return apply_requests(warehouse, settings, unapplied)


def _merge_session_acks(warehouse: Warehouse, acks: DataFrame) -> Write:
    """Return an upsert of the entries changed by ``acks``, or a full outbox write if it has never been saved.

    Acks only affect pending entries, so the other entries are excluded from the join.
    """
    outbox = warehouse.read("outbox")
    is_saved = "outbox" in warehouse.saved_tables
    merged = merge_acks(outbox.filter(is_pending()), acks, changed_only=is_saved)
    if is_saved:
        return Upsert("outbox", merged, ENTRY_KEY)
    return Replace(
        "outbox", outbox.filter(is_applied()).unionByName(merged), by_till=True
    )


def read_session_log(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Return all logged requests and replies for one session."""
    return warehouse.read("request_log").filter(F.col("run_id") == run_id)


def request_log_to_replies(log: DataFrame) -> DataFrame:
    """Convert a request log to replies, with a ``seq`` that increases across requests and sessions.

    A replayed poll keeps its recorded ``seq``, which the inbound job uses to identify it.
    """
    phase_no = F.col("run_id") * len(PHASES) + F.array_position(
        F.lit(list(PHASES)), F.col("phase")
    )
    seq = F.coalesce(
        F.expr("if(phase = 'poll', reply_seq, NULL)"),
        F.shiftleft(phase_no, 32) + F.col("request_no"),
    )
    reply_columns = [
        "run_id",
        "phase",
        "entry_id",
        "replied_at",
        "content_type",
        "body",
    ]
    return log.select("source_id", seq.alias("seq"), *reply_columns)


def read_available_replies(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the live replies if a service URL is set and a request log exists, otherwise the recorded replies."""
    if settings.service_url and (log := warehouse.saved("request_log")) is not None:
        return request_log_to_replies(log)
    return warehouse.read("service_replies")


def get_session_outcomes(
    warehouse: Warehouse,
    settings: Settings,
    run_id: int,
    phases: tuple[str, ...] = PHASES,
) -> DataFrame:
    """Return a session's request count, success count and stop reason for each named till and phase."""
    tills = named_tills(warehouse.read("tills"), settings.catalog)
    log = read_session_log(warehouse, run_id)
    return summarize_phase_outcomes(
        log, tills, list(phases), settings.request_budget, settings.failure_limit
    )


def preview_pending_requests(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the requests a session would start with, numbered per till and phase. Nothing is sent or saved."""
    queues = {
        "poll": prepare_poll_requests(warehouse, settings).withColumn(
            "position", F.lit(1)
        ),
        "store": store_requests(warehouse, settings),
        "apply": apply_requests(
            warehouse, settings, get_sendable_entries(warehouse, settings.catalog)
        ),
    }
    return union_all(
        queue.selectExpr(
            "source_id",
            f"'{phase}' AS phase",
            "position AS request_no",
            "id AS entry_id",
            "request",
        )
        for phase, queue in queues.items()
    )


def sync_until_drained(warehouse: Warehouse, settings: Settings) -> None:
    """Apply the recorded replies that consecutive sessions would consume, until the queues make no more progress.

    Saves the ``outbox`` and ``catch_up``, which holds the sessions and replies needed by each till with a backlog.
    Consumed replies are recorded in the ack ledgers so that later jobs do not reprocess them.
    """
    _require_finished(_get_last_session(warehouse))
    pending = get_sendable_entries(warehouse, settings.catalog)
    tills = named_tills(warehouse.read("tills"), settings.catalog)
    replies = filter_unconsumed_replies(warehouse.read("service_replies"), warehouse)
    with ScratchDir(warehouse.spark) as scratch:
        summary, acks = catch_up(
            pending,
            tills,
            replies,
            settings.request_budget,
            settings.failure_limit,
            scratch,
        )
        consumed_acks = scratch.keep(acks)
        warehouse.commit(
            _merge_session_acks(
                warehouse, consumed_acks.withColumn("seq", F.col("turn"))
            ),
            Replace("catch_up", summary),
            *record_acks(
                consumed_acks.drop("turn").withColumn(
                    "reason", F.when(~F.col("booked"), "transport_failure")
                )
            ),
        )


def build_catch_up_report(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the ``sync_until_drained`` summary and the remaining backlog for each named till."""
    pending = warehouse.read("outbox").filter(is_pending())
    backlog = pending.groupBy("source_id").agg(
        F.count_if(is_unsent()).alias("unsent"),
        F.count_if(is_unapplied()).alias("unapplied"),
    )
    tills = named_tills(warehouse.read("tills"), settings.catalog).select("source_id")
    report = tills.join(warehouse.read("catch_up"), "source_id", "left").join(
        backlog, "source_id", "left"
    )
    return report.fillna(0).withColumn("drained", F.expr("unsent + unapplied = 0"))
