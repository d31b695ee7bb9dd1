"""Decode the service's replies and record them on outbox entries.

The decoders are row-level transformations that support both batch and streaming input. They do not
deduplicate, so that callers can do so after dropping the raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwire.functions.json_text import with_json_object
from tillwire.functions.states import FAILED
from tillwire.functions.structs import with_columns_evaluated_once
from tillwire.functions.text import parse_integer, parse_timestamp
from tillwire.operators.sizing import repartition_small_input
from tillwire.operators.skew import top_n_per_group
from tillwire.schemas import ENTRY_KEY, EVENT_KEY

ACK_COLUMNS = [
    *EVENT_KEY,
    "phase",
    "entry_id",
    "booked",
    "ok",
    "status",
    "msg",
    "applied_at",
    "replied_at",
]
RUN_KEY = ["source_id", "run_id", "phase"]

# Reply body fields, as defined by the central service's protocol.
_REPLY_BODY_SCHEMA = "error:string,resultItem:struct<STATE:string,MSG:string,APPLIED_DATE:string>,item:string"

# Messages that a till records when the service rejects an entry or returns no message.
_FAILURE_MSG_TEMPLATE = "Server Sync Service Failed to %s! Reason:%s"
_NO_RESULT_MSG = " no result item!"
_MISSING_MSG_TEMPLATE = "!NO SERVER %s RESULT MESSAGE!"


def filter_entry_replies(replies: DataFrame) -> DataFrame:
    """Return the replies to store and apply requests."""
    return replies.filter("phase IN ('store', 'apply')")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each reply body into columns, setting ``fault`` to the reason if it cannot be parsed.

    The parsed columns are ``error``, ``has_result``, ``state``, ``msg``, ``applied_date`` and ``has_item``.
    """
    is_json = F.expr("coalesce(contains(content_type, 'application/json'), false)")
    fault = (
        F.when(~is_json, "content_type")
        .when(F.expr("body IS NULL OR body = ''"), "empty")
        .when(F.isnull("_body"), "bad_json")
    )
    fields = {
        "fault": fault,
        "error": F.col("_body.error"),
        "has_result": F.isnotnull("_body.resultItem"),
        "state": F.col("_body.resultItem.STATE"),
        "msg": F.col("_body.resultItem.MSG"),
        "applied_date": F.col("_body.resultItem.APPLIED_DATE"),
        "has_item": F.isnotnull("_body.item"),
    }
    parsed = with_json_object(
        repartition_small_input(replies, EVENT_KEY),
        "_body",
        F.when(is_json, F.col("body")),
        _REPLY_BODY_SCHEMA,
    )
    return parsed.withColumns(fields).drop("_body")


def classify_replies(replies: DataFrame) -> DataFrame:
    """Parse replies and add the non-null flags ``transport_failure`` and ``ok``.

    A transport failure is a reply that the till cannot parse, or whose state or date it cannot record.
    """
    is_accepted = F.expr(
        "coalesce(phase = 'poll' OR phase = 'store' AND state IN ('0', '1') OR phase = 'apply' AND state = '1', false)"
    )
    invalid_state = F.isnotnull("state") & parse_integer(F.col("state")).isNull()
    invalid_date = (
        F.expr("coalesce(applied_date, '') != ''")
        & parse_timestamp(F.col("applied_date")).isNull()
    )
    should_record_date = is_accepted | F.expr("phase = 'apply'")
    should_record = F.expr("phase IN ('store', 'apply') AND error IS NULL")
    is_transport_failure = F.isnotnull("fault") | (
        should_record & (invalid_state | (should_record_date & invalid_date))
    )
    classified = with_columns_evaluated_once(
        parse_replies(replies), transport_failure=is_transport_failure
    )
    return classified.withColumn(
        "ok", is_accepted & F.expr("error IS NULL AND NOT transport_failure")
    )


def get_reply_outcomes(replies: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated replies with ``source_id``, ``seq`` and the given columns of ``classify_replies``."""
    return classify_replies(replies).select(*EVENT_KEY, *columns).distinct()


def decode_acks(replies: DataFrame) -> DataFrame:
    """Decode each store or apply reply into the ack that the till records, as ``ACK_COLUMNS``.

    ``booked`` is false for transport failures. All other replies yield a ``status``, ``msg`` and ``applied_at``.
    A rejection marks a stored entry as failed and leaves an unsent entry unsent. A reply that is not ``ok``
    can still advance its entry's status, because the state returned by the service is recorded as is.
    """
    is_recorded = ~F.col("transport_failure")
    is_apply_phase = F.expr("phase = 'apply'")
    has_valid_result = F.expr("error IS NULL AND has_result")
    status = F.coalesce(
        F.when(has_valid_result, F.col("state").try_cast("int")),
        F.when(is_apply_phase, FAILED),
    )
    failure_msg = F.format_string(
        _FAILURE_MSG_TEMPLATE, "phase", F.coalesce("error", F.lit(_NO_RESULT_MSG))
    )
    result_msg = F.coalesce(
        "msg", F.format_string(_MISSING_MSG_TEMPLATE, F.upper("phase"))
    )
    should_record_date = is_recorded & has_valid_result & (is_apply_phase | F.col("ok"))
    ack_cols = {
        "booked": is_recorded,
        "status": F.when(is_recorded, status),
        "msg": F.when(
            is_recorded, F.when(has_valid_result, result_msg).otherwise(failure_msg)
        ),
        "applied_at": F.when(
            should_record_date, F.col("applied_date").try_cast("timestamp_ntz")
        ),
    }
    return (
        classify_replies(filter_entry_replies(replies))
        .withColumns(ack_cols)
        .select(*ACK_COLUMNS)
    )


def classify_acks(replies: DataFrame) -> DataFrame:
    """Decode replies with ``decode_acks`` and deduplicate the result."""
    return decode_acks(replies).distinct()


def classify_store_acks(replies: DataFrame) -> DataFrame:
    """Run ``classify_acks`` on the store phase, where states 0 and 1 indicate success."""
    return classify_acks(replies.filter("phase = 'store'"))


def classify_apply_acks(replies: DataFrame) -> DataFrame:
    """Run ``classify_acks`` on the apply phase, where only state 1 indicates success."""
    return classify_acks(replies.filter("phase = 'apply'"))


def merge_acks(
    outbox: DataFrame,
    acks: DataFrame,
    previous_acks: DataFrame | None = None,
    changed_only: bool = False,
) -> DataFrame:
    """Merge acks into the outbox: each adds an attempt to its entry, and the latest by ``seq`` sets its state.

    Args:
        previous_acks: ``source_id``, ``entry_id`` and ``seq`` of the acks already merged into the
            outbox. A late ack with a lower ``seq`` only increments its entry's attempt count.
        changed_only: return only the entries updated by an ack.
    """
    latest_ack = F.max_by(
        F.struct("seq", "replied_at", "status", "applied_at", "msg"), "seq"
    )
    group_keys = ["source_id", F.col("entry_id").alias("id")]
    updates = (
        acks.filter("booked")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("_added"), latest_ack.alias("_last"))
    )
    if previous_acks is not None:
        previous_max_seqs = previous_acks.groupBy(*group_keys).agg(
            F.max("seq").alias("_newest")
        )
        ack_if_newer = F.when(
            F.expr("_newest IS NULL OR _newest < _last.seq"), F.col("_last")
        )
        updates = updates.join(previous_max_seqs, ENTRY_KEY, "left").withColumn(
            "_last", ack_if_newer
        )
    column_mapping = {
        "updated_at": "replied_at",
        "status": "status",
        "applied_at": "applied_at",
        "msg": "msg",
    }
    updated_cols = {
        name: F.expr(f"if(_last IS NULL, {name}, _last.{field})")
        for name, field in column_mapping.items()
    }
    updated_cols["attempts"] = F.expr("int(attempts + coalesce(_added, 0))")
    merged = outbox.join(updates, ENTRY_KEY, "inner" if changed_only else "left")
    return merged.withColumns(updated_cols).select(*outbox.columns)


def stop_reason(
    request_count: Column, consecutive_failures: Column, budget: int, failure_limit: int
) -> Column:
    """Return which limit stops a phase, ``failures`` or ``budget``, or null if it can continue."""
    return F.when(consecutive_failures >= failure_limit, "failures").when(
        request_count >= budget, "budget"
    )


def limit_attempts(replies: DataFrame, budget: int, failure_limit: int) -> DataFrame:
    """Truncate each recorded run and phase to the attempts that a till would have made under these limits.

    Returns ``attempt_no``, ``ok``, ``streak`` (consecutive failures) and, on the row that hits a limit, ``stop_reason``.
    """
    outcomes = get_reply_outcomes(replies, "run_id", "phase", "ok")
    # This caps each run at ``budget`` rows, so the windows below need no skew handling.
    attempts = top_n_per_group(outcomes, RUN_KEY, "seq", budget, "attempt_no")
    run_window = Window.partitionBy(*RUN_KEY).orderBy("seq")
    last_success = F.max(F.when(F.col("ok"), F.col("attempt_no")).otherwise(0)).over(
        run_window
    )
    max_prior_streak = F.max("streak").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reason = stop_reason(F.col("attempt_no"), F.col("streak"), budget, failure_limit)
    return (
        attempts.withColumn("streak", F.col("attempt_no") - last_success)
        .withColumn("made", F.coalesce(max_prior_streak, F.lit(0)) < failure_limit)
        .filter("made")
        .select(
            *EVENT_KEY,
            "run_id",
            "phase",
            "attempt_no",
            "ok",
            "streak",
            reason.alias("stop_reason"),
        )
    )
