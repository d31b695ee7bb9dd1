"""Inbound changes from head office: extract them from poll replies, record them in the inbox and apply them."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import InboundTarget
from tillwire.functions.clock import timestamp_ntz_literal
from tillwire.functions.json_text import quote_numbers
from tillwire.functions.states import APPLIED, FAILED, is_pending
from tillwire.functions.structs import named, with_columns_evaluated_once
from tillwire.functions.text import from_text, parse_timestamp
from tillwire.operators.capture import get_last_issued_ids
from tillwire.operators.joins import salted_join, skew_safe_join
from tillwire.operators.replies import parse_replies
from tillwire.operators.requests import receipt
from tillwire.operators.skew import hash_block, add_row_numbers
from tillwire.schemas import ENTRY_STATE, EVENT_KEY, INBOX_COLUMNS, MESSAGE_HEADER
from tillwire.sources.scratch import checkpoint

CHANGE_KEY = ["source_id", "chid"]
# Join key that matches a message to the stored inbox entry whose status it updates.
MATCH_KEY = [*CHANGE_KEY, "table_name", "key_name", "key_val"]

# Schema of a poll reply that contains a change.
_POLL_BODY_SCHEMA = """
    item struct<CHID:string, TABLENAME:string, KEYNAME:string, KEYVAL:string, CRDATE:string,
                `VALUES`:map<string,string>>
"""

# Inbox status messages exactly as head office expects them, including the misspelling.
_RECEIVED_MSG = "Data recieved."
_APPLIED_MSG = "Data applied."


def classify_poll_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate poll replies and label each with its ``outcome``: ``error``, ``empty`` or ``item``.

    ``is_message`` is true for an item with a change id, table name, key column and key value. Messages also get
    the inbox header columns and ``values``. The raw ``body`` is kept for items only.
    """
    outcome = (
        F.when(F.expr("fault IS NOT NULL OR error IS NOT NULL"), "error")
        .when(F.col("has_item"), "item")
        .otherwise("empty")
    )
    polls = parse_replies(replies.filter("phase = 'poll'")).withColumn(
        "outcome", outcome
    )
    item_body = F.when(F.col("outcome") == "item", F.col("body")).alias("body")
    deduplicated = polls.select(
        *EVENT_KEY, "replied_at", "outcome", item_body
    ).distinct()

    # The body is already known to be valid JSON. Permissive parsing nulls only the field that is not an object.
    parsed = with_columns_evaluated_once(
        deduplicated,
        _item=F.from_json(
            quote_numbers(F.col("body"), _POLL_BODY_SCHEMA), _POLL_BODY_SCHEMA
        )["item"],
    )
    required_fields = {
        "chid": "CHID",
        "table_name": "TABLENAME",
        "key_name": "KEYNAME",
        "key_val": "KEYVAL",
    }
    is_message = F.expr(
        " AND ".join(f"_item.{field} IS NOT NULL" for field in required_fields.values())
    )
    message = F.when(is_message, F.col("_item"))
    return parsed.select(
        *deduplicated.columns,
        is_message.alias("is_message"),
        *(message[field].alias(name) for name, field in required_fields.items()),
        parse_timestamp(message["CRDATE"]).alias("created_at"),
        message["VALUES"].alias("values"),
    )


def validate_poll_items(
    replies: DataFrame, target: InboundTarget, schema: StructType
) -> DataFrame:
    """Return the items in poll replies, each with a rejection ``reason`` (null if it can be applied).

    Any validation error rejects the whole message. ``schema`` provides the target's column types.
    """
    values = F.col("values")
    raw_values = {name: values[name] for name in target.columns}
    cast_failures = (
        (text != "") & from_text(text, schema[name.lower()].dataType).isNull()
        for name, text in raw_values.items()
    )
    is_invalid_key = from_text(
        F.col("key_val"), schema[target.key.lower()].dataType
    ).isNull()
    reason = (
        F.when(~F.col("is_message"), "not_a_message")
        .when(F.col("table_name") != target.name, "unknown_table")
        .when(F.col("key_name") != target.key, "unknown_key")
        .when(values.isNull() | (F.size(values) == 0), "empty")
        .when(
            F.exists(F.map_keys(values), lambda name: ~name.isin(*target.columns)),
            "unknown_column",
        )
        .when(reduce(or_, cast_failures, is_invalid_key), "bad_value")
    )
    return (
        classify_poll_replies(replies)
        .filter("outcome = 'item'")
        .drop("outcome")
        .withColumn("reason", reason)
    )


def extract_inbound_messages(replies: DataFrame) -> DataFrame:
    """Return the changes sent by head office, valid or not. Each redelivery is a separate message."""
    return (
        classify_poll_replies(replies)
        .filter("outcome = 'item' AND is_message")
        .drop("outcome", "is_message")
    )


def build_inbox_entries(messages: DataFrame, last_ids: DataFrame) -> DataFrame:
    """Build one inbox entry per message, assigning ids in ``seq`` order after each till's last id."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    initial_state = {
        "updated_at": null_timestamp,
        "status": F.lit(0),
        "attempts": F.lit(0),
        "applied_at": null_timestamp,
        "msg": F.lit(_RECEIVED_MSG),
    }
    return add_row_numbers(
        messages, ["source_id"], ["seq"], "id", after=last_ids
    ).withColumns(initial_state)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the inbox entry with the highest id for each till and change."""
    non_key_columns = [name for name in entries.columns if name not in CHANGE_KEY]
    latest = entries.groupBy(*CHANGE_KEY).agg(
        F.max_by(F.struct(*non_key_columns), "id").alias("_entry")
    )
    return latest.select(*CHANGE_KEY, "_entry.*").select(*entries.columns)


def register_inbox(inbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert one inbox entry per received change. A redelivery replaces the existing entry, even if it was applied."""
    headers = checkpoint(messages.select(*EVENT_KEY, *MESSAGE_HEADER))
    new_entries = get_latest_entries(
        build_inbox_entries(headers, get_last_issued_ids(inbox)).select(*INBOX_COLUMNS)
    )
    return new_entries.unionByName(
        salted_join(
            inbox, headers.select(*CHANGE_KEY).distinct(), CHANGE_KEY, "id", "left_anti"
        )
    )


def mark_inbox_applied(entries: DataFrame, now: datetime) -> DataFrame:
    """Record one attempt on each entry, marking it applied, or failed with its message's ``reason``."""
    is_applied = F.isnull("reason")
    return entries.withColumns(
        {
            "updated_at": timestamp_ntz_literal(now),
            "status": F.when(is_applied, APPLIED).otherwise(FAILED),
            "attempts": F.col("attempts") + 1,
            "applied_at": F.when(is_applied, timestamp_ntz_literal(now)),
            "msg": F.coalesce("reason", F.lit(_APPLIED_MSG)),
        }
    )


def get_messages_to_retry(inbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest of the validated ``messages`` for each ``MATCH_KEY`` that has a pending inbox entry."""
    non_key_columns = [name for name in messages.columns if name not in MATCH_KEY]
    latest = messages.groupBy(*MATCH_KEY).agg(
        F.max_by(F.struct(*non_key_columns), "seq").alias("_message")
    )
    pending_keys = inbox.filter(is_pending()).select(*MATCH_KEY).distinct()
    return latest.join(pending_keys, MATCH_KEY, "left_semi").select(
        *MATCH_KEY, "_message.*"
    )


def record_inbox_attempts(
    inbox: DataFrame, messages: DataFrame, now: datetime
) -> DataFrame:
    """Record an attempt on each inbox entry that matches a message, adding that message's ``seq`` as ``message_seq``.

    There must be at most one message per ``MATCH_KEY``.
    """
    outcomes = messages.selectExpr(*MATCH_KEY, "seq AS message_seq", "reason")
    joined = salted_join(inbox, outcomes, MATCH_KEY, "id", "left").withColumn(
        "_before", F.struct(*ENTRY_STATE)
    )
    state = {
        name: F.expr(f"if(message_seq IS NULL, _before.{name}, {name})")
        for name in ENTRY_STATE
    }
    return (
        mark_inbox_applied(joined, now)
        .withColumns(state)
        .select(*inbox.columns, "message_seq")
    )


def get_current_rows(df: DataFrame, target: InboundTarget) -> DataFrame:
    """Return the target's current rows, excluding any earlier snapshot stored in the same table."""
    return (
        df.filter(F.col(target.current_flag)).drop(target.current_flag)
        if target.current_flag
        else df
    )


def aggregate_patches(
    valid_messages: DataFrame,
    target: InboundTarget,
    schema: StructType,
    previous_patches: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the valid messages into one patch per row.

    A patch has the row's key, ``last_seq``, and one ``set_<column>`` per column: the ``seq`` and typed
    ``value`` of the latest message that sets it, or null if none does. Merging with ``previous_patches`` is
    last-write-wins per column by ``seq``, so late-arriving messages and batch order do not affect the result.
    """
    row_key = target.row_key
    key_column = target.key.lower()

    def build_column_update(name: str) -> Column:
        value = from_text(F.col("values")[name], schema[name.lower()].dataType)
        return F.when(
            F.map_contains_key("values", name), named(seq=F.col("seq"), value=value)
        )

    patches = valid_messages.select(
        "source_id",
        from_text(F.col("key_val"), schema[key_column].dataType).alias(key_column),
        F.col("seq").alias("last_seq"),
        *(
            build_column_update(name).alias(f"set_{name.lower()}")
            for name in target.columns
        ),
    )
    if previous_patches is not None:
        patches = patches.unionByName(
            previous_patches.join(
                patches.select(*row_key).distinct(), row_key, "left_semi"
            )
        )
    return patches.groupBy(*row_key).agg(
        *(F.max(name).alias(name) for name in patches.columns[len(row_key) :])
    )


def upsert_rows(
    df: DataFrame, patches: DataFrame, target: InboundTarget, changed_only: bool = False
) -> DataFrame:
    """Update the patched columns of existing rows and insert missing rows. No rows are deleted.

    Adds ``action`` (``inserted``, ``updated`` or ``kept``) and the patch's ``last_seq``.
    """
    joined = patches.join(
        df.withColumn("_existed", F.lit(True)),
        target.row_key,
        "left" if changed_only else "full",
    )
    column_names = [name.lower() for name in target.columns]
    merged_columns = {
        name: F.expr(f"if(`set_{name}` IS NULL, `{name}`, `set_{name}`.value)")
        for name in column_names
    }
    action = (
        F.when(F.isnull("_existed"), "inserted")
        .when(F.isnull("last_seq"), "kept")
        .otherwise("updated")
    )
    return joined.withColumns(merged_columns).select(
        *df.columns, action.alias("action"), "last_seq"
    )


def build_inbound_receipts(
    inbox: DataFrame, messages: DataFrame, named_tills: DataFrame
) -> DataFrame:
    """Build a receipt ``request``, or an ``error``, for each till and change in ``inbox`` or ``messages``.

    The ``error`` is ``no_entry`` for a change that is missing from the inbox and ``no_name`` for a till
    that has no name and so cannot sync.
    """
    entries = get_latest_entries(
        inbox.select(*CHANGE_KEY, "id", "status", "applied_at", "msg")
    )
    changes = entries.join(
        checkpoint(messages.select(*CHANGE_KEY).distinct()), CHANGE_KEY, "full"
    )
    with_till_names = skew_safe_join(
        changes, named_tills, ["source_id"], hash_block("chid"), "left"
    )
    error = F.when(F.isnull("id"), "no_entry").when(F.isnull("pos_name"), "no_name")
    return with_till_names.select(
        *entries.columns,
        error.alias("error"),
        F.when(error.isNull(), receipt()).alias("request"),
    )
