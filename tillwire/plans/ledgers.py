"""Ledgers of issued ids and processed events, which make jobs idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.operators.capture import get_last_issued_ids
from tillwire.operators.id_sets import IdBitmap
from tillwire.operators.joins import JoinProbe, salted_join
from tillwire.operators.replies import decode_acks
from tillwire.operators.rows import union_all
from tillwire.schemas import EVENT_KEY
from tillwire.sources.warehouse import (
    Append,
    KeyFilter,
    Replace,
    Upsert,
    Warehouse,
    Write,
)

_LAST_ID_TABLES = {"outbox": "last_ids", "inbox": "last_inbox_ids"}


def _are_saved_ids_current(warehouse: Warehouse, log_name: str) -> bool:
    """Return whether the saved last ids are up to date. A log that is still read from the source may have grown."""
    return {log_name, _LAST_ID_TABLES[log_name]} <= set(warehouse.saved_tables)


def last_ids(
    warehouse: Warehouse, log_name: str = "outbox", only: KeyFilter = lambda df: df
) -> DataFrame:
    """Return each till's last issued outbox or inbox id, even if that entry has since been deleted."""
    saved_ids = warehouse.saved(_LAST_ID_TABLES[log_name], only)
    return (
        saved_ids
        if _are_saved_ids_current(warehouse, log_name)
        else get_last_issued_ids(warehouse.read(log_name), saved_ids)
    )


def record_last_ids(
    warehouse: Warehouse, entries: DataFrame, log_name: str = "outbox"
) -> Write:
    """Build the write that advances the last ids for new log ``entries``, whose ids must follow the current ones."""
    if _are_saved_ids_current(warehouse, log_name):
        return Upsert(
            _LAST_ID_TABLES[log_name], get_last_issued_ids(entries), ["source_id"]
        )
    return Replace(
        _LAST_ID_TABLES[log_name],
        get_last_issued_ids(entries, last_ids(warehouse, log_name)),
    )


def filter_unprocessed_events(
    events: DataFrame, warehouse: Warehouse, *ledger_names: str
) -> DataFrame:
    """Return the raw ``events`` not recorded in any of the given ledgers, so that only new events are parsed.

    A high-water mark on ``seq`` is not enough, since rows can arrive days late and out of order. A request log acts
    as a ledger of the recorded replies that were replayed for its requests.
    """
    batch_probe = JoinProbe(events, EVENT_KEY)

    def filter_to_batch(ledger: DataFrame) -> DataFrame:
        return batch_probe.narrow(ledger.withColumnRenamed("reply_seq", "seq"))

    saved_ledgers = [name for name in ledger_names if name in warehouse.saved_tables]
    if not saved_ledgers:
        return events
    processed_keys = union_all(
        warehouse.read(name, only=filter_to_batch).select(*EVENT_KEY)
        for name in saved_ledgers
    )
    if (processed_bitmap := IdBitmap(processed_keys, EVENT_KEY)).masks_apply_to(events):
        return processed_bitmap.drop(events)
    return salted_join(
        events, processed_keys, EVENT_KEY, F.spark_partition_id(), "left_anti"
    )


def filter_unconsumed_replies(replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the recorded replies not yet processed by booking or replayed by a session, to avoid double counting."""
    return filter_unprocessed_events(
        replies, warehouse, "request_log", "booked_replies", "quarantined_replies"
    )


def read_recorded_acks(warehouse: Warehouse, only: KeyFilter) -> DataFrame | None:
    """Return till, ``seq`` and ``entry_id`` of the recorded replies that booking or a session applied to the outbox.

    ``only`` filters them by till and entry. Returns None if neither job has run yet.
    """
    ack_dfs = [warehouse.saved("booked_replies", only=only)]
    if (request_log := warehouse.saved("request_log", only=only)) is not None:
        replayed = request_log.filter("reply_seq IS NOT NULL").withColumnRenamed(
            "reply_seq", "seq"
        )
        ack_dfs.append(decode_acks(replayed).filter("booked"))
    ledgers = [
        acks.select(*EVENT_KEY, "entry_id") for acks in ack_dfs if acks is not None
    ]
    return union_all(ledgers) if ledgers else None


def record_acks(validated_acks: DataFrame) -> list[Write]:
    """Build the writes that mark acks as processed: booked, or quarantined if they have a ``reason``."""
    return [
        Append(
            "booked_replies",
            validated_acks.filter("reason IS NULL").select(*EVENT_KEY, "entry_id"),
            by_till=True,
        ),
        Append(
            "quarantined_replies",
            validated_acks.filter("reason IS NOT NULL").drop("booked", "ok"),
            by_till=True,
        ),
    ]
