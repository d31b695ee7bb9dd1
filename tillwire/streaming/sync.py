"""Streaming versions of change capture, delivery tracking and inbound sync.

These streams keep their state in the warehouse and share their ledgers with the batch jobs, so either
can resume where the other stopped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwire.operators.joins import JoinProbe, skew_safe_join
from tillwire.operators.queues import flag_blocked_by_parked
from tillwire.operators.requests import build_store_requests
from tillwire.operators.rows import hydrate_changes, read_pruned_tables, with_row_key
from tillwire.operators.skew import number_block
from tillwire.operators.tills import named_tills
from tillwire.plans.booking import book_replies
from tillwire.plans.capture import prepare_capture
from tillwire.plans.inbound import receive_changes
from tillwire.plans.rereading import read_original
from tillwire.schemas import ENTRY_KEY, EVENT_KEY
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import Append, Warehouse
from tillwire.streaming.runner import start_stream


def send_outbound(warehouse: Warehouse, feed: DataFrame, settings: Settings) -> None:
    """Capture one batch of the feed and write a store request for each new entry from a named till.

    Besides the capture tables, this appends to ``outbound_changes`` (each change with its ID, row payload and
    ``requested`` flag) and ``outbound_requests`` (requests clustered by till, in ID order).
    Tills share files in that table, as one file per till and batch would create too many small files.

    No request is written for an entry whose row has a parked entry. It stays unsent until a session after ``unpark``.
    """
    catalog = settings.catalog
    columns = [
        *EVENT_KEY,
        "id",
        "table_name",
        "op",
        "key1",
        "key2",
        "row_found",
        "payload",
    ]
    with ScratchDir(warehouse.spark) as scratch:
        entries_df, capture_writes = prepare_capture(warehouse, feed, catalog, scratch)
        till_filter = JoinProbe(entries_df, ENTRY_KEY).of_its_tills
        named_tills_df = named_tills(warehouse.read("tills", only=till_filter), catalog)
        parked_df = warehouse.saved("parked_entries", only=till_filter)
        flagged_df = (
            entries_df.withColumn("held", F.lit(False))
            if parked_df is None
            else flag_blocked_by_parked(entries_df, parked_df, catalog)
        )
        with_till_df = skew_safe_join(
            flagged_df, named_tills_df, ["source_id"], number_block("id"), "left"
        )
        tables = read_pruned_tables(
            partial(read_original, warehouse),
            catalog,
            with_row_key(entries_df, catalog),
        )
        requests_df = build_store_requests(
            hydrate_changes(with_till_df, tables, catalog)
        )
        is_requested = F.expr("pos_name IS NOT NULL AND NOT held AS requested")
        outbound_df = scratch.keep(
            requests_df.select(*columns, is_requested, "request")
        )
        queued_df = (
            outbound_df.filter("requested")
            .select(*ENTRY_KEY, "request")
            .repartitionByRange(*ENTRY_KEY)
        )
        warehouse.commit(
            *capture_writes,
            Append("outbound_changes", outbound_df.drop("request")),
            Append("outbound_requests", queued_df, by_till=True),
        )


def stream_outbound(
    feed: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Convert incoming changes into outbox entries and store requests."""
    return start_stream(
        feed,
        warehouse,
        settings,
        "outbound",
        partial(send_outbound, warehouse, settings=settings),
    )


def stream_delivery_state(
    replies: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Update the outbox as store and apply replies arrive, writing only the entries that change."""
    return start_stream(
        replies,
        warehouse,
        settings,
        "delivery_state",
        partial(book_replies, warehouse, rewrite=False),
    )


def stream_inbound(
    replies: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Register, apply and acknowledge changes from head office as they arrive."""
    batch_handler = partial(
        receive_changes, warehouse, settings=settings, every_message=True
    )
    return start_stream(replies, warehouse, settings, "inbound", batch_handler)
