"""Jobs that ingest inbound changes from head office.

Saved tables: ``inbox``; the target table; ``inbound_receipts``, each with its till and its JSON ``request``;
``quarantined_items``; ``handled_items``; ``last_inbox_ids``; and ``inbound_patches``, which tracks the source message
for each column of a row. Retries write their results to ``retried_inbox_entries`` and ``unmatched_inbox_entries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import InboundTarget
from tillwire.functions.states import is_pending
from tillwire.operators import inbound
from tillwire.operators.joins import JoinProbe
from tillwire.operators.requests import receipt
from tillwire.operators.tills import named_tills, with_till_identity
from tillwire.plans.ledgers import last_ids, record_last_ids, filter_unprocessed_events
from tillwire.schemas import ENTRY_KEY, EVENT_KEY, INBOX_COLUMNS, MESSAGE_HEADER
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import Append, Replace, Upsert, Warehouse, Write

RECEIPT_COLUMNS = [*EVENT_KEY, "chid", "id", "status", "applied_at", "msg", "request"]


def receive_changes(
    warehouse: Warehouse,
    replies: DataFrame,
    settings: Settings,
    every_message: bool = False,
) -> None:
    """Register, apply and acknowledge the unprocessed changes in the poll replies.

    Rows and their inbox entries are committed atomically, so an entry never appears as applied before
    its row is updated.

    Args:
        every_message: also write receipts for messages superseded by a redelivery in ``replies``.
    """
    with ScratchDir(warehouse.spark) as scratch:
        warehouse.commit(
            *prepare_inbound(warehouse, replies, settings, scratch, every_message)
        )


def prepare_inbound(
    warehouse: Warehouse,
    replies: DataFrame,
    settings: Settings,
    scratch: ScratchDir,
    every_message: bool,
) -> list[Write]:
    """Build the writes for ``receive_changes``, so that another job can include them in its own commit."""
    target = settings.catalog.inbound
    schema = warehouse.read(target.dataset).schema
    polls = filter_unprocessed_events(
        replies.filter("phase = 'poll'"), warehouse, "handled_items"
    )
    validated = inbound.validate_poll_items(polls, target, schema)
    items = scratch.keep(
        validated.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    )
    return [
        *_prepare_upsert_writes(
            warehouse, items.filter("reason IS NULL"), target, schema, scratch
        ),
        *_prepare_inbox_writes(
            warehouse, items.filter("is_message"), settings, scratch, every_message
        ),
        Append("handled_items", items.select(*EVENT_KEY), by_till=True),
        Append(
            "quarantined_items",
            items.filter("reason IS NOT NULL").select(
                *EVENT_KEY, "chid", "reason", "body"
            ),
        ),
    ]


def retry_unapplied_entries(
    warehouse: Warehouse, replies: DataFrame, settings: Settings
) -> None:
    """Retry the message for each unapplied inbox entry, and update the entries' status in place."""
    target = settings.catalog.inbound
    inbox = warehouse.read("inbox")
    schema = warehouse.read(target.dataset).schema
    messages = (
        inbound.validate_poll_items(replies, target, schema)
        .filter("is_message")
        .drop("body")
    )
    with ScratchDir(warehouse.spark) as scratch:
        retry_messages = scratch.keep(inbound.get_messages_to_retry(inbox, messages))
        updated_inbox = scratch.keep(
            inbound.record_inbox_attempts(inbox, retry_messages, settings.now)
        )
        is_retried = F.isnotnull("message_seq")
        warehouse.commit(
            *_prepare_upsert_writes(
                warehouse,
                retry_messages.filter("reason IS NULL"),
                target,
                schema,
                scratch,
            ),
            Replace("inbox", updated_inbox.drop("message_seq")),
            Replace(
                "retried_inbox_entries",
                updated_inbox.filter(is_retried).select(*ENTRY_KEY, "message_seq"),
            ),
            Replace(
                "unmatched_inbox_entries",
                updated_inbox.filter(is_pending() & ~is_retried).drop("message_seq"),
            ),
        )


def _prepare_upsert_writes(
    warehouse: Warehouse,
    valid_messages: DataFrame,
    target: InboundTarget,
    schema: StructType,
    scratch: ScratchDir,
) -> list[Write]:
    """Build the upserts for the target's changed rows and for the patches that later batches depend on."""
    key_probe = JoinProbe(
        valid_messages.select("source_id", "key_val").toDF(*target.row_key),
        target.row_key,
    )
    existing_patches = warehouse.saved("inbound_patches", only=key_probe.narrow)
    patches = scratch.keep(
        inbound.aggregate_patches(valid_messages, target, schema, existing_patches)
    )
    current_rows = inbound.get_current_rows(
        warehouse.read(target.dataset, only=key_probe.narrow), target
    )
    flag_columns = {target.current_flag: F.lit(True)} if target.current_flag else {}
    changed_rows = inbound.upsert_rows(
        current_rows, patches, target, changed_only=True
    ).withColumns(flag_columns)
    return [
        *warehouse.adopt(target.dataset, by_till=True),
        Upsert(
            target.dataset,
            changed_rows.select(*schema.names),
            [*target.row_key, *flag_columns],
        ),
        Upsert("inbound_patches", patches, target.row_key, by_till=True),
    ]


def _prepare_inbox_writes(
    warehouse: Warehouse,
    messages: DataFrame,
    settings: Settings,
    scratch: ScratchDir,
    every_message: bool,
) -> list[Write]:
    """Build the writes for each message's inbox entry (marked as applied or failed) and its receipt."""
    till_filter = JoinProbe(messages, EVENT_KEY).of_its_tills
    headers = messages.select(*EVENT_KEY, *MESSAGE_HEADER, "reason")
    max_ids = last_ids(warehouse, "inbox", till_filter)
    marked_entries = inbound.mark_inbox_applied(
        inbound.build_inbox_entries(headers, max_ids), settings.now
    )
    entries = scratch.keep(marked_entries.select(*INBOX_COLUMNS, "seq"))
    latest = inbound.get_latest_entries(entries)
    tills = warehouse.read("tills", only=till_filter)
    entries_to_ack = with_till_identity(
        entries if every_message else latest, named_tills(tills, settings.catalog)
    )
    return [
        *warehouse.adopt("inbox"),
        Upsert("inbox", latest.drop("seq"), inbound.CHANGE_KEY),
        record_last_ids(warehouse, entries, "inbox"),
        Append(
            "inbound_receipts",
            entries_to_ack.withColumn("request", receipt()).select(*RECEIPT_COLUMNS),
        ),
    ]
