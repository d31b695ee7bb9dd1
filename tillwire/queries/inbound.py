"""Queries for inbound product catalogue changes sent from head office to the tills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwire import schemas
from tillwire.operators import inbound
from tillwire.operators.capture import get_last_issued_ids
from tillwire.operators.tills import named_tills
from tillwire.plans.inbound import receive_changes, retry_unapplied_entries
from tillwire.plans.receipts import (
    deliver_receipts,
    get_receipt_outcomes,
    get_receipt_service,
)
from tillwire.queries.common import CATALOG, NOW, SETTINGS, fresh_warehouse, read
from tillwire.reports import catalogue
from tillwire.schemas import ENTRY_KEY, EVENT_KEY, INBOX_COLUMNS, MESSAGE_HEADER
from tillwire.sources.scratch import checkpoint
from tillwire.sources.warehouse import Replace, ReplaceRequests

TARGET = CATALOG.inbound
# Number of requests per till that ``deliver_inbound_receipts`` sends before simulating a restart.
REQUESTS_BEFORE_RESTART = 5


def _read_poll_items(
    spark: SparkSession, data_dir: str, schema: StructType | None = None
) -> DataFrame:
    replies = read(spark, data_dir, "service_replies")
    return inbound.validate_poll_items(
        replies, TARGET, schema or StructType.fromDDL(schemas.PRODUCTS)
    )


def _read_valid_items(
    spark: SparkSession, data_dir: str, schema: StructType | None = None
) -> DataFrame:
    return _read_poll_items(spark, data_dir, schema).filter("reason IS NULL")


def _upsert_products(
    spark: SparkSession, data_dir: str, changed_only: bool
) -> DataFrame:
    products = inbound.get_current_rows(read(spark, data_dir, TARGET.dataset), TARGET)
    patches = inbound.aggregate_patches(
        _read_valid_items(spark, data_dir, products.schema), TARGET, products.schema
    )
    return inbound.upsert_rows(products, patches, TARGET, changed_only)


def classify_poll_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll reply as an error, empty or an item, and include its message header."""
    polls = inbound.classify_poll_replies(read(spark, data_dir, "service_replies"))
    return polls.select(*EVENT_KEY, "outcome", "is_message", *MESSAGE_HEADER)


def register_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox with each received change registered once, before any are applied."""
    messages = inbound.extract_inbound_messages(
        read(spark, data_dir, "service_replies")
    )
    return inbound.register_inbox(read(spark, data_dir, "inbox"), messages)


def mark_inbox_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each message's inbox entry as applied or failed, including entries superseded by a redelivery."""
    messages = (
        _read_poll_items(spark, data_dir)
        .filter("is_message")
        .select(*EVENT_KEY, *MESSAGE_HEADER, "reason")
    )
    entries = inbound.build_inbox_entries(
        checkpoint(messages), get_last_issued_ids(read(spark, data_dir, "inbox"))
    )
    return inbound.mark_inbox_applied(entries, NOW).select(*INBOX_COLUMNS)


def inbound_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw body and return the rejection reasons."""
    rejected = _read_poll_items(spark, data_dir).filter(
        "is_message AND reason IS NOT NULL"
    )
    warehouse = fresh_warehouse(spark, data_dir)
    warehouse.commit(
        Replace(
            "rejected_messages",
            rejected.select(*EVENT_KEY, "chid", "key_val", "reason", "body"),
        )
    )
    return warehouse.read("rejected_messages").drop("body")


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the inserted or updated products, with the last message applied to each."""
    return _upsert_products(spark, data_dir, changed_only=True)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge head office's partial updates into every till's catalogue, then save and return the result."""
    warehouse = fresh_warehouse(spark, data_dir)
    warehouse.commit(
        Replace(
            "merged_products",
            _upsert_products(spark, data_dir, changed_only=False).drop("last_seq"),
        )
    )
    return warehouse.read("merged_products")


def build_inbound_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipts for the current inbox and return the index, including changes whose receipt cannot be built."""
    warehouse = fresh_warehouse(spark, data_dir)
    messages = inbound.extract_inbound_messages(warehouse.read("service_replies"))
    tills = named_tills(warehouse.read("tills"), CATALOG)
    warehouse.commit(
        Replace(
            "receipt_index",
            inbound.build_inbound_receipts(warehouse.read("inbox"), messages, tills),
        )
    )
    receipts = warehouse.read("receipt_index")
    warehouse.commit(
        ReplaceRequests(
            "inbound_receipts", receipts.filter("error IS NULL"), by_till=True
        )
    )
    return receipts


def inbound_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inbound job and return the saved inbox."""
    warehouse = fresh_warehouse(spark, data_dir)
    receive_changes(warehouse, warehouse.read("service_replies"), SETTINGS)
    return warehouse.read("inbox")


def deliver_inbound_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a receipt for every message, restarting once partway through, and return the delivery outcomes."""
    warehouse = fresh_warehouse(spark, data_dir)
    receive_changes(
        warehouse, warehouse.read("service_replies"), SETTINGS, every_message=True
    )
    for stop_after in (REQUESTS_BEFORE_RESTART, None):
        warehouse = warehouse.reopen()
        deliver_receipts(
            warehouse, get_receipt_service(warehouse, SETTINGS), SETTINGS, stop_after
        )
    return get_receipt_outcomes(warehouse)


def retry_open_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry unapplied inbox entries and return all entries, each with the message used to retry it, if any."""
    warehouse = fresh_warehouse(spark, data_dir)
    retry_unapplied_entries(warehouse, warehouse.read("service_replies"), SETTINGS)
    state_cols = [
        *ENTRY_KEY,
        "chid",
        "status",
        "attempts",
        "updated_at",
        "applied_at",
        "msg",
    ]
    return (
        warehouse.read("inbox")
        .select(*state_cols)
        .join(warehouse.read("retried_inbox_entries"), ENTRY_KEY, "left")
    )


def inbound_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product values overwritten with stale data by a late or redelivered change."""
    return catalogue.stale_overwrites(_read_valid_items(spark, data_dir))


def inbound_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local product edits overwritten by a change from head office."""
    return catalogue.inbound_conflicts(
        read(spark, data_dir, "change_feed"),
        _read_valid_items(spark, data_dir),
        CATALOG,
    )


def inbound_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rollout progress and timing of each change across tills."""
    return catalogue.inbound_rollout(read(spark, data_dir, "inbox"))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tills whose price for a product differs from its most common price."""
    return catalogue.price_drift(
        inbound.get_current_rows(read(spark, data_dir, TARGET.dataset), TARGET)
    )


def sales_before_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each till's sales of a product while a change to that product was pending."""
    inbox, lines, receipts = (
        read(spark, data_dir, name) for name in ("inbox", "ticketlines", "receipts")
    )
    return catalogue.sales_before_update(inbox, lines, receipts, TARGET)
