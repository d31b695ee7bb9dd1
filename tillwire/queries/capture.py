"""Change data capture queries: how changes and existing rows become outbox entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.catalog import PAYMENTS, TICKET_LINES, TICKETS
from tillwire.operators import capture, feed
from tillwire.plans.capture import backfill, capture_feed, enqueue_unlogged
from tillwire.queries.common import (
    CATALOG,
    NOW,
    SETTINGS,
    fresh_warehouse,
    read,
    tracked_tables,
)
from tillwire.reports import quality
from tillwire.schemas import ENTRY_KEY, OUTBOX_COLUMNS, ROW_KEY
from tillwire.sources.scratch import checkpoint
from tillwire.sources.warehouse import Replace

BACKFILL_ABOVE_TICKET = 60_000


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured changes for the ticket lines table, with their two-column composite keys."""
    return capture.capture_changes(
        read(spark, data_dir, "change_feed"), CATALOG, TICKET_LINES
    )


def suppress_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated change feed, excluding the sync account's own writes."""
    return feed.suppress_echo(read(spark, data_dir, "change_feed"), CATALOG).distinct()


def capture_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured changes for all tracked tables as one log, before IDs are assigned."""
    return capture.capture_tables(read(spark, data_dir, "change_feed"), CATALOG)


def append_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the outbox after capture without saving it."""
    return capture.append_outbox(
        read(spark, data_dir, "outbox"), capture_tables(spark, data_dir)
    )


def capture_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture job and return the saved outbox: the existing entries plus one new entry per change."""
    warehouse = fresh_warehouse(spark, data_dir)
    capture_feed(warehouse, SETTINGS)
    return warehouse.read("outbox")


def capture_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the two product snapshots. Products have no change feed."""
    products = read(spark, data_dir, "products")
    before, after = (
        products.filter(predicate).drop("is_current")
        for predicate in ("NOT is_current", "is_current")
    )
    return capture.capture_snapshot_diff(before, after, ["source_id", "id"])


def backfill_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the outbox entries that a backfill of all payments with a receipt would add."""
    tables = tracked_tables(spark, data_dir)
    receipt = CATALOG.table(PAYMENTS).parent
    keys = checkpoint(
        capture.find_matching_keys(tables, CATALOG, PAYMENTS, "true", receipt)
    )
    last_ids = capture.get_last_issued_ids(read(spark, data_dir, "outbox"))
    return capture.backfill_outbox(keys, last_ids, CATALOG, NOW).select(*OUTBOX_COLUMNS)


def backfill_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the tickets above ``BACKFILL_ABOVE_TICKET`` that have a receipt, and return their new entries."""
    predicate = F.col("ticketid") > BACKFILL_ABOVE_TICKET
    receipt = CATALOG.table(TICKETS).parent
    return backfill(
        fresh_warehouse(spark, data_dir), SETTINGS, TICKETS, predicate, receipt
    ).select(*OUTBOX_COLUMNS)


def enqueue_unlogged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue every row that was never logged, parents first, and return the ID assigned to each."""
    return enqueue_unlogged(fresh_warehouse(spark, data_dir), SETTINGS).select(
        *ROW_KEY, "load_step", "id"
    )


def screen_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture outcome and its reason for each change in the feed."""
    return quality.feed_verdicts(read(spark, data_dir, "change_feed"), CATALOG)


def capture_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that changed a row's key, which leaves the old row orphaned in the service."""
    changes = read(spark, data_dir, "change_feed")
    outbox = read(spark, data_dir, "outbox")
    return quality.audit_key_changes(
        changes, outbox, tracked_tables(spark, data_dir), CATALOG
    )


def validate_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the outbox entries that fail validation, and return one row per entry and violated rule."""
    warehouse = fresh_warehouse(spark, data_dir)
    warehouse.commit(
        Replace(
            "quarantined_entries",
            quality.faulty_entries(warehouse.read("outbox"), CATALOG),
        )
    )
    problem = F.explode("problems").alias("problem")
    return warehouse.read("quarantined_entries").select(
        *ENTRY_KEY, problem, "table_name", "status"
    )
