"""Jobs that add entries to the outbox.

Output tables: ``outbox``; ``last_ids``, the last id issued per till; ``captured_changes``, the id
assigned to each change; and ``quarantined_changes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog, ParentLink
from tillwire.operators import capture
from tillwire.operators.feed import is_echo, is_tracked, validate_changes
from tillwire.operators.joins import JoinProbe
from tillwire.plans.ledgers import last_ids, record_last_ids, filter_unprocessed_events
from tillwire.plans.parking import read_outbox_with_parked
from tillwire.plans.rereading import reread_rows, list_copied_tables, update_copies
from tillwire.schemas import ENTRY_HEADER, EVENT_KEY, OUTBOX_COLUMNS
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir, checkpoint
from tillwire.sources.warehouse import Append, Warehouse, Write


def _append_entries(warehouse: Warehouse, entries: DataFrame) -> list[Write]:
    return [
        *warehouse.adopt("outbox", by_till=True),
        Append("outbox", entries.select(*OUTBOX_COLUMNS)),
        record_last_ids(warehouse, entries),
    ]


def prepare_capture(
    warehouse: Warehouse, feed: DataFrame, catalog: Catalog, scratch: ScratchDir
) -> tuple[DataFrame, list[Write]]:
    """Return the outbox entries for the unprocessed changes in ``feed``, and the writes that persist them.

    Invalid changes to tracked tables are quarantined with their row images and a ``reason``. If a purge or staging has
    saved a copy of a business table, the rows the entries reference are reloaded from the source in the same commit.
    """
    unprocessed = filter_unprocessed_events(
        feed.filter(is_tracked(catalog)),
        warehouse,
        "captured_changes",
        "quarantined_changes",
    )
    validated = validate_changes(unprocessed, catalog).withColumnRenamed(
        "fault", "reason"
    )
    is_invalid = F.isnotnull("reason")
    pruned = (
        validated.filter(is_invalid | ~is_echo(catalog))
        .withColumns(
            {name: F.when(is_invalid, F.col(name)) for name in ("old_row", "new_row")}
        )
        .drop("image")
    )
    deduplicated = scratch.keep(pruned.distinct())
    changes = capture.with_entry_header(
        deduplicated.filter(~is_invalid), catalog, F.col("changed_at")
    )
    last_issued_ids = last_ids(
        warehouse, only=JoinProbe(deduplicated, EVENT_KEY).of_its_tills
    )
    entries = scratch.keep(
        capture.create_outbox_entries(
            changes.select(*EVENT_KEY, *ENTRY_HEADER), last_issued_ids
        )
    )
    source_tables = warehouse.source.read_all(list_copied_tables(warehouse, catalog))
    return entries, [
        *_append_entries(warehouse, entries),
        *update_copies(
            warehouse, reread_rows(entries, source_tables, catalog, scratch), catalog
        ),
        Append("captured_changes", entries.select(*EVENT_KEY, "id"), by_till=True),
        Append(
            "quarantined_changes",
            deduplicated.filter(is_invalid).select(*feed.columns, "reason"),
            by_till=True,
        ),
    ]


def capture_feed(warehouse: Warehouse, settings: Settings) -> None:
    """Append the change feed to the outbox in commit order, skipping changes processed by earlier runs."""
    with ScratchDir(warehouse.spark, compact=True) as scratch:
        _, writes = prepare_capture(
            warehouse, warehouse.read("change_feed"), settings.catalog, scratch
        )
        warehouse.commit(*writes)


def _enqueue(warehouse: Warehouse, keys: DataFrame, settings: Settings) -> DataFrame:
    with ScratchDir(warehouse.spark) as scratch:
        backfill_entries = capture.backfill_outbox(
            scratch.keep(keys), last_ids(warehouse), settings.catalog, settings.now
        )
        entries = checkpoint(backfill_entries)
    warehouse.commit(*_append_entries(warehouse, entries))
    return entries


def backfill(
    warehouse: Warehouse,
    settings: Settings,
    table: str,
    condition: Column | str,
    parent: ParentLink | None = None,
) -> DataFrame:
    """Enqueue the rows of ``table`` that match ``condition`` and whose ``parent`` exists; return the new entries.

    Not idempotent: rows are enqueued even if they were sent before, so every call adds them again.
    """
    catalog = settings.catalog
    datasets = {
        catalog.table(name).dataset
        for name in (table, parent.table if parent else table)
    }
    keys = capture.find_matching_keys(
        warehouse.read_all(sorted(datasets)), catalog, table, condition, parent
    )
    return _enqueue(warehouse, keys, settings)


def enqueue_unlogged(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Enqueue every row that was never logged, e.g. after installing change capture; return the new entries."""
    tables = warehouse.read_all(settings.catalog.datasets)
    keys = capture.find_unlogged_keys(
        tables,
        read_outbox_with_parked(warehouse),
        warehouse.read("change_feed"),
        settings.catalog,
    )
    return _enqueue(warehouse, keys, settings)
