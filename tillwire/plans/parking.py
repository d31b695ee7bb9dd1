"""Jobs that unblock a queue by parking stuck entries, and requeue them later. Saved table: ``parked_entries``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.functions.states import is_pending
from tillwire.operators.queues import flag_blocked_by_parked, find_blocking_entries
from tillwire.plans.ledgers import last_ids
from tillwire.schemas import ENTRY_KEY, OUTBOX_COLUMNS
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import (
    TOMBSTONE_COLUMN,
    Append,
    Replace,
    Upsert,
    Warehouse,
)


def read_outbox_with_parked(warehouse: Warehouse) -> DataFrame:
    """Union the outbox with the parked entries, which are undelivered and so still need their rows."""
    outbox = warehouse.read("outbox")
    parked = warehouse.saved("parked_entries")
    return outbox if parked is None else outbox.unionByName(parked.drop("stuck_id"))


def get_sendable_entries(warehouse: Warehouse, catalog: Catalog) -> DataFrame:
    """Return pending entries not blocked by a parked entry for the same row. The rest wait for ``unpark_entries``."""
    pending = warehouse.read("outbox").filter(is_pending())
    parked = warehouse.saved("parked_entries")
    return (
        pending
        if parked is None
        else flag_blocked_by_parked(pending, parked, catalog)
        .filter("NOT held")
        .drop("held")
    )


def park_stuck_entries(warehouse: Warehouse, settings: Settings) -> None:
    """Move entries that the service repeatedly rejects, and later entries for the same rows, out of the outbox.

    Subsequent calls also park any new entries for those rows, which must not be delivered before the parked ones.
    """
    blocking = find_blocking_entries(
        read_outbox_with_parked(warehouse), settings.catalog, settings.failure_limit
    )
    if (already_parked := warehouse.saved("parked_entries")) is not None:
        blocking = blocking.join(already_parked, ENTRY_KEY, "left_anti")
    with ScratchDir(warehouse.spark) as scratch:
        parked = scratch.keep(blocking)
        warehouse.commit(
            Append("parked_entries", parked),
            *warehouse.adopt("outbox", by_till=True),
            Upsert(
                "outbox",
                parked.select(*ENTRY_KEY, F.lit(True).alias(TOMBSTONE_COLUMN)),
                ENTRY_KEY,
            ),
            Replace("last_ids", last_ids(warehouse)),
        )


def unpark_entries(warehouse: Warehouse, settings: Settings) -> None:
    """Requeue all parked entries with their original ids. Run this once the cause of their rejection is fixed."""
    if (parked := warehouse.saved("parked_entries")) is not None:
        requeue_write = Upsert("outbox", parked.select(*OUTBOX_COLUMNS), ENTRY_KEY)
        warehouse.commit(requeue_write, Replace("parked_entries", parked.limit(0)))
