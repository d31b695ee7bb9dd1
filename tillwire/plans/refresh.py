"""Job that incrementally loads onboarded tills, so that their new sales, corrections and deletes reach the service.

Each till's own outbox serves as its change log. Entries past the last seen id are appended with their original ids,
and each row they reference is reloaded or deleted. Saved entries keep their state, and purged ones are not restored.

Saved tables: ``outbox``, every business table, ``last_ids``, ``last_seen_ids``, ``outbound_requests`` and
``colliding_tills``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.functions.states import is_unsent
from tillwire.operators.capture import get_last_issued_ids
from tillwire.operators.joins import skew_safe_join
from tillwire.operators.requests import build_store_requests
from tillwire.operators.rows import hydrate_changes, union_all
from tillwire.operators.skew import number_block
from tillwire.operators.tills import named_tills, with_till_identity
from tillwire.plans.ledgers import last_ids, record_last_ids
from tillwire.plans.onboarding import TillBatch, onboard_tills, open_tills
from tillwire.plans.rereading import reread_rows, update_copies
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


def refresh_tills(warehouse: Warehouse, settings: Settings) -> None:
    """Load new changes from the tills in till_databases, and onboard any new tills.

    Tills may stay open during the refresh. A till for which capture or a backfill has issued ids in the warehouse is
    skipped and listed in ``colliding_tills``, since its own next ids would collide with those.
    """
    onboard_tills(warehouse, settings)
    if (last_seen := warehouse.saved("last_seen_ids")) is None:
        return
    with ScratchDir(warehouse.spark) as scratch:
        last_issued = last_ids(warehouse).withColumnRenamed("last_id", "last_issued_id")
        watermarks = scratch.keep(last_seen.join(last_issued, "source_id", "left"))
        is_in_sync = F.expr("last_id <=> last_issued_id")
        if not watermarks.filter(~is_in_sync).isEmpty():
            warehouse.commit(Replace("colliding_tills", watermarks.filter(~is_in_sync)))
        for batch in open_tills(
            warehouse.spark, settings, settings.till_databases, "refreshed"
        ):
            if batch.tables:
                _add_entries(
                    warehouse,
                    settings,
                    batch,
                    _read_new_entries(batch, watermarks.filter(is_in_sync)),
                )


def _read_new_entries(batch: TillBatch, watermarks: DataFrame) -> DataFrame:
    """Read the entries past each till's ``last_id``. The predicate is pushed down for single-till locations."""
    batch_watermarks = watermarks.filter(
        F.col("source_id").isin([till.source_id for till in batch.tables])
    ).dropna()
    predicates = {
        row.source_id: f"id > {row.last_id}" for row in batch_watermarks.collect()
    }
    outbox = union_all(
        tables["outbox"].filter(predicates.get(till.source_id, "true"))
        for till, tables in batch.tables.items()
    )
    joined = skew_safe_join(outbox, watermarks, ["source_id"], number_block("id"))
    return joined.filter("last_id IS NULL OR id > last_id").select(*OUTBOX_COLUMNS)


def _add_entries(
    warehouse: Warehouse, settings: Settings, batch: TillBatch, new_entries: DataFrame
) -> None:
    catalog = settings.catalog
    tables = batch.stacked()
    with ScratchDir(warehouse.spark, compact=True) as scratch:
        # Read the entries before the rows, so that no row is older than an entry that references it.
        entries = scratch.keep(new_entries)
        if entries.isEmpty():
            return
        updates = reread_rows(
            entries,
            {name: tables[name] for name in catalog.business_datasets},
            catalog,
            scratch,
        )
        current_rows = {
            name: df.filter(F.isnull(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            for name, df in updates.items()
        }
        unsent_entries = with_till_identity(
            entries.filter(is_unsent()), named_tills(warehouse.read("tills"), catalog)
        )
        hydrated = hydrate_changes(
            unsent_entries, current_rows, catalog, arrange=_repartition_by_entry_key
        )
        warehouse.commit(
            Append("outbox", entries),
            *update_copies(warehouse, updates, catalog),
            record_last_ids(warehouse, entries),
            Upsert("last_seen_ids", get_last_issued_ids(entries), ["source_id"]),
            Append(
                "outbound_requests",
                build_store_requests(hydrated).select(*ENTRY_KEY, "request"),
                by_till=True,
            ),
        )


def _repartition_by_entry_key(entries: DataFrame) -> DataFrame:
    return entries.repartitionByRange(*ENTRY_KEY)
