"""Job that writes results back to the tills: new prices, inbox entries, delivery states and purged sales.

A till keeps recording sales after it was last read, so it is never simply overwritten with its warehouse copy. Only
purged rows are deleted, and only if the till has not modified them since. For products, only the columns that head
office has changed since the last write are updated.

Saved tables: ``till_changes``, committed before any till is modified; ``till_writes``, each till's ``error`` or null
on success; and ``planned_patches`` and ``written_patches``, which track write progress per product.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import Catalog, InboundTarget
from tillwire.operators.id_sets import IdBitmap
from tillwire.operators.inbound import CHANGE_KEY, get_current_rows, upsert_rows
from tillwire.operators.joins import salted_join, skew_safe_join
from tillwire.operators.rows import Tables, filter_entries_with_row_key, union_all
from tillwire.operators.skew import hash_block, number_block
from tillwire.operators.till_changes import (
    TableEdit,
    WriteStep,
    build_table_edits,
    build_purge_changes,
    row_changes,
)
from tillwire.plans.ledgers import last_ids
from tillwire.plans.onboarding import (
    TILL_ERRORS,
    TILLS_PER_COMMIT,
    TillBatch,
    summarize_error,
    open_tills,
)
from tillwire.schemas import ENTRY_KEY, ROW_KEY
from tillwire.session import run_in_parallel
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.tables import is_database
from tillwire.sources.till_databases import (
    LOG_COLUMNS,
    LOG_TABLES,
    TillDatabase,
    is_till_at_locations,
    read_till,
)
from tillwire.sources.till_writers import (
    Merge,
    swap_in_staged_tables,
    merge_into_database,
    replace_tables_in_folder,
)
from tillwire.sources.warehouse import Append, Replace, Upsert, Warehouse, Write

log = logging.getLogger(__name__)

_PURGE_LEDGERS = ("purged_entries", "purged_anchors")


def write_back(warehouse: Warehouse, settings: Settings) -> None:
    """Write pending changes to the tills in till_databases, or resume an interrupted write.

    If writing to a till fails, the error is reported and its changes are retried on the next run.
    """
    spark = warehouse.spark
    tills = settings.till_databases
    for till in tills:
        if not is_database(till.url):
            # An unreachable folder is reported later, when it is opened.
            with suppress(*TILL_ERRORS):
                swap_in_staged_tables(spark, till.url)
    if not warehouse.progress("write_back") and not _plan_write_back(
        warehouse, settings
    ):
        return
    for wave in open_tills(spark, settings, tills, "written"):
        locks_by_url = {till.url: Lock() for till in wave.tables}
        outcomes = run_in_parallel(
            spark,
            partial(_write_to_location, warehouse, settings, wave, locks_by_url),
            wave.tables,
        )
        warehouse.commit(
            Append(
                "till_writes",
                union_all([_get_read_failures(warehouse, wave), *outcomes]),
            )
        )
    warehouse.commit(
        *_clear_written_changes(warehouse, settings.catalog),
        progress={"write_back": False},
    )


def _get_read_failures(warehouse: Warehouse, wave: TillBatch) -> DataFrame:
    failures = [(till.source_id, error) for till, error in wave.errors.items()]
    return warehouse.spark.createDataFrame(
        failures, "source_id bigint, error string"
    ).coalesce(1)


def _plan_write_back(warehouse: Warehouse, settings: Settings) -> bool:
    """Save the planned changes for all readable tills and return whether there are any."""
    is_single_batch = len(settings.till_databases) <= TILLS_PER_COMMIT
    with ScratchDir(warehouse.spark, compact=True) as scratch:
        change_batches = []
        failures = [_get_read_failures(warehouse, TillBatch({}, {}))]
        for wave in open_tills(
            warehouse.spark, settings, settings.till_databases, "compared"
        ):
            failures.append(_get_read_failures(warehouse, wave))
            if wave.tables:
                changes = _build_changes(warehouse, settings, wave)
                change_batches.append(
                    changes if is_single_batch else scratch.keep(changes)
                )
        writes = (
            [Replace("till_changes", union_all(change_batches), by_till=True)]
            if change_batches
            else []
        )
        if (patches := _get_pending_patches(warehouse, settings.catalog)) is not None:
            writes.append(
                Replace(
                    "planned_patches",
                    patches.select(*settings.catalog.inbound.row_key, "seqs"),
                )
            )
        warehouse.commit(
            *writes,
            Replace("till_writes", union_all(failures)),
            progress={"write_back": False},
        )
    # If the run is interrupted here, no till has been modified and the next run plans again.
    if (
        has_changes := bool(change_batches)
        and not warehouse.read("till_changes").isEmpty()
    ):
        warehouse.commit(progress={"write_back": True})
    return has_changes


def _get_pending_patches(warehouse: Warehouse, catalog: Catalog) -> DataFrame | None:
    """Return the patches, excluding values already written. ``seqs`` holds each column's source message ``seq``."""
    if (patches := warehouse.saved("inbound_patches")) is None:
        return None
    seqs = {
        name: F.col(name)["seq"] for name in patches.columns if name.startswith("set_")
    }
    patches = patches.withColumn("seqs", F.array(*seqs.values()))
    if (written := warehouse.saved("written_patches")) is None:
        return patches
    joined = patches.join(
        written.withColumnRenamed("seqs", "written"), catalog.inbound.row_key, "left"
    )
    pending_columns = {
        name: F.when(~seq.eqNullSafe(F.get("written", index)), F.col(name))
        for index, (name, seq) in enumerate(seqs.items())
    }
    return (
        joined.filter("NOT seqs <=> written")
        .withColumns(pending_columns)
        .drop("written")
    )


def _apply_patches(
    till_rows: DataFrame,
    warehouse_rows: DataFrame,
    patches: DataFrame,
    target: InboundTarget,
) -> DataFrame:
    """Upsert ``patches`` into ``till_rows`` and return the changed rows, cast to the schema of ``warehouse_rows``."""
    patched = upsert_rows(
        union_all([warehouse_rows.limit(0), till_rows]),
        patches,
        target,
        changed_only=True,
    )
    return patched.select(
        *(F.col(field.name).cast(field.dataType) for field in warehouse_rows.schema)
    )


def _build_changes(
    warehouse: Warehouse, settings: Settings, wave: TillBatch
) -> DataFrame:
    catalog = settings.catalog
    till_tables = wave.stacked()
    is_in_batch = is_till_at_locations(wave.tables, settings.till_databases)
    target = catalog.inbound
    diff_rows = partial(row_changes, private=catalog.private_columns)

    def read_copy(name: str) -> DataFrame:
        return warehouse.read(name).filter(is_in_batch)

    # Delete an inbox entry only if a redelivery superseded it, never because the warehouse has not ingested it.
    matched_inbox = salted_join(
        till_tables["inbox"],
        read_copy("inbox").select(*CHANGE_KEY).distinct(),
        CHANGE_KEY,
        "id",
        "left_semi",
    )
    matched_outbox, _ = IdBitmap(read_copy("outbox"), ENTRY_KEY).split(
        till_tables["outbox"]
    )
    changes = [
        diff_rows(
            matched_inbox,
            read_copy("inbox"),
            "id",
            LOG_TABLES["inbox"],
            WriteStep.INBOX,
        ),
        diff_rows(
            matched_outbox,
            read_copy("outbox"),
            "id",
            LOG_TABLES["outbox"],
            WriteStep.DELIVERY_STATES,
        ).filter("op = 'U'"),
    ]
    if (
        target.dataset in till_tables
        and (patches := _get_pending_patches(warehouse, catalog)) is not None
    ):
        till_rows, warehouse_rows = (
            get_current_rows(df, target)
            for df in (till_tables[target.dataset], read_copy(target.dataset))
        )
        before = till_rows.join(patches, target.row_key, "left_semi")
        after = _apply_patches(till_rows, warehouse_rows, patches, target)
        changes.append(
            diff_rows(
                before, after, target.key.lower(), target.name, WriteStep.INBOUND_ROWS
            )
        )
    if "purged_entries" in warehouse.saved_tables:
        with_last_id = skew_safe_join(
            till_tables["outbox"],
            last_ids(warehouse),
            ["source_id"],
            number_block("id"),
        )
        modified_keys = (
            filter_entries_with_row_key(with_last_id.filter("id > last_id"), catalog)
            .select(*ROW_KEY)
            .distinct()
        )
        warehouse_tables = {name: read_copy(name) for name in catalog.business_datasets}
        changes.append(
            build_purge_changes(
                *map(read_copy, _PURGE_LEDGERS),
                till_tables,
                warehouse_tables,
                modified_keys,
                catalog,
            )
        )
    return union_all(changes)


def _write_to_location(
    warehouse: Warehouse,
    settings: Settings,
    wave: TillBatch,
    turns: dict,
    till: TillDatabase,
) -> DataFrame:
    """Apply the pending changes at one location and return each till's outcome.

    ``turns`` maps each URL to a lock, which serializes writes for tills that share a folder.
    """
    changes = warehouse.read("till_changes", till.source_id).filter(
        is_till_at_locations([till], settings.till_databases)
    )
    processed_tills = warehouse.read("till_writes").select("source_id").distinct()
    pending = skew_safe_join(
        changes, processed_tills, ["source_id"], hash_block("key1"), "left_anti"
    )
    error = None
    try:
        with turns[till.url]:
            _apply_edits(
                warehouse,
                settings,
                till,
                build_table_edits(
                    pending,
                    _get_writable_schemas(warehouse, wave.tables[till]),
                    settings.catalog,
                ),
            )
    except TILL_ERRORS as exc:
        error = summarize_error(exc)
        log.warning("till %s is not written: %s", till.source_id, error)
    return pending.select(
        "source_id", F.lit(error).cast("string").alias("error")
    ).distinct()


def _get_writable_schemas(
    warehouse: Warehouse, till_tables: Tables
) -> dict[str, StructType]:
    """Return a till's table schemas, excluding columns added since the tables were copied to the warehouse."""
    warehouse_tables = warehouse.read_all(list(filter(warehouse.has, till_tables)))
    return {
        name: StructType([f for f in till_tables[name].schema if f.name in df.columns])
        for name, df in warehouse_tables.items()
    }


def _apply_edits(
    warehouse: Warehouse, settings: Settings, till: TillDatabase, edits: list[TableEdit]
) -> None:
    if edits and is_database(till.url):
        merges = [_as_merge(edit, settings.catalog) for edit in edits]
        merge_into_database(warehouse.spark, till.url, merges, settings.source_options)
    elif edits:
        till_tables = read_till(
            warehouse.spark, till, settings.catalog, settings.source_options
        )
        edited = {}
        for edit in edits:
            # Popping and reinserting moves a re-edited table to the end, so the outbox is swapped in last.
            edited[edit.dataset] = edit.applied_to(
                edited.pop(edit.dataset, till_tables[edit.dataset])
            )
        replace_tables_in_folder(warehouse.spark, till.url, edited)


def _as_merge(edit: TableEdit, catalog: Catalog) -> Merge:
    """Convert an edit to a ``Merge`` for the till's database schema, which lacks the warehouse's metadata columns."""
    column_map = {
        name: name
        for name in edit.rows.columns
        if name not in ("source_id", catalog.inbound.current_flag)
    }
    if edit.dataset in LOG_TABLES:
        column_map |= {
            name: column for column, name in LOG_COLUMNS.items() if name in column_map
        }
    elif "row_key" in column_map:
        column_map = {"row_key": catalog.table(edit.table).keys[0]}
    rows = edit.rows.select(
        *(F.col(name).alias(column.upper()) for name, column in column_map.items())
    )
    keys = [column_map[key].upper() for key in edit.keys if key in column_map]
    return Merge(
        edit.table,
        keys,
        rows,
        edit.deletes,
        inserts=not edit.deletes and edit.dataset != "outbox",
    )


def _clear_written_changes(warehouse: Warehouse, catalog: Catalog) -> list[Write]:
    """Return the writes that clear successfully written changes. Changes that arrived after planning stay pending."""
    outcomes = warehouse.read("till_writes").distinct()
    written_tills = outcomes.filter("error IS NULL").select("source_id")

    def read_for_written_tills(name: str) -> DataFrame:
        df = warehouse.read(name)
        return skew_safe_join(
            df, written_tills, ["source_id"], hash_block(*df.columns[1:3])
        )

    writes: list[Write] = [Replace("till_writes", outcomes)]
    if "planned_patches" in warehouse.saved_tables:
        writes.append(
            Upsert(
                "written_patches",
                read_for_written_tills("planned_patches"),
                catalog.inbound.row_key,
            )
        )
    if "purged_entries" in warehouse.saved_tables:
        deletes = read_for_written_tills("till_changes").filter(
            F.col("step") == WriteStep.PURGED_ENTRIES.value
        )
        deleted_ids = IdBitmap(
            deletes.selectExpr("source_id", "try_cast(key1 AS bigint) AS id"), ENTRY_KEY
        )
        writes += [
            Replace(name, deleted_ids.drop(warehouse.read(name)))
            for name in _PURGE_LEDGERS
        ]
    return writes
