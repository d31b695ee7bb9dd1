"""Job that deletes delivered sales after the retention period.

Deleting the payments removes the anchors that the plan is derived from. The plan is therefore saved first, each
table is committed with a progress marker, and the outbox is purged last. Rerunning an interrupted purge resumes
it from any point, and commands and streams do so before making any changes.

Saved tables: every purged table, ``purge_plan``, ``purged_rowless_entries`` and ``last_ids``. For tills with their
own database, ``purged_entries`` and ``purged_anchors`` hold the deletes that are still to be written back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.functions.states import is_applied
from tillwire.operators import retention
from tillwire.operators.id_sets import IdBitmap
from tillwire.operators.rows import union_all, with_row_key
from tillwire.plans.ledgers import last_ids
from tillwire.plans.parking import read_outbox_with_parked
from tillwire.schemas import ENTRY_KEY
from tillwire.session import run_in_parallel
from tillwire.settings import Settings
from tillwire.sources.scratch import checkpoint
from tillwire.sources.warehouse import Append, Replace, Warehouse, Write


def get_datasets_to_purge(catalog: Catalog) -> list[str]:
    """Return the tables that a purge rewrites: children before their parents, and the outbox last."""
    return list(
        dict.fromkeys([*catalog.child_datasets, *reversed(catalog.datasets), "outbox"])
    )


def find_expired_anchors(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the closing entries of sales that are past the retention period."""
    catalog = settings.catalog
    closing_tables = warehouse.read_all([catalog.table(catalog.closing_table).dataset])
    cutoff = retention.get_cutoff_date(settings.now, settings.retention_days)
    return retention.find_purge_anchors(
        warehouse.read("outbox"), closing_tables, catalog, cutoff
    )


def plan_purge(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the entries that a purge would delete now, with the rows they reference."""
    return retention.get_purgeable_entries(
        warehouse.read("outbox"),
        find_expired_anchors(warehouse, settings),
        settings.catalog,
    )


def save_plan(
    warehouse: Warehouse, plan: DataFrame, *writes: Write, keep_pending: bool = False
) -> None:
    """Save ``plan`` for the next ``purge`` call to execute."""
    if warehouse.progress("purge") is not None:
        raise RuntimeError(
            "an earlier purge is unfinished; run it to its end before planning another"
        )
    progress = {"purge": warehouse.version + 1, "purge keeps pending": keep_pending}
    warehouse.commit(Replace("purge_plan", plan), *writes, progress=progress)


def _exclude_pending_rows(
    warehouse: Warehouse, plan: DataFrame, catalog: Catalog
) -> DataFrame:
    return (
        retention.flag_pending_dependencies(
            plan, read_outbox_with_parked(warehouse), catalog
        )
        .filter("NOT spared")
        .select(*plan.columns)
    )


def _append_for_write_back(settings: Settings, name: str, df: DataFrame) -> list[Write]:
    return [Append(name, df)] if settings.till_databases else []


def _start_purge(warehouse: Warehouse, settings: Settings, keep_pending: bool) -> None:
    anchors = find_expired_anchors(warehouse, settings).select(*ENTRY_KEY)
    anchors = checkpoint(anchors) if settings.till_databases else anchors
    plan = retention.get_purgeable_entries(
        warehouse.read("outbox"), anchors, settings.catalog
    )
    plan = (
        _exclude_pending_rows(warehouse, plan, settings.catalog)
        if keep_pending
        else plan
    )
    anchor_writes = _append_for_write_back(settings, "purged_anchors", anchors)
    save_plan(warehouse, plan, *anchor_writes, keep_pending=keep_pending)


def _resume_purge(warehouse: Warehouse, settings: Settings, keep_pending: bool) -> None:
    """Drop entries that are no longer purgeable from the saved plan, as a reply may have reopened them since."""
    plan = IdBitmap(warehouse.read("outbox").filter(is_applied()), ENTRY_KEY).keep(
        warehouse.read("purge_plan")
    )
    if keep_pending or warehouse.progress("purge keeps pending"):
        plan = _exclude_pending_rows(warehouse, plan, settings.catalog)
    warehouse.commit(Replace("purge_plan", plan))


def finish_purge(warehouse: Warehouse, settings: Settings) -> None:
    """Complete any interrupted purge, so that other jobs never see partially purged tables."""
    if warehouse.progress("purge") is not None:
        purge(warehouse, settings)


def purge(
    warehouse: Warehouse,
    settings: Settings,
    keep_pending: bool = False,
    stop_after: str | None = None,
) -> None:
    """Resume the saved purge if there is one; otherwise plan and execute a new one.

    Args:
        keep_pending: retain the rows that an undelivered entry still needs.
        stop_after: stop after this table, for maintenance windows that are too short for a full purge.
    """
    catalog = settings.catalog
    datasets = get_datasets_to_purge(catalog)
    if stop_after is not None:
        datasets = datasets[: datasets.index(stop_after) + 1]
    (_start_purge if warehouse.progress("purge") is None else _resume_purge)(
        warehouse, settings, keep_pending
    )
    plan = warehouse.read("purge_plan")
    plan_version = warehouse.progress("purge")

    def purge_table(name: str) -> None:
        remaining = retention.purge_children(warehouse.read(name), name, plan, catalog)
        remaining = retention.purge_rows(remaining, name, plan, catalog)
        warehouse.commit(
            Replace(name, remaining), progress={f"purge {name}": plan_version}
        )

    if plan.isEmpty():
        warehouse.commit(progress={"purge": None})
        return
    to_purge = [
        name
        for name in datasets
        if name != "outbox" and warehouse.progress(f"purge {name}") != plan_version
    ]
    run_in_parallel(warehouse.spark, purge_table, to_purge)
    if "outbox" in datasets:
        outbox = warehouse.read("outbox")
        rowless_entries = (
            with_row_key(outbox, catalog).filter("key2 IS NULL").select(*outbox.columns)
        )
        warehouse.commit(
            Replace("outbox", retention.purge_outbox(outbox, plan), by_till=True),
            Replace("last_ids", last_ids(warehouse)),
            Append(
                "purged_rowless_entries",
                rowless_entries.join(
                    plan.filter("key2 IS NULL"), ENTRY_KEY, "left_semi"
                ),
            ),
            *_append_for_write_back(settings, "purged_entries", plan),
            progress={"purge": None},
        )


def count_removed(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row counts per table and till before and after a purge, computed from the tables themselves."""
    tagged_rows = union_all(
        table.select(
            F.lit(name).alias("dataset"), "source_id", F.lit(is_after).alias("remains")
        )
        for is_after, tables in ((False, before), (True, after))
        for name, table in tables.items()
    )
    count_before = F.count_if(~F.col("remains"))
    count_after = F.count_if("remains")
    return tagged_rows.groupBy("dataset", "source_id").agg(
        count_before.alias("rows_before"),
        (count_before - count_after).alias("rows_removed"),
        count_after.alias("rows_after"),
    )
