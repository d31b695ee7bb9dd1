"""Queries for purging delivered sales from the tills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwire.operators import retention
from tillwire.operators.rows import with_row_found
from tillwire.plans.purge import (
    count_removed,
    find_expired_anchors,
    plan_purge,
    purge,
    get_datasets_to_purge,
    save_plan,
)
from tillwire.queries.common import CATALOG, NOW, SETTINGS, fresh_warehouse, read
from tillwire.schemas import ENTRY_KEY, OUTBOX_COLUMNS
from tillwire.sources.warehouse import Replace

RETENTION_CHOICES = (7, 30, 100)


def purge_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered payment inserts old enough to make their sale eligible for purging."""
    anchors = find_expired_anchors(fresh_warehouse(spark, data_dir), SETTINGS)
    return anchors.selectExpr(*ENTRY_KEY, "key1_val AS payment", "updated_at")


def purge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry to purge, with the anchor that makes it eligible and its deletion order."""
    warehouse = fresh_warehouse(spark, data_dir)
    return retention.purge_plan(
        warehouse.read("outbox"), find_expired_anchors(warehouse, SETTINGS)
    )


def purge_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the purged outbox without saving it."""
    warehouse = fresh_warehouse(spark, data_dir)
    return retention.purge_outbox(
        warehouse.read("outbox"), plan_purge(warehouse, SETTINGS)
    )


def purge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge and save the tracked tables, then return the deleted rows."""
    warehouse = fresh_warehouse(spark, data_dir)
    save_plan(warehouse, plan_purge(warehouse, SETTINGS))
    plan = warehouse.read("purge_plan")
    tables = warehouse.read_all(CATALOG.datasets)
    warehouse.commit(
        *(
            Replace(name, retention.purge_rows(df, name, plan, CATALOG))
            for name, df in tables.items()
        )
    )
    return retention.get_rows_to_purge(plan, warehouse.read("outbox"), tables, CATALOG)


def purge_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade receipt deletes to the tax lines, then save and return the remaining lines."""
    warehouse = fresh_warehouse(spark, data_dir)
    taxlines = warehouse.read("taxlines")
    plan = plan_purge(warehouse, SETTINGS)
    warehouse.commit(
        Replace(
            "taxlines", retention.purge_children(taxlines, "taxlines", plan, CATALOG)
        )
    )
    return warehouse.read("taxlines")


def purge_keep_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a purge plan that excludes rows with undelivered changes, and flag the excluded entries."""
    warehouse = fresh_warehouse(spark, data_dir)
    plan = plan_purge(warehouse, SETTINGS)
    warehouse.commit(
        Replace(
            "marked_plan",
            retention.flag_pending_dependencies(
                plan, warehouse.read("outbox"), CATALOG
            ),
        )
    )
    flagged_plan = warehouse.read("marked_plan")
    save_plan(
        warehouse,
        flagged_plan.filter("NOT spared").select(*plan.columns),
        keep_pending=True,
    )
    return flagged_plan.select(*ENTRY_KEY, "table_name", "spared", "pending_id")


def purge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that would be orphans after a purge, flagging those orphaned by the purge itself."""
    warehouse = fresh_warehouse(spark, data_dir)
    return retention.purge_orphans(
        plan_purge(warehouse, SETTINGS), warehouse.read_all(CATALOG.datasets), CATALOG
    )


def retention_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what each till would purge and retain with retention periods of 7, 30 and 100 days."""
    tables = {"payments": read(spark, data_dir, "payments")}
    return retention.compare_retention(
        read(spark, data_dir, "outbox"), tables, CATALOG, NOW, RETENTION_CHOICES
    )


def purge_applied_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the purge and return before and after row counts per table and till."""
    warehouse = fresh_warehouse(spark, data_dir)
    datasets = get_datasets_to_purge(CATALOG)
    tables_before = warehouse.read_all(datasets)
    purge(warehouse, SETTINGS)
    return count_removed(tables_before, warehouse.read_all(datasets))


def purge_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a purge after the payments step, resume it from the saved state, and return the outbox."""
    warehouse = fresh_warehouse(spark, data_dir)
    purge(warehouse, SETTINGS, stop_after="payments")
    reopened = warehouse.reopen()
    purge(reopened, SETTINGS)
    entries = with_row_found(
        reopened.read("outbox"), reopened.read_all(CATALOG.datasets), CATALOG
    )
    return entries.select(*OUTBOX_COLUMNS, "row_found")
