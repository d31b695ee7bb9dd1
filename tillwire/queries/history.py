"""Queries that derive the history of the tills' tables from the change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.catalog import PAYMENTS
from tillwire.operators import replica
from tillwire.operators.rows import union_all
from tillwire.plans.replica import merge_into_replica
from tillwire.queries.common import CATALOG, fresh_warehouse, read, tracked_tables
from tillwire.reports import quality
from tillwire.sources.warehouse import Replace
from tillwire.streaming.replay import assign_batches

RESTORE_POINT = datetime(2024, 3, 25)
MERGE_BATCHES = 3


def replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into an empty central replica in out-of-order batches, and return the replica."""
    warehouse = fresh_warehouse(spark, data_dir)
    feed = assign_batches(warehouse.read("change_feed"), MERGE_BATCHES)
    for batch_id in range(MERGE_BATCHES):
        merge_into_replica(
            warehouse, feed.filter(F.col("batch") == batch_id).drop("batch"), CATALOG
        )
    return warehouse.read("replica")


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every version of every changed row, with its validity interval."""
    warehouse = fresh_warehouse(spark, data_dir)
    warehouse.commit(
        Replace(
            "row_history", replica.row_history(warehouse.read("change_feed"), CATALOG)
        )
    )
    return warehouse.read("row_history")


def payments_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a snapshot of the payments as of the restore point."""
    warehouse = fresh_warehouse(spark, data_dir)
    payments = warehouse.read("payments")
    feed = warehouse.read("change_feed")
    restored = replica.table_as_of(payments, feed, CATALOG, PAYMENTS, RESTORE_POINT)
    warehouse.commit(Replace("restored_payments", restored))
    return warehouse.read("restored_payments")


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that do not match their latest change in the feed."""
    return replica.reconcile_feed(
        read(spark, data_dir, "change_feed"), tracked_tables(spark, data_dir), CATALOG
    )


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each of a row's previous keys to its latest key."""
    return replica.key_lineage(read(spark, data_dir, "change_feed"), CATALOG)


def column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level audit trail of updates: who made each change, and the old and new values."""
    return quality.column_changes(read(spark, data_dir, "change_feed"), CATALOG)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns observed in the feed for each table, and the number of tills missing each column."""
    return quality.schema_drift(read(spark, data_dir, "change_feed"))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each till's outbox IDs and feed sequence numbers, which indicate purged or lost changes."""
    columns_by_dataset = {
        "outbox": ("id", "created_at"),
        "change_feed": ("seq", "changed_at"),
    }
    return union_all(
        quality.find_sequence_gaps(read(spark, data_dir, name), *columns).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, columns in columns_by_dataset.items()
    )
