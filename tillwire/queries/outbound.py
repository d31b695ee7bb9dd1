"""Queries for the tills' outbound queues and the requests built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.payloads import map_payload
from tillwire.functions.states import is_unapplied, is_unsent
from tillwire.operators import queues, requests, rows
from tillwire.operators.tills import named_tills, with_till_identity
from tillwire.plans import export
from tillwire.queries.common import (
    CATALOG,
    NOW,
    SETTINGS,
    fresh_warehouse,
    read,
    tracked_tables,
)
from tillwire.reports import backlog
from tillwire.schemas import ENTRY_KEY


def _read_named_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_tills(read(spark, data_dir, "tills"), CATALOG)


def next_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries for each till's next store phase, limited by the request budget."""
    return queues.next_unsent(read(spark, data_dir, "outbox"), SETTINGS.request_budget)


def next_unapplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries for each till's next apply phase, limited by the request budget."""
    return queues.next_unapplied(
        read(spark, data_dir, "outbox"), SETTINGS.request_budget
    )


def queue_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head entry and depth of each till's store and apply queues."""
    return backlog.queue_heads(
        read(spark, data_dir, "outbox"), NOW, SETTINGS.failure_limit
    )


def hydrate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each outbox entry with the current version of the row it references."""
    hydrated = rows.hydrate_changes(
        read(spark, data_dir, "outbox"), tracked_tables(spark, data_dir), CATALOG
    )
    return hydrated.select(*ENTRY_KEY, "table_name", "op", "lookup", "payload")


def deliverable_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsent entries that precede each till's first entry with a missing source row."""
    return queues.get_deliverable_prefix(
        read(spark, data_dir, "outbox"), tracked_tables(spark, data_dir), CATALOG
    )


def compact_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the unsent backlog into one net change per row."""
    return queues.compact_unsent(read(spark, data_dir, "outbox"), CATALOG)


def build_poll_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each named till's poll request for inbound changes."""
    return requests.build_control_requests(_read_named_tills(spark, data_dir), "poll")


def build_store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store request for every unsent entry of a named till."""
    unsent = with_till_identity(
        read(spark, data_dir, "outbox").filter(is_unsent()),
        _read_named_tills(spark, data_dir),
    )
    hydrated = rows.hydrate_changes(unsent, tracked_tables(spark, data_dir), CATALOG)
    return requests.build_store_requests(hydrated).select(*ENTRY_KEY, "request")


def build_control_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an apply request for every stored but unapplied entry of a named till."""
    stored = with_till_identity(
        read(spark, data_dir, "outbox").filter(is_unapplied()),
        _read_named_tills(spark, data_dir),
    )
    return requests.build_control_requests(stored, "apply").select(
        *ENTRY_KEY, "request"
    )


def export_store_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each named till's next store requests to files and return the parsed contents."""
    warehouse = fresh_warehouse(spark, data_dir)
    export.export_store_requests(warehouse, SETTINGS)
    parsed_requests = requests.parse_requests(warehouse.read("store_requests"))
    indexed = parsed_requests.join(warehouse.read("store_requests_index"), ENTRY_KEY)
    return indexed.select(
        *ENTRY_KEY,
        "position",
        "row_found",
        map_payload(F.col("values")).alias("payload"),
        "request",
    )


def export_apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each named till's next apply requests to files and return the parsed contents."""
    warehouse = fresh_warehouse(spark, data_dir)
    export.export_apply_requests(warehouse, SETTINGS)
    parsed_requests = requests.parse_requests(warehouse.read("apply_requests"))
    indexed = parsed_requests.join(warehouse.read("apply_requests_index"), ENTRY_KEY)
    return indexed.select(*ENTRY_KEY, "position", "status", "pos_name", "request")
