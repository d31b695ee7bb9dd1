"""Queries that replay the change feed or service replies as a stream, restarting after every micro-batch.

Each query returns its stream's output table after the final micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwire.operators.inbound import get_current_rows
from tillwire.queries.common import CATALOG, SETTINGS, fresh_warehouse
from tillwire.queries.delivery import DELIVERY_STATE
from tillwire.sources.warehouse import Warehouse
from tillwire.streaming.follow import STREAMS
from tillwire.streaming.replay import replay


def _replay_stream(spark: SparkSession, data_dir: str, stream_name: str) -> Warehouse:
    warehouse, (source_table, start_stream) = (
        fresh_warehouse(spark, data_dir),
        STREAMS[stream_name],
    )
    replay(
        warehouse.source,
        source_table,
        lambda stream_df: start_stream(stream_df, warehouse.reopen(), SETTINGS),
    )
    return warehouse.reopen()


def stream_outbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured change with its outbox id, its current row and whether a request was written."""
    return _replay_stream(spark, data_dir, "outbound").read("outbound_changes")


def stream_delivery_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's delivery state after all replies are processed."""
    return (
        _replay_stream(spark, data_dir, "delivery_state")
        .read("outbox")
        .select(*DELIVERY_STATE)
    )


def stream_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after all inbound changes are processed, with the last message applied to each."""
    warehouse = _replay_stream(spark, data_dir, "inbound")
    last_applied = warehouse.read("inbound_patches").select(
        "source_id", "id", "last_seq"
    )
    return get_current_rows(warehouse.read("products"), CATALOG.inbound).join(
        last_applied, ["source_id", "id"], "left"
    )


def stream_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tills' payments, replicated from the change feed into one typed table."""
    replica = _replay_stream(spark, data_dir, "replica").read("mirrored_payments")
    return replica.filter("NOT deleted").drop("key1", "key2", "deleted")


def stream_closed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales closed by a payment, assembled from inserts into four tables."""
    return _replay_stream(spark, data_dir, "closed_sales").read("closed_sales")


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly change counts per tracked table."""
    return _replay_stream(spark, data_dir, "change_rates").read("change_rates")


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per run and phase that reached the consecutive failure limit."""
    return _replay_stream(spark, data_dir, "failure_alerts").read("failure_alerts")


def stream_apply_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored entry with its store-to-apply lag, including entries that are still pending."""
    return _replay_stream(spark, data_dir, "apply_lag").read("apply_lag")
