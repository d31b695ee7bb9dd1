"""Queries for monitoring sync health: backlogs, latency, outages and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwire.queries.common import CATALOG, SETTINGS, fresh_warehouse, read
from tillwire.reports import backlog, churn, service
from tillwire.sources.warehouse import Replace

LATENCY_PERCENTILES = (50, 90, 99)


def backlog_by_till(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of sync health metrics per till."""
    return backlog.backlog_by_till(
        read(spark, data_dir, "tills"), read(spark, data_dir, "outbox")
    )


def backlog_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog history for each till."""
    return backlog.backlog_timeline(read(spark, data_dir, "outbox"))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-till latency statistics from change capture to application at head office."""
    return backlog.delivery_latency(read(spark, data_dir, "outbox"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency percentiles per table across all tills."""
    return backlog.approx_latency_quantiles(
        read(spark, data_dir, "outbox"), LATENCY_PERCENTILES
    )


def sale_delivery_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sale is fully, partially or not delivered to head office."""
    receipts, payments, outbox = (
        read(spark, data_dir, name) for name in ("receipts", "payments", "outbox")
    )
    return backlog.sale_delivery_state(receipts, payments, outbox, CATALOG)


def undelivered_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each cash session's payments by delivery state."""
    receipts, payments, outbox = (
        read(spark, data_dir, name) for name in ("receipts", "payments", "outbox")
    )
    return backlog.undelivered_takings(payments, receipts, outbox, CATALOG)


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each recorded run by phase: requests, failures, entries attempted and duration."""
    return service.run_summary(read(spark, data_dir, "service_replies"))


def till_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a till could not reach the service, with their recovery times."""
    return service.till_outages(
        read(spark, data_dir, "service_replies"), SETTINGS.failure_limit
    )


def service_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hours with chain-wide service failures into incidents."""
    return service.service_incidents(read(spark, data_dir, "service_replies"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group service rejections by message pattern, with the tills blocked by each."""
    return service.error_signatures(read(spark, data_dir, "service_replies"))


def till_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock skew between each till and the service."""
    return service.till_clock_skew(read(spark, data_dir, "service_replies"))


def delivery_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or out-of-order deliveries accepted by the service, e.g. after a backup restore."""
    return service.delivery_order_audit(read(spark, data_dir, "service_replies"))


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a HyperLogLog sketch per table and day, then estimate distinct changed rows per day and trailing week."""
    warehouse = fresh_warehouse(spark, data_dir)
    warehouse.commit(
        Replace(
            "daily_row_sketches",
            churn.daily_row_sketches(warehouse.read("outbox"), CATALOG),
        )
    )
    return churn.estimate_changed_rows(warehouse.read("daily_row_sketches"))


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently updated rows that account for a disproportionate share of outbox entries."""
    return churn.hot_rows(read(spark, data_dir, "outbox"), CATALOG)
