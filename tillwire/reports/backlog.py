"""Reports on each till's outbox backlog, delivery latency and undelivered sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwire.catalog import (
    PAYMENTS,
    RECEIPTS,
    RECEIPT_PURPOSE_LINKS,
    TICKETS,
    TICKET_LINES,
    Catalog,
)
from tillwire.functions.clock import timestamp_ntz_literal, seconds_between
from tillwire.functions.states import is_applied, is_pending, is_unapplied, is_unsent
from tillwire.functions.structs import named
from tillwire.operators.rows import filter_entries_with_row_key
from tillwire.operators.skew import exact_percentiles, seconds_block

# Tables whose first key column is the sale's receipt id.
_KEYED_BY_SALE = (RECEIPTS, TICKETS, TICKET_LINES, RECEIPT_PURPOSE_LINKS)


def queue_heads(outbox: DataFrame, now: datetime, failure_limit: int) -> DataFrame:
    """Return each non-empty queue's head and depth; ``stuck`` means the head's attempts reached the failure limit."""
    queue = F.when(is_unsent(), "store").otherwise("apply").alias("queue")
    head = F.min_by(
        F.struct("id", "table_name", "op", "attempts", "msg", "created_at"), "id"
    ).alias("head")
    queues = (
        outbox.filter(is_pending())
        .groupBy("source_id", queue)
        .agg(head, F.count("*").alias("depth"))
    )
    return queues.select(
        "source_id",
        "queue",
        *(f"head.{name}" for name in ("id", "table_name", "op", "attempts", "msg")),
        "depth",
        seconds_between(F.col("head.created_at"), timestamp_ntz_literal(now))
        .cast("double")
        .alias("waiting_seconds"),
        (F.col("head.attempts") >= failure_limit).alias("stuck"),
    )


def backlog_by_till(tills: DataFrame, outbox: DataFrame) -> DataFrame:
    """Return entry counts by state and the oldest pending timestamp per till, including unknown tills."""
    count_exprs = {
        "unsent": F.count_if(is_unsent()),
        "stored": F.count_if(F.col("status") == 0),
        "failed": F.count_if(F.col("status") < 0),
        "applied": F.count_if(is_applied()),
        "pending_attempts": F.sum(F.when(is_pending(), F.col("attempts"))),
    }
    totals = outbox.groupBy("source_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(F.when(is_pending(), F.col("created_at"))).alias("oldest_pending_at"),
        F.max("updated_at").alias("last_reply_at"),
    )
    return (
        tills.select("source_id", "host")
        .join(totals, "source_id", "full")
        .fillna(0, list(count_exprs))
    )


def backlog_timeline(outbox: DataFrame) -> DataFrame:
    """Count ``opened`` and ``closed`` entries per till and day, with the end-of-day ``backlog``."""
    opened_date = F.col("created_at").cast("date")
    closed_date = F.when(
        is_applied(), F.greatest(opened_date, F.col("updated_at").cast("date"))
    )
    transitions = F.array(
        named(day=opened_date, opening=F.lit(True)),
        named(day=closed_date, opening=F.lit(False)),
    )
    events = (
        outbox.filter("created_at IS NOT NULL")
        .select("source_id", F.inline(transitions))
        .filter("day IS NOT NULL")
    )
    daily_counts = events.groupBy("source_id", "day").agg(
        F.count_if("opening").alias("opened"),
        F.count_if(~F.col("opening")).alias("closed"),
    )
    # Pre-aggregation limits each window partition to one row per day, regardless of the till's entry count.
    running_window = Window.partitionBy("source_id").orderBy("day")
    return daily_counts.withColumn(
        "backlog", F.sum(F.expr("opened - closed")).over(running_window)
    )


def compute_latencies(outbox: DataFrame) -> DataFrame:
    """Compute each delivered entry's capture-to-apply latency in ``seconds``; clock skew can make it negative."""
    applied_entries = outbox.filter(
        is_applied() & F.isnotnull("created_at") & F.isnotnull("applied_at")
    )
    seconds = seconds_between(F.col("created_at"), F.col("applied_at"))
    return applied_entries.select("source_id", "table_name", seconds.alias("seconds"))


def delivery_latency(outbox: DataFrame) -> DataFrame:
    """Compute exact latency statistics per till. Negative latencies are excluded and counted separately."""
    latencies = compute_latencies(outbox)
    valid_seconds = F.when(F.col("seconds") >= 0, F.col("seconds"))
    stats = latencies.groupBy("source_id").agg(
        F.count(valid_seconds).alias("n"),
        F.count_if(F.col("seconds") < 0).alias("negative"),
        F.max(valid_seconds).alias("max_seconds"),
        F.try_divide(F.sum(valid_seconds).cast("double"), F.count(valid_seconds)).alias(
            "mean_seconds"
        ),
        F.count_if(F.col("seconds") > 86_400).alias("over_one_day"),
    )
    percentile_spec = {"p50_seconds": 50, "p95_seconds": 95}
    non_negative = latencies.filter("seconds >= 0")
    percentiles = exact_percentiles(
        non_negative,
        ["source_id"],
        "seconds",
        seconds_block("seconds"),
        percentile_spec,
    )
    metrics = (
        F.col(name).cast("double")
        for name in (*percentile_spec, "max_seconds", "mean_seconds")
    )
    return stats.join(percentiles, "source_id", "left").select(
        "source_id", "n", "negative", *metrics, "over_one_day"
    )


def approx_latency_quantiles(
    outbox: DataFrame, percentiles: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Estimate latency percentiles per table across all tills, with a rank error of at most ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("seconds").cast("double"), fractions, accuracy
    )
    by_table = compute_latencies(outbox).filter("seconds >= 0").groupBy("table_name")
    labels = F.lit(list(percentiles)).alias("percentile")
    table_stats = by_table.agg(
        F.count("*").alias("n"), estimates.alias("seconds"), labels
    )
    exploded = table_stats.select(
        "table_name", "n", F.inline(F.arrays_zip("percentile", "seconds"))
    )
    return exploded.select("table_name", "percentile", "n", "seconds")


def sale_delivery_state(
    receipts: DataFrame, payments: DataFrame, outbox: DataFrame, catalog: Catalog
) -> DataFrame:
    """Classify the delivery of each receipt's sale as ``complete``, ``partial``, ``pending`` or ``unlogged``."""

    def count_states_by_key(*table_names: str) -> DataFrame:
        entries = filter_entries_with_row_key(
            outbox.filter(F.col("table_name").isin(*table_names)), catalog
        )
        return entries.groupBy("source_id", F.col("key1").alias("id")).agg(
            F.count_if(is_unsent()).alias("unsent"),
            F.count_if(is_unapplied()).alias("unapplied"),
            F.count_if(is_applied()).alias("applied"),
            F.max("applied_at").alias("applied_at"),
        )

    key_cols = ["source_id", "id"]
    count_cols = ["unsent", "unapplied", "applied"]
    payment_counts = (
        count_states_by_key(PAYMENTS)
        .join(payments.select(*key_cols, "receipt"), key_cols)
        .drop("id")
        .withColumnRenamed("receipt", "id")
    )
    sale_counts = (
        count_states_by_key(*_KEYED_BY_SALE)
        .unionByName(payment_counts)
        .groupBy(*key_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("applied_at").alias("applied_at"),
        )
    )
    entry_count = F.expr(" + ".join(count_cols))
    state = (
        F.when(entry_count == 0, "unlogged")
        .when(F.col("applied") == entry_count, "complete")
        .when(F.col("applied") > 0, "partial")
        .otherwise("pending")
    )
    completed_at = F.when(state == "complete", F.col("applied_at")).alias(
        "completed_at"
    )
    receipt_counts = (
        receipts.select(*key_cols)
        .join(sale_counts, key_cols, "left")
        .fillna(0, count_cols)
    )
    return receipt_counts.select(
        *key_cols,
        entry_count.alias("entries"),
        *count_cols,
        state.alias("state"),
        completed_at,
    )


def undelivered_takings(
    payments: DataFrame, receipts: DataFrame, outbox: DataFrame, catalog: Catalog
) -> DataFrame:
    """Sum each cash session's payments by delivery state: delivered, pending or never logged in the outbox."""
    entries = filter_entries_with_row_key(
        outbox.filter(F.col("table_name") == PAYMENTS), catalog
    )
    payment_states = entries.groupBy("source_id", F.col("key1").alias("id")).agg(
        F.bool_or(is_pending()).alias("pending")
    )
    conditions = {
        "delivered_total": "NOT pending",
        "pending_total": "pending",
        "unlogged_total": "pending IS NULL",
    }
    # Pre-aggregate by receipt so that a receipt with many payments does not skew the next join.
    receipt_totals = (
        payments.join(payment_states, ["source_id", "id"], "left")
        .groupBy("source_id", "receipt")
        .agg(
            F.count("*").alias("n_payments"),
            F.count_if("pending").alias("n_pending"),
            *(
                F.expr(f"sum(if({condition}, coalesce(total, 0), 0))").alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    sessions = receipts.selectExpr("source_id", "id AS receipt", "money")
    return (
        receipt_totals.join(sessions, ["source_id", "receipt"], "left")
        .groupBy("source_id", F.coalesce("money", F.lit("")).alias("money"))
        .agg(
            *(F.sum(name).alias(name) for name in ("n_payments", "n_pending")),
            *(F.sum(name).cast("decimal(28,2)").alias(name) for name in conditions),
        )
    )
