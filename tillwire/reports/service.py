"""Reports on central service health and till connectivity, based on the recorded replies.

Parsing the bodies is most of the work, so a report that needs several passes checkpoints the parsed columns first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.functions.clock import hour_start, seconds_between
from tillwire.functions.text import message_signature, parse_timestamp
from tillwire.operators.joins import salted_join
from tillwire.operators.replies import RUN_KEY, filter_entry_replies, get_reply_outcomes
from tillwire.operators.skew import (
    agg_preceding,
    exact_percentiles,
    agg_following,
    running,
    running_in_small_groups,
    seconds_block,
)
from tillwire.schemas import EVENT_KEY
from tillwire.sources.scratch import checkpoint


def run_summary(replies: DataFrame) -> DataFrame:
    """Summarize each till, run and phase: requests by outcome, entry count, longest failure streak and time range."""
    columns = ["run_id", "phase", "entry_id", "replied_at", "ok", "transport_failure"]
    outcomes = checkpoint(get_reply_outcomes(replies, *columns))
    totals = outcomes.groupBy(*RUN_KEY).agg(
        F.count("*").alias("requests"),
        F.count_if("ok").alias("succeeded"),
        F.count_if("transport_failure").alias("transport_failures"),
        F.expr("count_if(NOT ok AND NOT transport_failure)").alias("refused"),
        F.count_distinct("entry_id").alias("entries"),
        F.min_by("replied_at", "seq").alias("started_at"),
        F.max_by("replied_at", "seq").alias("ended_at"),
    )
    # Gaps and islands: failures with the same most recent success belong to one streak.
    with_last_success = running(
        outcomes,
        RUN_KEY,
        ["seq"],
        since=agg_preceding(F.max, F.when(F.col("ok"), F.col("seq"))),
    )
    streaks = with_last_success.filter("NOT ok").groupBy(*RUN_KEY, "since").count()
    longest_streaks = streaks.groupBy(*RUN_KEY).agg(
        F.max("count").alias("longest_streak")
    )
    summary = totals.join(longest_streaks, RUN_KEY, "left").fillna(
        0, ["longest_streak"]
    )
    return summary.select(
        *totals.columns[:-2], "longest_streak", "started_at", "ended_at"
    )


def till_outages(replies: DataFrame, min_failures: int) -> DataFrame:
    """Find each till's outages (at least ``min_failures`` consecutive transport failures) and their recovery times."""
    outcomes = checkpoint(
        get_reply_outcomes(replies, "run_id", "replied_at", "transport_failure")
    )
    received_reply = F.when(~F.col("transport_failure"), F.struct("seq", "replied_at"))
    with_recovery = running(
        outcomes, ["source_id"], ["seq"], recovery=agg_following(F.min, received_reply)
    )
    streaks = (
        with_recovery.filter("transport_failure")
        .groupBy("source_id", "recovery")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("failures"),
            F.count_distinct("run_id").alias("runs"),
            F.min_by("replied_at", "seq").alias("started_at"),
        )
    )
    outages = streaks.filter(F.col("failures") >= min_failures)
    return outages.withColumn("recovered_at", F.col("recovery.replied_at")).drop(
        "recovery"
    )


def service_incidents(replies: DataFrame, min_replies: int = 20) -> DataFrame:
    """Find periods of consecutive hours that each have at least ``min_replies`` replies and a failure rate over 50%."""
    outcomes = get_reply_outcomes(
        replies, hour_start(F.col("replied_at")).alias("hour"), "ok"
    )
    count_aggs = F.count("*").alias("replies"), F.count_if(~F.col("ok")).alias(
        "failures"
    )
    hourly_counts = checkpoint(outcomes.groupBy("hour", "source_id").agg(*count_aggs))
    sum_aggs = [F.sum(name).alias(name) for name in ("replies", "failures")]
    failing_hours = (
        hourly_counts.groupBy("hour")
        .agg(*sum_aggs)
        .filter(f"replies >= {min_replies} AND 2 * failures > replies")
    )
    # The input has at most one row per calendar hour, regardless of the number of tills.
    incident_windows = failing_hours.groupBy(
        F.session_window("hour", "1 hour").alias("span")
    ).count()
    incident_hours = incident_windows.selectExpr(
        "span.start AS started_at",
        "span.end AS ended_at",
        "explode(sequence(span.start, span.end - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour",
    )
    tills_affected = F.count_distinct(
        F.when(F.col("failures") > 0, F.col("source_id"))
    ).alias("tills_affected")
    return (
        hourly_counts.join(incident_hours, "hour")
        .groupBy("started_at", "ended_at")
        .agg(*sum_aggs, tills_affected)
    )


def error_signatures(replies: DataFrame) -> DataFrame:
    """Aggregate requests rejected by the service by phase and error message pattern."""
    is_rejected = F.expr("NOT ok AND NOT transport_failure")
    signature = F.when(
        is_rejected, message_signature(F.coalesce("error", "msg", F.lit("")))
    )
    outcomes = get_reply_outcomes(
        replies,
        "phase",
        "replied_at",
        is_rejected.alias("refused"),
        signature.alias("signature"),
    )
    return (
        outcomes.filter("refused")
        .groupBy("phase", "signature")
        .agg(
            F.count("*").alias("replies"),
            F.count_distinct("source_id").alias("tills"),
            F.min("replied_at").alias("first_at"),
            F.max("replied_at").alias("last_at"),
        )
    )


def till_clock_skew(replies: DataFrame, tolerance_seconds: int = 300) -> DataFrame:
    """Estimate each till's clock skew (service time minus till time) from the timestamps in successful replies."""
    offset = seconds_between(
        F.col("replied_at"), parse_timestamp(F.col("applied_date"))
    ).cast("double")
    with_offset = get_reply_outcomes(
        filter_entry_replies(replies), "ok", offset.alias("seconds")
    ).filter("ok AND seconds IS NOT NULL")
    offsets = checkpoint(with_offset.select("source_id", "seconds"))
    offset_stats = offsets.groupBy("source_id").agg(
        F.count("*").alias("n"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_percentiles(
        offsets,
        ["source_id"],
        "seconds",
        seconds_block("seconds"),
        {"median_seconds": 50},
    )
    exceeds_tolerance = (F.abs("median_seconds") > tolerance_seconds).alias(
        "clock_wrong"
    )
    metric_cols = ["n", "median_seconds", "min_seconds", "max_seconds"]
    return offset_stats.join(medians, "source_id").select(
        "source_id", *metric_cols, exceeds_tolerance
    )


def get_successful_deliveries(replies: DataFrame) -> DataFrame:
    """Return deduplicated successful store and apply replies with an entry id; ``confirms`` means it was applied."""
    confirms = F.expr("state = '1'").alias("confirms")
    entry_replies = filter_entry_replies(replies).filter("entry_id IS NOT NULL")
    return (
        get_reply_outcomes(
            entry_replies, "phase", "entry_id", "replied_at", "ok", confirms
        )
        .filter("ok")
        .drop("ok")
    )


def delivery_order_audit(replies: DataFrame) -> DataFrame:
    """Find successful deliveries that were duplicates (``repeat``) or followed a later entry (``out_of_order``)."""
    deliveries = checkpoint(
        get_successful_deliveries(replies).select(*EVENT_KEY, "phase", "entry_id")
    )
    partition_cols = ["source_id", "phase"]
    with_prior_count = running_in_small_groups(
        deliveries,
        [*partition_cols, "entry_id"],
        ["seq"],
        times_before=agg_preceding(F.sum, F.lit(1)),
    )
    with_prior_max = running(
        with_prior_count,
        partition_cols,
        ["seq"],
        highest_before=agg_preceding(F.max, F.col("entry_id")),
    )
    finding = (
        F.when(F.col("times_before") > 0, "repeat")
        .otherwise("out_of_order")
        .alias("finding")
    )
    violations = with_prior_max.filter("highest_before >= entry_id")
    return violations.select(
        *EVENT_KEY, "phase", "entry_id", finding, "highest_before", "times_before"
    )


def apply_lag(deliveries: DataFrame) -> DataFrame:
    """Compute the lag from each entry's first store to the first apply confirmation at or after it.

    ``deliveries`` is the output of ``get_successful_deliveries``.
    """
    entry_key = ["source_id", "entry_id"]
    first_stores = (
        deliveries.filter("phase = 'store'")
        .groupBy(*entry_key)
        .agg(
            F.min("seq").alias("store_seq"),
            F.min_by("replied_at", "seq").alias("stored_at"),
        )
    )
    confirmation_seq = F.when(F.expr("confirms AND seq >= store_seq"), F.col("seq"))
    store_apply_pairs = (
        salted_join(deliveries, first_stores, entry_key, "seq")
        .groupBy(*first_stores.columns)
        .agg(
            F.min(confirmation_seq).alias("apply_seq"),
            F.min_by("replied_at", confirmation_seq).alias("applied_at"),
        )
    )
    lag = seconds_between(F.col("stored_at"), F.col("applied_at")).cast("double")
    return store_apply_pairs.select(
        *first_stores.columns,
        "apply_seq",
        lag.alias("lag_seconds"),
        F.isnull("apply_seq").alias("waiting"),
    )
