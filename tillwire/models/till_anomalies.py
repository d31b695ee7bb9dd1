"""Detect tills with anomalous sync behaviour.

Each metric is standardized by its median and interquartile range, so outliers do not shift the baseline.
Only deviations for the worse count, and no metric grows with transaction volume, so a busy but healthy
till is not flagged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions.clock import timestamp_ntz_literal, seconds_between
from tillwire.functions.states import is_applied, is_pending
from tillwire.functions.structs import named
from tillwire.operators.replies import get_reply_outcomes
from tillwire.operators.skew import HASH_BLOCKS, hash_block, add_row_numbers

# Metric name -> (SQL transform applied before comparing tills, minimum spread).
MEASURES = {
    "backlog_share": ("backlog_share", 0.05),
    "failure_rate": ("failure_rate", 0.05),
    "most_retries": ("log1p(most_retries)", 0.5),
    "latency_hours": ("log1p(latency_hours)", 0.25),
    "silence_hours": ("log1p(silence_hours)", 0.5),
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def till_measures(
    tills: DataFrame, outbox: DataFrame, replies: DataFrame, now: datetime
) -> DataFrame:
    """Compute the ``MEASURES`` for every till in any input table; a metric is null where there is no data.

    Latency is a geometric mean, so a few very late entries do not dominate it. ``silence_hours`` is the time
    since the last reply without a transport failure, or since the till's first entry if there is no such reply.
    """
    latency = seconds_between(F.col("created_at"), F.col("applied_at"))
    log_hours = F.when(
        is_applied() & (latency >= 0), F.log1p(latency.cast("double") / 3600)
    )
    entry_agg = outbox.groupBy("source_id").agg(
        (F.count_if(is_pending()) / F.count("*")).alias("backlog_share"),
        F.max(
            F.when(is_pending(), F.greatest("attempts", F.lit(0))).otherwise(0)
        ).alias("most_retries"),
        F.expm1(F.avg(log_hours.cast("decimal(18,9)"))).alias("latency_hours"),
        F.max("updated_at").alias("last_booked_at"),
        F.min("created_at").alias("first_entry_at"),
    )
    reply_agg = (
        get_reply_outcomes(replies, "replied_at", "ok", "transport_failure")
        .groupBy("source_id")
        .agg(
            F.expr("count_if(NOT ok) / count(*)").alias("failure_rate"),
            F.expr("max(replied_at) FILTER (WHERE NOT transport_failure)").alias(
                "last_reply_at"
            ),
        )
    )
    last_seen_at = F.coalesce(
        F.greatest("last_booked_at", "last_reply_at"), "first_entry_at"
    )
    inactive_hours = (
        seconds_between(last_seen_at, timestamp_ntz_literal(now)).cast("double") / 3600
    )
    joined = (
        tills.select("source_id", "host")
        .join(entry_agg, "source_id", "full")
        .join(reply_agg, "source_id", "full")
    )
    metrics = joined.withColumn(
        "silence_hours", F.when(inactive_hours < 0, 0.0).otherwise(inactive_hours)
    )
    return metrics.select("source_id", "host", *MEASURES)


def train(metrics: DataFrame) -> DataFrame:
    """Return one row with the median (``usual``) and ``spread`` of each transformed metric."""

    def compute_baseline(transform: str, min_spread: float) -> Column:
        quartiles = F.percentile_approx(F.expr(transform), [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(min_spread)
        )
        return named(usual=F.coalesce(quartiles[1], F.lit(0.0)), spread=spread)

    return metrics.agg(
        *(compute_baseline(*spec).alias(name) for name, spec in MEASURES.items())
    )


def score(metrics: DataFrame, model: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Add each till's anomaly ``score`` (in units of spread), ``main_cause``, ``unusual`` flag and ``rank``."""
    baselines = model.first()
    z_scores = {
        name: F.greatest(
            (F.expr(transform) - baselines[name].usual) / baselines[name].spread,
            F.lit(0.0),
        )
        for name, (transform, _) in MEASURES.items()
    }
    worst_metric = F.array_max(
        F.array(
            *(
                named(size=z_score, name=F.lit(name))
                for name, z_score in z_scores.items()
            )
        )
    )
    distance = F.sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    scored = metrics.withColumns(
        {
            "score": distance,
            "main_cause": F.when(distance > 0, worst_metric["name"]),
            "unusual": distance > threshold,
            "calm": -distance,
        }
    )
    # Many tills score exactly 0. To avoid skew, hash them into separate blocks that sort after all the others.
    block = F.when(F.col("score") > 0, F.floor(F.col("calm") * HASH_BLOCKS)).otherwise(
        hash_block("source_id")
    )
    ranked = add_row_numbers(scored, [], ["calm", "source_id"], "rank", block)
    return ranked.select(
        "source_id", "host", "rank", "score", "unusual", "main_cause", *MEASURES
    )
