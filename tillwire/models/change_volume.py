"""Forecast next week's daily change volume per till.

A single till's daily volume is too noisy to extrapolate, while the chain's weekly seasonality is stable.
The forecast is therefore top-down: the chain's latest weekly volume is allocated to weekdays and tills
by their exponentially weighted historical shares.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.operators.feed import filter_valid_changes, suppress_echo
from tillwire.schemas import EVENT_KEY

_DAYS_PER_WEEK = 7
# The weight of each week relative to the one after it.
_DECAY = 0.75


def compute_daily_volumes(
    outbox: DataFrame, feed: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count logged changes plus those still in the feed as ``volume``, per till and day with changes."""
    logged = outbox.selectExpr("source_id", "date(created_at) AS day")
    changes = filter_valid_changes(suppress_echo(feed, catalog), catalog)
    incoming = (
        changes.selectExpr(*EVENT_KEY, "date(changed_at) AS day").distinct().drop("seq")
    )
    all_changes = logged.unionByName(incoming).filter("day IS NOT NULL")
    return all_changes.groupBy("source_id", "day").agg(F.count("*").alias("volume"))


def train(volumes: DataFrame, start: date) -> DataFrame:
    """Estimate the ``weekly_volume`` of each till active before ``start``, and the chain's ``weekday_shares``.

    The shares begin with the weekday of ``start``.
    """
    days_ago = F.datediff(F.lit(start), "day")
    decayed = F.col("volume") * F.pow(_DECAY, F.floor((days_ago - 1) / _DAYS_PER_WEEK))
    history = volumes.filter(days_ago > 0).withColumns(
        {"weight": decayed, "weekday": F.pmod(-days_ago, _DAYS_PER_WEEK)}
    )
    # Decimal sums do not depend on row order, which keeps the forecast deterministic.
    weight = F.sum(F.col("weight").cast("decimal(28,9)")).cast("double").alias("weight")
    last_week = F.sum(
        F.when(days_ago <= _DAYS_PER_WEEK, F.col("volume")).otherwise(0)
    ).alias("last_week")
    weekday_stats = {
        row.weekday: row
        for row in history.groupBy("weekday")
        .agg(weight, last_week)
        .head(_DAYS_PER_WEEK)
    }
    weights = [
        weekday_stats[day].weight if day in weekday_stats else 0.0
        for day in range(_DAYS_PER_WEEK)
    ]
    total_weight = sum(weights) or 1.0
    last_week_volume = sum(row.last_week for row in weekday_stats.values())
    return (
        history.groupBy("source_id")
        .agg(weight)
        .select(
            "source_id",
            (F.col("weight") * (last_week_volume / total_weight)).alias(
                "weekly_volume"
            ),
            F.lit([day_weight / total_weight for day_weight in weights]).alias(
                "weekday_shares"
            ),
        )
    )


def predict_volumes(model: DataFrame, start: date) -> DataFrame:
    """Return each till's daily ``forecast`` for the week beginning on ``start``."""
    daily_shares = model.select(
        "source_id",
        "weekly_volume",
        F.posexplode("weekday_shares").alias("ahead", "share"),
    )
    return daily_shares.select(
        "source_id",
        F.date_add(F.lit(start), "ahead").alias("day"),
        F.expr("weekly_volume * share AS forecast"),
    )


def forecast(model: DataFrame, volumes: DataFrame, start: date) -> DataFrame:
    """Return ``actual``, ``forecast`` and ``baseline`` (the volume a week earlier) for the week from ``start``."""
    predictions = predict_volumes(model, start)
    days_ahead = F.datediff("day", F.lit(start))
    observed = (
        volumes.filter(days_ahead.between(-_DAYS_PER_WEEK, _DAYS_PER_WEEK - 1))
        .groupBy(
            "source_id",
            F.date_add(F.lit(start), F.pmod(days_ahead, _DAYS_PER_WEEK)).alias(
                "target"
            ),
        )
        .agg(
            F.sum(F.when(days_ahead >= 0, F.col("volume"))).alias("actual"),
            F.sum(F.when(days_ahead < 0, F.col("volume"))).alias("baseline"),
        )
        .withColumnRenamed("target", "day")
    )
    comparison = predictions.join(observed, ["source_id", "day"], "left").fillna(
        0, ["actual", "baseline"]
    )
    return comparison.select("source_id", "day", "actual", "forecast", "baseline")


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared error of the forecast and of the baseline."""
    return forecasts.selectExpr(
        "count(*) AS n",
        "sqrt(avg(pow(forecast - actual, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline - actual, 2))) AS baseline_rmse",
    )
