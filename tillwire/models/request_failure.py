"""Predict store and apply request failures from each till's recent replies.

A request's ``situation`` is a small vector of binary features. Spark counts the outcomes per feature
vector, so the regression is fitted on a table of bounded size regardless of the number of replies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions.clock import timestamp_ntz_literal
from tillwire.operators.replies import filter_entry_replies, get_reply_outcomes
from tillwire.operators.rows import union_all
from tillwire.operators.skew import agg_preceding, running
from tillwire.schemas import EVENT_KEY

# Features available before a request is sent; ``previous`` is the till's last reply.
_FEATURE_EXPRESSIONS = (
    "phase = 'apply'",
    "previous.ok",
    "previous.ok AND previous.run_id = run_id",
    "previous.ok AND previous.phase != phase AND phase = 'apply'",
    "previous.transport_failure",
    "NOT previous.ok AND previous.run_id = run_id",
    "NOT previous.ok AND previous.phase = phase",
    "NOT previous.ok AND phase = 'apply'",
    "NOT previous.ok AND NOT previous.transport_failure AND previous.phase = 'apply'",
    "previous.entry_id = entry_id AND previous.phase = phase",
    "NOT previous.ok AND NOT (seq - last_success <= 2) <=> true",
    "NOT previous.ok AND NOT (seq - last_success <= 4) <=> true",
    "NOT previous.ok AND NOT (seq - last_success <= 10) <=> true",
)


def build_request_features(replies: DataFrame, split_time: datetime) -> DataFrame:
    """Return each store or apply request with its features (``situation``), ``failed`` label and ``after_failure``.

    Requests before ``split_time`` appear twice: in the full series, and in a ``training`` series that excludes
    later requests. This prevents held-out replies from leaking into the model even if a clock jumps backwards.
    """
    held_out = (F.col("replied_at") >= timestamp_ntz_literal(split_time)).alias(
        "held_out"
    )
    outcomes = get_reply_outcomes(
        replies, "run_id", "phase", "entry_id", "ok", "transport_failure", held_out
    )
    series = outcomes.withColumn(
        "training", F.expr("explode(if(held_out, array(false), array(false, true)))")
    )
    with_history = running(
        series,
        ["source_id", "training"],
        ["seq"],
        previous=agg_preceding(
            F.max,
            F.struct("seq", "run_id", "phase", "entry_id", "ok", "transport_failure"),
        ),
        last_success=agg_preceding(F.max, F.when(F.col("ok"), F.col("seq"))),
    )
    features_sql = ", ".join(
        f"if({expression}, 1D, 0D)" for expression in _FEATURE_EXPRESSIONS
    )
    return filter_entry_replies(with_history).selectExpr(
        *EVENT_KEY,
        "held_out",
        "training",
        "NOT ok AS failed",
        "previous.ok <=> false AS after_failure",
        f"array({features_sql}) AS situation",
    )


def train(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression for the failure probability on the training series."""
    observed = features.filter("training").groupBy("situation", "failed").count()
    # One pseudo-count per class keeps the fit well defined when there is no training data.
    pseudo_counts = features.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(_FEATURE_EXPRESSIONS)}) AS situation",
        "id = 1 AS failed",
        "1L AS count",
    )
    # There are at most two rows per feature vector. A single sorted partition makes the summation order deterministic.
    counts = (
        union_all([observed, pseudo_counts])
        .repartition(1)
        .sortWithinPartitions("situation", "failed", "count")
    )
    examples = counts.withColumns(
        {
            "features": array_to_vector(F.col("situation")),
            "label": F.expr("double(failed)"),
        }
    )
    return LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4, family="binomial"
    ).fit(examples)


def predict(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Predict the failure ``probability`` of each held-out request."""
    examples = features.filter("held_out").withColumn(
        "features", array_to_vector(F.col("situation"))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(examples).select(
        *EVENT_KEY, "failed", "after_failure", probability
    )


def evaluate(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a baseline that uses only the previous reply's outcome."""
    label = F.col("failed").cast("double")
    history = features.filter("NOT held_out AND NOT training")
    baseline = history.groupBy("after_failure").agg(F.avg(label).alias("baseline"))

    def mse(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) - label) ** 2)

    return predictions.join(baseline, "after_failure", "left").agg(
        F.count("*").alias("n"),
        mse("probability").alias("model_mse"),
        mse("baseline").alias("baseline_mse"),
    )
