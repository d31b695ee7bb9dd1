"""Queries that train a model on the sync logs and return its predictions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwire.plans import training
from tillwire.queries.common import SETTINGS, fresh_warehouse

FAILURE_SPLIT = datetime(2024, 3, 18)
FORECAST_START = date(2024, 3, 25)


def predict_request_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure probability and actual outcome of each store or apply request in the last two weeks."""
    warehouse = fresh_warehouse(spark, data_dir)
    training.train_request_failure(warehouse, SETTINGS, FAILURE_SPLIT)
    return warehouse.read("failure_predictions")


def forecast_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily change counts per till for the last week."""
    warehouse = fresh_warehouse(spark, data_dir)
    training.train_change_volume(warehouse, SETTINGS, FORECAST_START)
    return warehouse.read("volume_forecasts").drop("baseline")


def till_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tills by an anomaly score based on backlog, failures, retries, latency and inactivity."""
    return training.score_tills(fresh_warehouse(spark, data_dir), SETTINGS)
