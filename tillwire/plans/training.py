"""Jobs that train a model, save it and evaluate it on held-out data."""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from tillwire.models import change_volume, request_failure, till_anomalies
from tillwire.plans.sync import read_available_replies
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import Replace, Warehouse


def train_request_failure(
    warehouse: Warehouse, settings: Settings, split_time: datetime
) -> None:
    """Train on replies before ``split_time``; save ``failure_predictions`` and ``failure_errors`` for the rest.

    Afterwards, ``warehouse.progress("failure_model")`` returns the path for ``LogisticRegressionModel.load``.
    """
    with ScratchDir(warehouse.spark) as scratch:
        features = scratch.keep(
            request_failure.build_request_features(
                read_available_replies(warehouse, settings), split_time
            )
        )
        model = request_failure.train(features)
        path = f"{warehouse.root}/_models/failure-{uuid4().hex}"
        model.save(path)
        predictions = request_failure.predict(model, features)
        warehouse.commit(
            Replace("failure_predictions", predictions.drop("after_failure")),
            Replace("failure_errors", request_failure.evaluate(predictions, features)),
            progress={"failure_model": path},
        )


def train_change_volume(
    warehouse: Warehouse, settings: Settings, split_date: date
) -> None:
    """Train on the days before ``split_date``; save ``volume_model``, ``volume_forecasts`` and ``volume_errors``."""
    outbox = warehouse.read("outbox")
    feed = warehouse.read("change_feed")
    with ScratchDir(warehouse.spark) as scratch:
        volumes = scratch.keep(
            change_volume.compute_daily_volumes(outbox, feed, settings.catalog)
        )
        model = change_volume.train(volumes, split_date)
        forecasts = change_volume.forecast(model, volumes, split_date)
        warehouse.commit(
            Replace("volume_model", model),
            Replace("volume_forecasts", forecasts),
            Replace("volume_errors", change_volume.evaluate(forecasts)),
        )


def forecast_next_week(warehouse: Warehouse, settings: Settings) -> None:
    """Forecast each till's change volume for the seven days starting today and save it as volume_outlook."""
    outbox = warehouse.read("outbox")
    feed = warehouse.read("change_feed")
    today = settings.now.date()
    with ScratchDir(warehouse.spark) as scratch:
        volumes = scratch.keep(
            change_volume.compute_daily_volumes(outbox, feed, settings.catalog)
        )
        forecasts = change_volume.predict_volumes(
            change_volume.train(volumes, today), today
        )
        warehouse.commit(Replace("volume_outlook", forecasts))


def score_tills(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Save ``till_measures`` and the ``anomaly_model`` trained on them, then rank the tills by anomaly score."""
    tills = warehouse.read("tills")
    outbox = warehouse.read("outbox")
    replies = read_available_replies(warehouse, settings)
    warehouse.commit(
        Replace(
            "till_measures",
            till_anomalies.till_measures(tills, outbox, replies, settings.now),
        )
    )
    metrics = warehouse.read("till_measures")
    warehouse.commit(Replace("anomaly_model", till_anomalies.train(metrics)))
    return till_anomalies.score(metrics, warehouse.read("anomaly_model"))
