"""Tests for sketch error bounds and model performance on holdout data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import ceil, floor
from pathlib import Path
from statistics import mean

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.helpers import (
    make_entry,
    make_reply,
    result,
    collect_rows,
    read_table_rows,
    till,
    values,
    write_tables,
)
from tests.one_by_one import shared
from tillwire.plans import training
from tillwire.queries import models, monitoring
from tillwire.queries.common import SETTINGS


@pytest.fixture(scope="module")
def large_chain(chain) -> str:
    return str(Path(chain).parent / "sf0.1")


@pytest.mark.parametrize("folder", ["large_chain", "odd_chain"])
def test_changed_rows_are_estimated_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    keys_by_table_day = defaultdict(list)
    for row in shared(folder, "entries"):
        if row["names_row"] and row["created_at"]:
            keys_by_table_day[row["table_name"], row["created_at"].date()].append(
                (row["source_id"], row["key1"], row["key2"])
            )
    estimates = collect_rows(monitoring.approx_changed_rows(spark, folder))
    assert Counter(
        {(row["table_name"], row["day"]): row["entries"] for row in estimates}
    ) == {table_day: len(keys) for table_day, keys in keys_by_table_day.items()}
    for row in estimates:
        for column, window_days in (("rows_day", 1), ("rows_week", 7)):
            distinct_keys = {
                key
                for lag in range(window_days)
                for key in keys_by_table_day.get(
                    (row["table_name"], row["day"] - timedelta(lag)), []
                )
            }
            assert row[column] == pytest.approx(len(distinct_keys), rel=0.05, abs=1)


@pytest.mark.parametrize("folder", ["large_chain", "odd_chain"])
def test_latency_quantiles_are_within_rank_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    latencies = defaultdict(list)
    for row in read_table_rows(folder, "outbox"):
        created_at = row["created_at"]
        applied_at = row["applied_at"]
        if (
            (row["status"] or 0) > 0
            and created_at
            and applied_at
            and applied_at >= created_at
        ):
            latencies[row["table_name"]].append(
                (applied_at - created_at).total_seconds()
            )
    estimates = values(
        monitoring.approx_latency_quantiles(spark, folder),
        "table_name",
        "percentile",
        "n",
        "seconds",
    )
    assert [row[:3] for row in estimates] == [
        (name, p, len(latencies[name]))
        for name in sorted(latencies)
        for p in (50, 90, 99)
    ]
    for name, percentile, n, seconds in estimates:
        sorted_latencies = sorted(latencies[name])
        quantile = percentile / 100
        min_rank = max(floor((quantile - 0.002) * n), 1)
        max_rank = min(ceil((quantile + 0.002) * n), n)
        assert (
            sorted_latencies[min_rank - 1] <= seconds <= sorted_latencies[max_rank - 1]
        )


def test_failure_model_beats_last_outcome_baseline(warehouse_over, large_chain):
    train_labels = defaultdict(list)
    holdout = {}
    last_failed = {}
    for row in shared(large_chain, "replies", "seq"):
        after_failure, last_failed[row["source_id"]] = (
            last_failed.get(row["source_id"], False),
            not row["ok"],
        )
        if row["phase"] != "poll" and row["replied_at"] < models.FAILURE_SPLIT:
            train_labels[after_failure].append(not row["ok"])
        elif row["phase"] != "poll":
            holdout[row["source_id"], row["seq"]] = (not row["ok"], after_failure)
    failure_rates = {
        after_failure: mean(labels) for after_failure, labels in train_labels.items()
    }
    baseline_error = mean(
        (failure_rates[after_failure] - failed) ** 2
        for failed, after_failure in holdout.values()
    )

    warehouse = warehouse_over(large_chain)
    training.train_request_failure(warehouse, SETTINGS, models.FAILURE_SPLIT)
    predictions = collect_rows(warehouse.read("failure_predictions"))
    assert {(row["source_id"], row["seq"]): row["failed"] for row in predictions} == {
        key: sample[0] for key, sample in holdout.items()
    }
    model_error = mean((row["probability"] - row["failed"]) ** 2 for row in predictions)
    assert model_error < baseline_error
    assert tuple(warehouse.read("failure_errors").first()) == pytest.approx(
        (len(holdout), model_error, baseline_error)
    )
    assert (
        LogisticRegressionModel.load(warehouse.progress("failure_model")).numClasses
        == 2
    )


def test_failure_model_has_no_label_leakage_with_out_of_order_timestamps(
    spark, tmp_path_factory
):
    def predict_probability(target_body: dict | None) -> float:
        rows = [
            make_reply(seq, "store", seq, None if seq % 7 < 2 else result("0"))
            for seq in range(60)
        ]
        rows[30] = make_reply(
            30, "store", 30, target_body, replied_at=datetime(2024, 3, 30)
        )
        folder = write_tables(tmp_path_factory.mktemp("replies"), service_replies=rows)
        return models.predict_request_failure(spark, folder).first().probability

    assert predict_probability(None) == predict_probability(result("0"))


def test_failure_probability_is_one_half_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        service_replies=[
            make_reply(1, "store", 1, None, replied_at=datetime(2024, 3, 30))
        ],
    )
    assert values(
        models.predict_request_failure(spark, folder), "failed", "probability"
    ) == [(True, pytest.approx(0.5))]


def test_forecast_beats_seasonal_naive_baseline(warehouse_over, large_chain):
    changes = read_table_rows(large_chain, "outbox") + shared(large_chain, "captured")
    volumes = Counter(
        (row["source_id"], row["created_at"].date())
        for row in changes
        if row["created_at"]
    )
    active_tills = {
        source_id for source_id, day in volumes if day < models.FORECAST_START
    }

    warehouse = warehouse_over(large_chain)
    training.train_change_volume(warehouse, SETTINGS, models.FORECAST_START)
    forecasts = values(
        warehouse.read("volume_forecasts"),
        "source_id",
        "day",
        "actual",
        "baseline",
        "forecast",
    )
    expected_keys = [
        (source_id, models.FORECAST_START + timedelta(offset))
        for source_id in sorted(active_tills)
        for offset in range(7)
    ]
    assert [row[:4] for row in forecasts] == [
        (
            source_id,
            day,
            volumes[source_id, day],
            volumes[source_id, day - timedelta(7)],
        )
        for source_id, day in expected_keys
    ]
    _, _, actual, baseline, forecast = zip(*forecasts, strict=True)
    rmse_scores = [
        mean(
            (y_pred - y_true) ** 2
            for y_pred, y_true in zip(predictions, actual, strict=True)
        )
        ** 0.5
        for predictions in (forecast, baseline)
    ]
    assert (
        rmse_scores[0] < rmse_scores[1]
        and min(forecast) >= 0
        and sum(forecast) == pytest.approx(sum(actual), rel=0.1)
    )
    assert tuple(warehouse.read("volume_errors").first()) == pytest.approx(
        (len(expected_keys), *rmse_scores)
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, tmp_path_factory):
    def run_forecast(num_days: int) -> list[tuple]:
        outbox = [
            make_entry(id, created_at=datetime(2024, 3, 1) + timedelta(id // 3))
            for id in range(3 * num_days)
        ]
        return values(
            models.forecast_change_volume(
                spark, write_tables(tmp_path_factory.mktemp("days"), outbox=outbox)
            ),
            "day",
            "forecast",
        )

    assert run_forecast(24) == run_forecast(31)


def test_anomalous_tills_rank_first_and_healthy_high_volume_till_is_not_flagged(
    spark, tmp_path
):
    def make_entries(
        source_id: int,
        count: int = 20,
        hours: int = 1,
        end: datetime = datetime(2024, 3, 31),
        **overrides: object,
    ) -> list[dict]:
        timestamps = {
            "created_at": end - timedelta(hours=hours),
            "updated_at": end,
            "applied_at": end,
        }
        return [
            make_entry(
                id, source_id=source_id, **timestamps, **{"status": 1, **overrides}
            )
            for id in range(count)
        ]

    outbox = [
        row
        for source_id in range(1, 30)
        for row in make_entries(source_id, count=2000 if source_id == 1 else 20)
    ]
    outbox += (
        make_entries(31, status=None)
        + make_entries(32, hours=200)
        + make_entries(33, end=datetime(2024, 1, 5))
    )
    outbox += make_entries(34, count=200) + [
        make_entry(999, source_id=34, status=-1, attempts=400)
    ]
    replies = [
        make_reply(
            1, "store", 1, None if source_id == 29 else result("0"), source_id=source_id
        )
        for source_id in range(1, 30)
    ]
    folder = write_tables(
        tmp_path, tills=[till(30)], outbox=outbox, service_replies=replies
    )

    ranked = values(
        models.till_anomaly_scores(spark, folder),
        "rank",
        "source_id",
        "main_cause",
        "unusual",
        "score",
    )
    assert [row[0] for row in ranked] == list(range(1, 35))
    assert [row[4] for row in ranked] == sorted(
        (row[4] for row in ranked), reverse=True
    )
    assert {
        source_id: cause for _, source_id, cause, is_anomaly, _ in ranked if is_anomaly
    } == {
        29: "failure_rate",
        31: "backlog_share",
        32: "latency_hours",
        33: "silence_hours",
        34: "most_retries",
    }
