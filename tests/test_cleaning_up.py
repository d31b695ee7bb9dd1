"""Tests that a run deletes only its own temporary checkpoints and obsolete table versions."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, make_entry, make_reply, result, values
from tillwire.plans.commands import run_commands
from tillwire.plans.reports import save_reports
from tillwire.queries.common import SETTINGS
from tillwire.schemas import DECLARED_SCHEMAS
from tillwire.session import run_in_parallel
from tillwire.sources import scratch
from tillwire.sources.scratch import checkpoint, temporary_checkpoints
from tillwire.sources.warehouse import Replace
from tillwire.streaming.runner import start_stream


@pytest.fixture
def shared(tmp_path_factory, monkeypatch) -> Path:
    """Provide a checkpoint directory isolated from other sessions."""
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(checkpoint_dir))
    return checkpoint_dir


def test_only_temporary_checkpoints_are_deleted_on_failure(spark, shared):
    persistent_df = checkpoint(spark.range(1))
    with pytest.raises(OSError, match="power cut"), temporary_checkpoints(spark):
        assert [
            df.count()
            for df in run_in_parallel(spark, checkpoint, map(spark.range, (2, 3)))
        ] == [2, 3]
        raise OSError("power cut")
    assert (
        len(list(shared.iterdir())) == 1
        and persistent_df.union(checkpoint(spark.range(4))).count() == 5
    )


def test_commands_and_reports_clean_up_checkpoints(warehouse_over, shared):
    warehouse = warehouse_over(outbox=[make_entry(1, attempts=10)])
    run_commands(warehouse, SETTINGS, ["park"])
    save_reports(warehouse, SETTINGS, ["till_outages"])
    assert not any(shared.iterdir()) and warehouse.read("parked_entries").count() == 1


def test_vacuum_retains_current_versions_and_versions_from_other_runs(
    spark, warehouse_over
):
    previous_warehouse = warehouse_over()
    previous_warehouse.commit(Replace("numbers", spark.range(1)))
    warehouse = previous_warehouse.reopen()
    for size in (2, 3):
        warehouse.commit(Replace("numbers", spark.range(size)))
    run_commands(warehouse, SETTINGS, ["vacuum"])
    remaining_paths = sorted(map(str, Path(warehouse.root).glob("numbers/*")))
    assert remaining_paths == previous_warehouse.paths("numbers") + warehouse.paths(
        "numbers"
    )
    assert (
        previous_warehouse.read("numbers").count(),
        warehouse.reopen().read("numbers").count(),
    ) == (1, 3)


@pytest.mark.parametrize(("grace_hours", "versions"), [(0, 1), (1, 3)])
def test_stream_deletes_old_versions_after_grace_period(
    spark, warehouse_over, shared, tmp_path, grace_hours, versions
):
    warehouse = warehouse_over()
    settings = replace(SETTINGS, reader_grace_hours=grace_hours)
    for seq in range(3):
        pq.write_table(
            make_arrow_table(
                "service_replies", [make_reply(seq, "store", 7, result("1"))]
            ),
            tmp_path / f"{seq}.pq",
        )
    replies_df = spark.readStream.load(
        str(tmp_path),
        "parquet",
        DECLARED_SCHEMAS["service_replies"],
        maxFilesPerTrigger=1,
    )

    def write_batch(batch_df):
        warehouse.commit(Replace("latest", checkpoint(batch_df)))

    start_stream(
        replies_df, warehouse, settings, "latest", write_batch
    ).awaitTermination()
    assert len(list(Path(warehouse.root).glob("latest/*"))) == versions and not any(
        shared.iterdir()
    )
    assert values(warehouse.read("latest"), "entry_id") == [(7,)]
