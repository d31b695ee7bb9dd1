from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.helpers import session_conf, write_tables
from tests.odd_chain import generate_edge_case_tables
from tillwire.operators import sizing, skew
from tillwire.session import build_session
from tillwire.sources.tables import Source
from tillwire.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def chain() -> str:
    """Return the data directory for a retail chain with twenty tills."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_chain(tmp_path_factory) -> str:
    """Return the data directory for a small retail chain in which most rows are edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("odd_chain"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force large-scale code paths on small inputs: many blocks and tiers per till, hot keys, and no broadcast joins.

    The session time zone has a daylight saving time gap on the last day of the data.
    """
    monkeypatch.setattr(skew, "BLOCK_BITS", 3)
    monkeypatch.setattr(skew, "TIER_BITS", 2)
    monkeypatch.setattr(skew, "UNTIERED_BYTES", 0)
    monkeypatch.setattr(sizing, "HOT_ROWS", 3)
    monkeypatch.setattr(sizing, "SAMPLE_FRACTION", 1.0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
        "spark.sql.optimizer.windowGroupLimitThreshold": "-1",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def few_broadcasts(spark):
    """Lower the broadcast threshold so that no table fits, but bitmasks of a few thousand ids still do."""
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "400"}):
        yield


@pytest.fixture
def warehouse_over(spark, tmp_path_factory):
    """Return a factory that opens an empty warehouse over a source directory or tables given as lists of rows."""

    def open_warehouse(folder: str | None = None, **tables: list[dict]) -> Warehouse:
        folder = folder or write_tables(tmp_path_factory.mktemp("source"), **tables)
        return Warehouse(
            Source(spark, folder),
            str(tmp_path_factory.mktemp("warehouse")),
            till_groups=2,
        )

    return open_warehouse
