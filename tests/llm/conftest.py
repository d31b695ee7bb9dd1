from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.helpers import session_conf
from tillwire.llm import bloom, texts
from tillwire.operators import sizing


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the data directory for a corpus of 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-scale code paths on small inputs: many chunks, sliced and saturated Bloom filters, salted joins."""
    monkeypatch.setattr(texts, "CHUNK_BYTES", 300)
    monkeypatch.setattr(bloom, "HASHES_PER_SLICE", 200)
    monkeypatch.setattr(bloom, "MOST_FILTER_BYTES", 32)
    monkeypatch.setattr(sizing, "HOT_ROWS", 5)
    monkeypatch.setattr(sizing, "SAMPLE_FRACTION", 1.0)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
