"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss.

They are Parquet tables rather than ``DataFrame.checkpoint()`` files, which enables column pruning downstream and
gives Spark accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwire.sources.folders import RunScopedFolder
from tillwire.sources.tables import zstd_writer

_active_scratch: ContextVar[ScratchDir | None] = ContextVar("temporary", default=None)


def _shared_folder(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwire-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/tillwire"


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``. A checkpoint directory must be set except in local mode."""
    return f"{_shared_folder(spark)}/{label}-{uuid4().hex}"


def _materialize(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    (zstd_writer(rows) if compact else rows.write).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back, to avoid recomputing a result that is reused.

    Outside ``temporary_checkpoints`` the files are not deleted, since the caller may read them at any later time.
    """
    scratch = _active_scratch.get()
    return (
        scratch.keep(rows)
        if scratch
        else _materialize(rows, new_shared_path(rows.sparkSession, "checkpoint"))
    )


class ScratchDir(RunScopedFolder):
    """A temporary directory for one job's checkpoints, deleted when the ``with`` block exits.

    ``compact`` enables Zstandard compression, trading write time for smaller files.
    """

    def __init__(self, spark: SparkSession, compact: bool = False) -> None:
        super().__init__(spark, f"{_shared_folder(spark)}/scratch")
        self._compact = compact

    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` in this directory. The result is valid until the ``with`` block exits."""
        return _materialize(rows, f"{self.path}/{uuid4().hex}", self._compact)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete every ``checkpoint`` created in the block on exit. All results must be saved before then."""
    with ScratchDir(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)
