"""Spark session setup for the CLI, and helpers that work with any session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import tillwire

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One hot key can account for much of a log, so split skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid the sort when every partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One job generates more classes than the default cache size of 100, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("tillwire").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_conf(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply the ``conf`` settings that are not already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(conf[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so it does not have to be installed on the executors."""
    cloudpickle.register_pickle_by_value(tillwire)


def run_in_parallel[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that short jobs do not leave the cluster idle.

    All actions finish before the first error is raised. They inherit the caller's job group and context.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
