"""Job that runs the initial load of each till's sales, catalogue, outbox and inbox from its database.

A till's queues resume where its own sync stopped. Tables are read one at a time, so the till should be closed for
business during the load.

Saved tables: ``tills``, ``outbox``, ``inbox``, every business table, ``last_ids``, ``last_inbox_ids`` and
``last_seen_ids``, the highest id read from each till's own outbox.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.operators.capture import get_last_issued_ids
from tillwire.operators.joins import skew_safe_join
from tillwire.operators.rows import Tables, union_all
from tillwire.operators.skew import hash_block
from tillwire.plans.ledgers import last_ids, record_last_ids
from tillwire.plans.rereading import align_to_table_schema
from tillwire.session import run_in_parallel
from tillwire.settings import Settings
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.till_databases import (
    LOG_TABLES,
    TillDatabase,
    is_till_at_locations,
    read_till,
)
from tillwire.sources.warehouse import Append, Replace, Upsert, Warehouse, Write

log = logging.getLogger(__name__)

# Each database is a separate scan, so this limits both the query plan size and the work lost on failure.
TILLS_PER_COMMIT = 64
# Raised by Spark, JDBC or the file system when a till is offline, is locked or has an unexpected schema.
TILL_ERRORS = (Py4JJavaError, PySparkException, ValueError, OSError)


class TillBatch(NamedTuple):
    """The tables of each location that opened successfully, and the error for each that failed."""

    tables: dict[TillDatabase, Tables]
    errors: dict[TillDatabase, str]

    def stacked(self) -> Tables:
        """Union each table across all locations in the batch."""
        names = dict.fromkeys(
            name for tables in self.tables.values() for name in tables
        )
        return {
            name: union_all(
                tables[name] for tables in self.tables.values() if name in tables
            )
            for name in names
        }


def summarize_error(error: Exception) -> str:
    """Return the first line of the message of a ``TILL_ERRORS`` exception."""
    return str(
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    ).partition("\n")[0]


def open_tills(
    spark: SparkSession, settings: Settings, tills: Sequence[TillDatabase], purpose: str
) -> Iterator[TillBatch]:
    """Open locations in batches, logging a warning for each that is offline or missing a table or key column."""

    def try_read_till(till: TillDatabase) -> Tables | str:
        try:
            tables = read_till(spark, till, settings.catalog, settings.source_options)
        except TILL_ERRORS as error:
            log.warning(
                "till %s is not %s: %s", till.source_id, purpose, summarize_error(error)
            )
            return summarize_error(error)
        is_at_location = is_till_at_locations([till], settings.till_databases)
        return {name: df.filter(is_at_location) for name, df in tables.items()}

    for batch in batched(tills, TILLS_PER_COMMIT):
        results = dict(
            zip(batch, run_in_parallel(spark, try_read_till, batch), strict=True)
        )
        errors = {
            till: error for till, error in results.items() if isinstance(error, str)
        }
        yield TillBatch(
            {till: tables for till, tables in results.items() if till not in errors},
            errors,
        )


def onboard_tills(warehouse: Warehouse, settings: Settings) -> None:
    """Load the tills in till_databases that are not yet in the warehouse.

    A till that cannot be read is skipped until the next run.
    """
    # A till that was ever issued an id counts as known, since its own ids would collide with that one.
    till_records = union_all(
        [
            last_ids(warehouse),
            *([warehouse.read("tills")] if warehouse.has("tills") else []),
        ]
    )
    with ScratchDir(warehouse.spark) as scratch:
        known_tills = scratch.keep(till_records.select("source_id").distinct())
        matched_tills = known_tills.filter(
            F.col("source_id").isin(
                [till.source_id for till in settings.till_databases]
            )
        )
        ids_to_skip = {row.source_id for row in matched_tills.collect()}
        tills = [
            till
            for till in settings.till_databases
            if till.source_id not in ids_to_skip
        ]
        for batch in open_tills(warehouse.spark, settings, tills, "onboarded"):
            if batch.tables:
                _copy_new_tills(warehouse, batch.stacked(), known_tills)


def _copy_new_tills(
    warehouse: Warehouse, tables: Tables, known_tills: DataFrame
) -> None:
    """Append all rows of the tills that are not in ``known_tills``, in a single commit."""
    with ScratchDir(warehouse.spark, compact=True) as scratch:
        batch_tills = union_all(
            df.select("source_id") for df in tables.values()
        ).distinct()
        new_tills = scratch.keep(
            batch_tills.join(known_tills, "source_id", "left_anti")
        )
        if new_tills.isEmpty() and all(map(warehouse.has, tables)):
            return
        new_rows = {
            name: skew_safe_join(
                df, new_tills, ["source_id"], hash_block(*df.columns[1:3]), "left_semi"
            )
            for name, df in tables.items()
        }
        # Materialize the logs so that the last ids match exactly the entries that are saved.
        new_rows |= {name: scratch.keep(new_rows[name]) for name in LOG_TABLES}
        warehouse.commit(
            *(
                write
                for name, df in new_rows.items()
                for write in _prepare_append_writes(warehouse, name, df)
            ),
            *(record_last_ids(warehouse, new_rows[name], name) for name in LOG_TABLES),
            Upsert(
                "last_seen_ids",
                new_tills.join(
                    get_last_issued_ids(new_rows["outbox"]), "source_id", "left"
                ),
                ["source_id"],
            ),
        )


def _prepare_append_writes(
    warehouse: Warehouse, name: str, df: DataFrame
) -> list[Write]:
    if not warehouse.has(name):
        return [Replace(name, df, by_till=True)]
    schema_writes, aligned_df = align_to_table_schema(warehouse, name, df)
    return [*schema_writes, Append(name, aligned_df)]
