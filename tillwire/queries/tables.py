"""Queries for the current state of the tills and their tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.operators import rows, tills
from tillwire.plans.commands import COMMANDS
from tillwire.plans.staging import stage_tables, get_till_table_keys
from tillwire.queries.common import (
    CATALOG,
    SETTINGS,
    fresh_warehouse,
    read,
    tracked_tables,
)
from tillwire.reports import clones
from tillwire.reports.quality import profile_columns
from tillwire.session import run_in_parallel
from tillwire.sources import tables
from tillwire.sources.scratch import new_shared_path
from tillwire.sources.till_databases import LOG_TABLES, TillDatabase


def resolve_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till's sync name, or the reason it is missing, and flag duplicate names."""
    return tills.flag_duplicate_names(
        tills.resolve_sources(read(spark, data_dir, "tills"), CATALOG)
    )


def cloned_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tills that share sale keys or a sync name, e.g. after a database was copied."""
    return clones.cloned_tills(
        *(read(spark, data_dir, name) for name in ("tills", "receipts", "payments")),
        CATALOG,
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tickets table with the schema inferred from the source and validate its key columns."""
    return tables.scan_table(spark, data_dir, "tickets", CATALOG.key_columns("tickets"))


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outbox to a new location and read it back."""
    location = new_shared_path(spark, "copy")
    tables.write_table(read(spark, data_dir, "outbox"), location, "outbox")
    return tables.scan_table(spark, location, "outbox", ["id"])


def scan_till_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the business and log tables, and report row, null and till counts for every staged column."""
    warehouse = fresh_warehouse(spark, data_dir)
    table_keys = get_till_table_keys(CATALOG)
    stage_tables(warehouse, table_keys)
    profiles = {
        name: profile_columns(df)
        for name, df in warehouse.read_all(list(table_keys)).items()
    }
    return rows.union_all(
        profile.select(F.lit(name).alias("dataset"), "*")
        for name, profile in profiles.items()
    )


def encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every current row of the tracked tables as a service payload."""
    return rows.encode_rows(tracked_tables(spark, data_dir), CATALOG)


def write_back_to_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run book, receive and purge, write the results back to a copy of the till tables, and return the changes."""
    warehouse = fresh_warehouse(spark, data_dir)
    location = new_shared_path(spark, "tills")
    table_names = [
        "tills",
        *LOG_TABLES,
        *CATALOG.business_datasets,
        CATALOG.inbound.dataset,
    ]
    run_in_parallel(
        spark,
        lambda name: tables.write_table(warehouse.read(name), location, name),
        table_names,
    )
    settings = replace(SETTINGS, till_databases=(TillDatabase(None, location),))
    for command in ("book", "receive", "purge", "write-back"):
        COMMANDS[command](warehouse, settings)
    return warehouse.read("till_changes")
