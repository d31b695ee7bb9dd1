"""Shared settings, input readers and reference SQL loaders for the predefined queries."""

from __future__ import annotations

import re
from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillwire.settings import Settings
from tillwire.sources.scratch import new_shared_path
from tillwire.sources.tables import Source
from tillwire.sources.warehouse import Warehouse

# End of the quarter that the queries report on.
NOW = datetime(2024, 4, 1)
SETTINGS = Settings(request_budget=500, failure_limit=10, retention_days=30, as_of=NOW)
CATALOG = SETTINGS.catalog


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return Source(spark, data_dir).read(name)


def tracked_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the tracked input tables, keyed by name."""
    return Source(spark, data_dir).read_all(CATALOG.datasets)


def fresh_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an empty warehouse with ``data_dir`` as its source."""
    return Warehouse(
        Source(spark, data_dir),
        new_shared_path(spark, "warehouse"),
        SETTINGS.till_groups,
    )


def _read_sql_file(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that the statement declares on its first line, as ``-- with: a, b``."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> str:
        header_match = re.match(r"-- with: (.*)", sql)
        for name in header_match[1].split(", ") if header_match else ():
            if name not in ctes:
                ctes[name] = collect_dependencies(_read_sql_file(f"shared/{name}"))
        return sql

    collect_dependencies(statement)
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def load_duckdb_sql(name: str) -> str:
    """Load the DuckDB SQL that computes the named query's expected result independently of Spark."""
    return prepend_shared_ctes(_read_sql_file(name))
