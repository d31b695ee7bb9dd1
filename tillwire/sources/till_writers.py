"""Write to a till's tables: in a single transaction for a database, or table by table for a folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwire.session import run_in_parallel
from tillwire.sources.folders import Folder
from tillwire.sources.tables import zstd_writer, validate_sql_identifier

# Spark stages strings as CLOBs, which the till databases cannot compare. This is their maximum VARCHAR length.
_MAX_VARCHAR_LENGTH = 32672


class Merge(NamedTuple):
    """A delete, update or upsert on ``table``, matched on ``keys``. ``rows`` uses the target table's columns."""

    table: str
    keys: Sequence[str]
    rows: DataFrame
    deletes: bool
    inserts: bool


def merge_into_database(
    spark: SparkSession, url: str, merges: Sequence[Merge], options: Mapping[str, str]
) -> None:
    """Execute ``merges`` in order in a single transaction.

    Spark's JDBC writer can only insert, so executors load the rows into staging tables, over one connection each, and
    the driver only issues the MERGE statements. The staging tables are dropped afterwards.
    """
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, str(value))
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    with ExitStack() as cleanup:
        cleanup.callback(connection.close)
        execute = connection.createStatement().execute
        statements = []
        for merge in merges:
            staging_table = f"TILLWIRE_{uuid4().hex.upper()}"
            merge.rows.write.jdbc(
                url, staging_table, properties={**options, "numPartitions": "1"}
            )
            cleanup.callback(execute, f"DROP TABLE {staging_table}")
            statements.append(_build_merge_statement(merge, staging_table))
        connection.setAutoCommit(False)
        cleanup.callback(connection.setAutoCommit, True)
        cleanup.callback(connection.rollback)
        for statement in statements:
            execute(statement)
        connection.commit()


def _build_merge_statement(merge: Merge, staging_table: str) -> str:
    source_exprs = {
        validate_sql_identifier(name): (
            f"CAST(s.{name} AS VARCHAR({_MAX_VARCHAR_LENGTH}))"
            if dtype == "string"
            else f"s.{name}"
        )
        for name, dtype in merge.rows.dtypes
    }
    merge_condition = " AND ".join(
        f"t.{key} = {source_exprs[key]}" for key in merge.keys
    )
    set_clause = ", ".join(
        f"{name} = {expr}"
        for name, expr in source_exprs.items()
        if name not in merge.keys
    )
    actions = [
        (
            "WHEN MATCHED THEN DELETE"
            if merge.deletes
            else f"WHEN MATCHED THEN UPDATE SET {set_clause}"
        )
    ]
    if merge.inserts:
        actions.append(
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(source_exprs)}) VALUES ({', '.join(source_exprs.values())})"
        )
    return f"MERGE INTO {validate_sql_identifier(merge.table)} t USING {staging_table} s ON {merge_condition} {' '.join(actions)}"


def replace_tables_in_folder(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
) -> None:
    """Replace ``tables`` in order, archiving the previous versions under ``_earlier``.

    All tables are staged before the first is swapped in. ``swap_in_staged_tables`` resumes interrupted swaps.
    """
    staging_dir = f"_drafts/{uuid4().hex}"
    table_by_file = {
        f"{index:03d}-{name}.parquet": name for index, name in enumerate(tables)
    }
    run_in_parallel(
        spark,
        lambda file: zstd_writer(tables[table_by_file[file]]).parquet(
            f"{location}/{staging_dir}/{file}"
        ),
        table_by_file,
    )
    Folder(spark, location).move(staging_dir, f"_ready/{uuid4().hex}")
    swap_in_staged_tables(spark, location)


def swap_in_staged_tables(spark: SparkSession, location: str) -> None:
    """Swap in the tables staged by ``replace_tables_in_folder``."""
    folder = Folder(spark, location)
    for version in Folder(spark, f"{location}/_ready").names():
        for staged_file in Folder(spark, f"{location}/_ready/{version}").names():
            table = staged_file.partition("-")[2]
            if folder.has(table):
                folder.move(table, f"_earlier/{version}/{table}")
            folder.move(f"_ready/{version}/{staged_file}", table)
