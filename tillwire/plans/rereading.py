"""Refresh saved copies of business tables by rereading from the source each row that a new entry references.

A request carries the row's current state, and an empty payload tells the service that the row does not exist. A stale
copy missing a new sale would therefore lose that sale. Rows that no new entry references stay unchanged or purged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.operators.joins import JoinProbe
from tillwire.operators.key_filters import filter_by_keys
from tillwire.operators.rows import (
    Tables,
    filter_entries_with_row_key,
    to_dataset_keys,
    union_all,
)
from tillwire.schemas import ROW_KEY
from tillwire.session import run_in_parallel
from tillwire.sources.scratch import ScratchDir
from tillwire.sources.warehouse import (
    TOMBSTONE_COLUMN,
    KeyFilter,
    Replace,
    Upsert,
    Warehouse,
    Write,
)


def list_copied_tables(warehouse: Warehouse, catalog: Catalog) -> list[str]:
    """List the source business tables that the warehouse now reads from its own copy."""
    return [
        name
        for name in catalog.business_datasets
        if name in warehouse.saved_tables and warehouse.source.has(name)
    ]


def read_original(warehouse: Warehouse, name: str, only: KeyFilter) -> DataFrame:
    """Read a business table from the source, falling back to the warehouse if the source does not have it."""
    return (
        only(warehouse.source.read(name))
        if warehouse.source.has(name)
        else warehouse.read(name, only=only)
    )


def reread_rows(
    entries: DataFrame, source_tables: Tables, catalog: Catalog, scratch: ScratchDir
) -> Tables:
    """Return, per table, the rows referenced by ``entries`` or their child rows, plus a tombstone for each key."""
    if not source_tables:
        return {}
    referenced_keys = scratch.keep(
        filter_entries_with_row_key(entries, catalog).select(*ROW_KEY).distinct()
    )

    def reread_table(name: str) -> DataFrame:
        keys = to_dataset_keys(
            referenced_keys, catalog, name, source_tables[name].schema
        )
        candidates = JoinProbe(keys, keys.columns).narrow(source_tables[name])
        matched = filter_by_keys(
            candidates, keys, keys.columns, "left_semi", may_be_hot=True
        )
        return scratch.keep(
            union_all([matched, keys.withColumn(TOMBSTONE_COLUMN, F.lit(True))])
        )

    return dict(
        zip(
            source_tables,
            run_in_parallel(entries.sparkSession, reread_table, source_tables),
            strict=True,
        )
    )


def update_copies(
    warehouse: Warehouse, updates: Tables, catalog: Catalog
) -> list[Write]:
    """Build the writes that upsert the result of ``reread_rows``, replacing saved rows with the same keys."""
    writes: list[Write] = []
    for name, df in updates.items():
        schema_writes, aligned_df = align_to_table_schema(warehouse, name, df)
        writes += [
            *schema_writes,
            Upsert(name, aligned_df, ["source_id", *catalog.key_columns(name)]),
        ]
    return writes


def align_to_table_schema(
    warehouse: Warehouse, name: str, df: DataFrame
) -> tuple[list[Write], DataFrame]:
    """Return any write needed to first save the table or widen its schema, and ``df`` aligned to that schema."""
    table = warehouse.read(name)
    aligned_df = union_all([table.limit(0), df])
    if (
        name in warehouse.saved_tables
        and aligned_df.drop(TOMBSTONE_COLUMN).dtypes == table.dtypes
    ):
        return [], aligned_df
    return [
        Replace(
            name, union_all([table, df.limit(0)]).drop(TOMBSTONE_COLUMN), by_till=True
        )
    ], aligned_df
