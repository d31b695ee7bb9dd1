"""Job that copies the tills' tables from the source into the warehouse."""

from __future__ import annotations

from tillwire.catalog import Catalog
from tillwire.session import run_in_parallel
from tillwire.sources.warehouse import Replace, Warehouse


def get_till_table_keys(catalog: Catalog) -> dict[str, list[str]]:
    """Map each of a till's business and log tables to its required key columns."""
    datasets = [
        name for name in catalog.datasets if not catalog.tables_in(name)[0].as_images
    ]
    business_table_keys = {
        name: catalog.key_columns(name) for name in (*datasets, *catalog.child_datasets)
    }
    return business_table_keys | {"outbox": ["id"], "inbox": ["id"]}


def stage_tables(warehouse: Warehouse, keys_by_table: dict[str, list[str]]) -> None:
    """Copy tables with their source schema, partitioned by till, so that later jobs avoid reading the source.

    Tables already in the warehouse are skipped, since jobs may have modified them.

    Raises:
        ValueError: before anything is written, if a table is missing a key column listed in ``keys_by_table``.
    """
    names = [name for name in keys_by_table if name not in warehouse.saved_tables]
    tables = run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.source.scan(name, keys_by_table[name]),
        names,
    )
    warehouse.commit(
        *(
            Replace(name, table, by_till=True)
            for name, table in zip(names, tables, strict=True)
        )
    )
