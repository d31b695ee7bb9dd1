"""Query the current rows of all tracked tables as a single table with a common row key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import Catalog
from tillwire.functions.keys import entry_key2, extract_stored_key
from tillwire.functions.payloads import empty_payload, image_payload, row_payload
from tillwire.functions.structs import with_columns_evaluated_once
from tillwire.operators.joins import JoinProbe, salted_join
from tillwire.schemas import ROW_KEY

type Tables = Mapping[str, DataFrame]
type Arrangement = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_row_keys(
    tables: Tables, catalog: Catalog, dataset: str, *extra_cols: Column
) -> DataFrame:
    """Select the row keys of a dataset's tracked rows, plus ``extra_cols`` computed from those rows."""
    specs = catalog.tables_in(dataset)
    df = tables[dataset]
    if specs[0].as_images:
        df = df.filter(F.col("table_name").isin([spec.name for spec in specs]))
    return df.select(
        "source_id",
        *(key.alias(name) for name, key in extract_stored_key(specs[0]).items()),
        *extra_cols,
    )


def get_current_keys(tables: Tables, catalog: Catalog) -> DataFrame:
    """Return the row key of every current row."""
    return union_all(
        select_row_keys(tables, catalog, dataset) for dataset in catalog.datasets
    )


def to_dataset_keys(
    row_keys: DataFrame, catalog: Catalog, dataset: str, schema: StructType
) -> DataFrame:
    """Select the row keys that apply to a tracked or child ``dataset``, renamed and cast to its key columns."""
    specs = catalog.tables_in(dataset) or [
        s for s in catalog.tables for link in s.children if link.dataset == dataset
    ]
    source_cols = (
        ("table_name", "key1")
        if dataset in catalog.datasets and specs[0].as_images
        else ("key1", "key2")
    )
    column_mapping = dict(zip(source_cols, catalog.key_columns(dataset), strict=False))
    key_cols = (
        F.col(source).try_cast(schema[target].dataType).alias(target)
        for source, target in column_mapping.items()
    )
    return row_keys.filter(
        F.col("table_name").isin([spec.name for spec in specs])
    ).select("source_id", *key_cols)


def read_pruned_tables(
    read: Callable[..., DataFrame], catalog: Catalog, row_keys: DataFrame
) -> Tables:
    """Read the tracked tables via ``read(dataset, only=filter)``, pruned to approximately the rows in ``row_keys``."""
    probe = JoinProbe(row_keys, ROW_KEY)

    def prune_dataset(dataset: str, df: DataFrame) -> DataFrame:
        key_cols = extract_stored_key(catalog.tables_in(dataset)[0])
        return probe.narrow(df.withColumns(key_cols)).drop(
            *(name for name in key_cols if name not in df.columns)
        )

    return {
        dataset: read(dataset, only=partial(prune_dataset, dataset))
        for dataset in catalog.datasets
    }


def prune_tables(tables: Tables, catalog: Catalog, row_keys: DataFrame) -> Tables:
    """Prune already loaded tables in the same way as ``read_pruned_tables``."""
    return read_pruned_tables(
        lambda dataset, only: only(tables[dataset]), catalog, row_keys
    )


def with_row_key(entries: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``key1`` and ``key2`` to outbox entries; ``key2`` is null if the entry does not reference a row."""
    return with_columns_evaluated_once(
        entries.withColumn("key1", F.col("key1_val")), key2=entry_key2(catalog)
    )


def filter_entries_with_row_key(entries: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the outbox entries that reference a row, with their row key, whether or not the row exists."""
    return with_row_key(entries, catalog).filter("key2 IS NOT NULL")


def with_row_found(entries: DataFrame, tables: Tables, catalog: Catalog) -> DataFrame:
    """Add the row key and a ``row_found`` flag indicating whether each outbox entry's row exists."""
    existing_keys = get_current_keys(tables, catalog).withColumn(
        "row_found", F.lit(True)
    )
    joined = salted_join(
        with_row_key(entries, catalog), existing_keys, ROW_KEY, "id", "left"
    )
    return joined.withColumn("row_found", F.isnotnull("row_found"))


def _pack_rows_as_structs(tables: Tables, catalog: Catalog) -> tuple[DataFrame, Column]:
    """Return all current rows with one struct column per dataset, and the expression that encodes their payload.

    Encoding is deferred so that joins shuffle compact typed values instead of name-value strings.
    """

    def pack_dataset(dataset: str) -> DataFrame:
        as_images = catalog.tables_in(dataset)[0].as_images
        data_cols = (
            ["image"]
            if as_images
            else [name for name in tables[dataset].columns if name != "source_id"]
        )
        public_cols = [
            f"`{name}`"
            for name in data_cols
            if name.upper() not in catalog.private_columns
        ]
        return select_row_keys(
            tables, catalog, dataset, F.struct(*public_cols).alias(f"_{dataset}")
        )

    packed_rows = union_all(pack_dataset(dataset) for dataset in catalog.datasets)

    def encode_payload(dataset: str) -> Column:
        row = F.col(f"_{dataset}")
        schema = packed_rows.schema[f"_{dataset}"].dataType
        if catalog.tables_in(dataset)[0].as_images:
            return F.when(
                row.isNotNull(), image_payload(row["image"], catalog.private_columns)
            )
        return F.when(
            row.isNotNull(), row_payload(row, schema, catalog.private_columns)
        )

    return packed_rows, F.coalesce(
        *(encode_payload(dataset) for dataset in catalog.datasets), empty_payload()
    )


def encode_rows(
    tables: Tables, catalog: Catalog, beside: DataFrame | None = None
) -> DataFrame:
    """Return each current row's key and a ``payload`` built from its table's columns.

    Args:
        beside: extra columns to full outer join on the row key before encoding. Keys with no row get a null payload.
    """
    packed_rows, payload = _pack_rows_as_structs(tables, catalog)
    if beside is None:
        return packed_rows.select(*ROW_KEY, payload.alias("payload"))
    joined = beside.join(packed_rows.withColumn("_found", F.lit(True)), ROW_KEY, "full")
    return joined.select(
        *beside.columns, F.when(F.col("_found"), payload).alias("payload")
    )


def with_current_row(
    df: DataFrame,
    tables: Tables,
    catalog: Catalog,
    salt: str | None = None,
    arrange: Arrangement | None = None,
) -> DataFrame:
    """Add ``row_found`` and the current ``payload`` for each row key; the payload is empty if no row matches.

    Args:
        salt: a column that varies within a key, used to salt the join when keys may be skewed.
        arrange: repartitions or sorts the result before payloads are built, to avoid shuffling them.
    """
    packed_rows, payload = _pack_rows_as_structs(tables, catalog)
    packed_rows = packed_rows.withColumn("row_found", F.lit(True))
    joined = (
        salted_join(df, packed_rows, ROW_KEY, salt, "left")
        if salt
        else df.join(packed_rows, ROW_KEY, "left")
    )
    joined = arrange(joined) if arrange else joined
    return joined.select(
        *df.columns,
        F.isnotnull("row_found").alias("row_found"),
        payload.alias("payload"),
    )


def hydrate_changes(
    entries: DataFrame,
    tables: Tables,
    catalog: Catalog,
    budgeted: bool = False,
    arrange: Arrangement | None = None,
) -> DataFrame:
    """Enrich each outbox entry with the current state of the row that it references.

    Adds the row key, ``row_found``, ``payload`` and ``lookup``: ``found``, ``missing``, or ``unknown`` if the
    entry does not reference a row. Deletes get an empty payload, even if the key has been reused.

    Args:
        budgeted: whether each till's entries are capped by a request budget, so hot key detection can be skipped.
        arrange: see ``with_current_row``.
    """
    lookup = (
        F.when(F.col("key2").isNull(), "unknown")
        .when(F.col("row_found"), "found")
        .otherwise("missing")
    )
    payload = F.when(F.col("op") == "D", empty_payload()).otherwise(F.col("payload"))
    hydrated = with_current_row(
        with_row_key(entries, catalog),
        tables,
        catalog,
        None if budgeted else "id",
        arrange,
    )
    return hydrated.withColumns({"lookup": lookup, "payload": payload})
