"""Read a till's local database and map its tables to the chain-wide schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import Catalog, TableSpec
from tillwire.functions.structs import named
from tillwire.functions.text import to_text
from tillwire.schemas import DECLARED_SCHEMAS
from tillwire.session import run_in_parallel
from tillwire.sources.tables import (
    Source,
    empty_table,
    is_database,
    require_keys,
    scan_database,
)

# A till's settings and log tables, and the mapping from its log column names to the chain-wide names.
_SCHEMA = "APP"
_SETTINGS = "APP.RESOURCES"
LOG_TABLES = {"outbox": "APP.SYNCDATAOUT", "inbox": "APP.SYNCDATAIN"}
LOG_COLUMNS = {
    "tablename": "table_name",
    "otype": "op",
    "tablekey1idname": "key1_name",
    "tablekey1idval": "key1_val",
    "tablekey2idname": "key2_name",
    "tablekey2idval": "key2_val",
    "keyname": "key_name",
    "keyval": "key_val",
    "crdate": "created_at",
    "updatedate": "updated_at",
    "attemptscount": "attempts",
    "applieddate": "applied_at",
}


@dataclass(frozen=True)
class TillDatabase:
    """The location of a till's tables, with the till's source ID and host name.

    ``url`` is a JDBC URL or a folder with the same layout as a source. A folder may omit ``source_id``, in which case
    it holds all tills that are not listed individually.
    """

    source_id: int | None
    url: str = field(repr=False)
    host: str | None = None

    def __post_init__(self) -> None:
        if self.source_id is None and is_database(self.url):
            raise ValueError("a till's database needs a source_id")


def is_till_at_locations(
    selected_locations: Iterable[TillDatabase], all_locations: Iterable[TillDatabase]
) -> Column:
    """Return a predicate matching rows whose till is stored at one of ``selected_locations``."""
    selected_ids = {till.source_id for till in selected_locations}
    if None in selected_ids:
        return ~F.col("source_id").isin(
            [
                till.source_id
                for till in all_locations
                if till.source_id not in selected_ids
            ]
        )
    return F.col("source_id").isin(sorted(selected_ids))


def get_child_table_name(dataset: str) -> str:
    """Return the qualified name of an untracked table in a till's database."""
    return f"{_SCHEMA}.{dataset.upper()}"


def read_till(
    spark: SparkSession,
    till: TillDatabase,
    catalog: Catalog,
    options: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Read every table the jobs need from a till, keyed by dataset. Columns may vary between tills.

    A till is a small machine, so each table is read over one connection unless ``options`` sets ``numPartitions``.

    Raises:
        ValueError: if a table is missing a key column.
    """
    if not is_database(till.url):
        return _read_folder(Source(spark, till.url), catalog)

    def read_table(table: str, *keys: str) -> DataFrame:
        df = scan_database(spark, till.url, table, {"numPartitions": "1", **options})
        # The cast drops this till's column length limits, which may not apply to other tills.
        normalized_df = df.select(
            *(
                F.col(f"`{c.name}`").cast(c.dataType).alias(c.name.lower())
                for c in df.schema
            )
        )
        require_keys(table, normalized_df.columns, map(str.lower, keys))
        return normalized_df

    tables = {
        "tills": _select_till_identity(read_table(_SETTINGS, "name"), till, catalog)
    }
    tables |= {
        name: read_table(table, "id").withColumnsRenamed(LOG_COLUMNS)
        for name, table in LOG_TABLES.items()
    }
    for spec in catalog.tables:
        df = read_table(spec.name, *spec.keys)
        df = _to_row_images(df, spec) if spec.as_images else df
        tables[spec.dataset] = (
            tables[spec.dataset].union(df) if spec.dataset in tables else df
        )
    tables |= {
        name: read_table(get_child_table_name(name), *catalog.key_columns(name))
        for name in catalog.child_datasets
    }
    target = catalog.inbound
    flag_columns = {target.current_flag: F.lit(True)} if target.current_flag else {}
    tables[target.dataset] = read_table(target.name, target.key).withColumns(
        flag_columns
    )
    return {name: _to_chain_schema(df, name, till) for name, df in tables.items()}


def _read_folder(source: Source, catalog: Catalog) -> dict[str, DataFrame]:
    def read_table(name: str) -> DataFrame:
        if name in LOG_TABLES and not source.has(name):
            return empty_table(source.spark, DECLARED_SCHEMAS[name])
        return (
            source.read(name)
            if name in DECLARED_SCHEMAS
            else source.scan(name, catalog.key_columns(name))
        )

    names = [
        "tills",
        *LOG_TABLES,
        *catalog.business_datasets,
        *filter(source.has, [catalog.inbound.dataset]),
    ]
    return dict(
        zip(names, run_in_parallel(source.spark, read_table, names), strict=True)
    )


def _select_till_identity(
    settings: DataFrame, till: TillDatabase, catalog: Catalog
) -> DataFrame:
    """Select the till's host and name setting. Other settings are irrelevant to the sync and are not copied."""
    name_settings_df = settings.filter(F.col("name") == catalog.name_setting)
    setting = F.min_by(F.struct("id", "name", "restype", "content"), "id")
    return name_settings_df.agg(
        F.lit(till.host).alias("host"),
        F.array_compact(F.array(setting)).alias("resources"),
    )


def _to_row_images(df: DataFrame, spec: TableSpec) -> DataFrame:
    text_columns = {
        column.name.upper(): to_text(F.col(f"`{column.name}`"), column.dataType)
        for column in df.schema
    }
    image = F.to_json(named(**text_columns), {"ignoreNullFields": "false"})
    return df.select(
        F.lit(spec.name).alias("table_name"),
        text_columns[spec.keys[0]].alias("row_key"),
        image.alias("image"),
    )


def _to_chain_schema(df: DataFrame, dataset: str, till: TillDatabase) -> DataFrame:
    with_source_df = df.select(
        F.lit(till.source_id).cast("bigint").alias("source_id"), "*"
    )
    if dataset not in DECLARED_SCHEMAS:
        return with_source_df
    return with_source_df.select(
        *(
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(DECLARED_SCHEMAS[dataset])
        )
    )
