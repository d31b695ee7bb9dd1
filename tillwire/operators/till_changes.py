"""Build and apply the changes that sync a till's local tables with the warehouse copy.

Each change has a row key, an ``op`` and ``new_values`` as text. Changes sort by ``delete_order``, then ``step``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import Catalog
from tillwire.functions.keys import (
    lookup_by_table,
    pack_text,
    pack_text_columns,
    unpack_text,
)
from tillwire.functions.payloads import empty_payload, parse_typed_columns
from tillwire.functions.states import APPLIED
from tillwire.functions.structs import named
from tillwire.functions.text import to_text
from tillwire.operators.capture import capture_snapshot_diff
from tillwire.operators.id_sets import IdBitmap
from tillwire.operators.joins import join_by_id_blocks
from tillwire.operators.key_filters import filter_by_keys
from tillwire.operators.retention import purge_plan
from tillwire.operators.rows import Tables, get_current_keys, to_dataset_keys, union_all
from tillwire.schemas import ENTRY_KEY, ROW_KEY
from tillwire.sources.scratch import checkpoint
from tillwire.sources.till_databases import LOG_TABLES, get_child_table_name


class WriteStep(IntEnum):
    """Write order. A log entry is written after the row it refers to, so a partial write never overstates progress."""

    INBOUND_ROWS = 1
    INBOX = 2
    DELIVERY_STATES = 3
    PURGED_CHILDREN = 4
    PURGED_ROWS = 5
    PURGED_ENTRIES = 6


def _to_changes(rows: DataFrame, step: WriteStep, **overrides: Column) -> DataFrame:
    """Convert rows to change records: deletes by a single-column key, unless ``overrides`` specify otherwise."""
    defaults = {
        "key2": F.lit(""),
        "op": F.lit("D"),
        "step": F.lit(step.value),
        "new_values": empty_payload(),
    }
    return rows.withColumns(defaults | overrides).select(
        *ROW_KEY, "op", "delete_order", "step", "new_values"
    )


def row_changes(
    own: DataFrame,
    copy: DataFrame,
    key: str,
    table: str,
    step: WriteStep,
    private: Collection[str],
) -> DataFrame:
    """Diff the tills' ``own`` rows against ``copy`` on their shared columns; return inserts, updates and deletes."""
    fields = [
        field
        for field in copy.schema
        if field.name in own.columns and field.name.upper() not in private
    ]
    before, after = (
        rows.select(*(F.col(f.name).cast(f.dataType) for f in fields))
        for rows in (own, copy)
    )
    text_columns = {
        f.name.upper(): to_text(F.col(f"row.{f.name}"), f.dataType, 6)
        for f in fields
        if f.name != "source_id"
    }
    # Nest the columns in a struct to avoid collisions, as log tables have their own ``op`` and ``table_name``.
    snapshots = (
        rows.select("source_id", F.col(key).alias("key"), F.struct("*").alias("row"))
        for rows in (before, after)
    )
    new_values = F.array(
        *(
            named(name=F.lit(name), value=text_columns[name])
            for name in sorted(text_columns)
        )
    )
    return _to_changes(
        capture_snapshot_diff(*snapshots, ["source_id", "key"]),
        step,
        table_name=F.lit(table),
        key1=F.col("key").cast("string"),
        op=F.col("op"),
        delete_order=F.lit(0).cast("bigint"),
        new_values=F.when(F.col("op") == "D", empty_payload()).otherwise(new_values),
    )


def build_purge_changes(
    purged: DataFrame,
    anchors: DataFrame,
    own: Tables,
    copy: Tables,
    modified_keys: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Build the deletes that replay a purge on the tills' ``own`` tables, by sale and in reverse order within a sale.

    Args:
        purged: ``id`` and row key of the entries that the purge removed.
        copy: the purged tables. Rows that have since been reinserted there are retained.
        modified_keys: keys of rows that a till has changed since it was read. These and their children are retained.
    """
    delivered = union_all([purged, anchors]).select(*ENTRY_KEY).distinct()
    delete_plan = purge_plan(
        delivered.withColumns({"status": F.lit(APPLIED), "table_name": F.lit("")}),
        anchors.distinct(),
    )
    entries = checkpoint(
        join_by_id_blocks(
            pack_text_columns(purged),
            delete_plan.select(*ENTRY_KEY, "delete_order"),
            ENTRY_KEY,
        )
    )

    def find_keys_to_delete(
        purged_entries: DataFrame, existing_keys: DataFrame, retained_keys: DataFrame
    ) -> DataFrame:
        earliest_deletes = purged_entries.groupBy(*ROW_KEY).agg(
            F.min("delete_order").alias("delete_order")
        )
        to_delete = earliest_deletes.join(existing_keys, ROW_KEY, "left_semi").join(
            retained_keys, ROW_KEY, "left_anti"
        )
        return to_delete.withColumns(
            {name: unpack_text(F.col(name)) for name in ROW_KEY[1:]}
        )

    def build_child_deletes(parent: str, dataset: str, foreign_key: str) -> DataFrame:
        parent_key = (
            "source_id",
            F.lit(parent),
            F.col(foreign_key).cast("string"),
            F.lit(""),
        )
        existing_keys, retained_keys = (
            tables[dataset].select(*parent_key).toDF(*ROW_KEY) for tables in (own, copy)
        )
        existing_keys, retained_keys = (
            pack_text_columns(keys).distinct()
            for keys in (existing_keys, retained_keys.unionByName(modified_keys))
        )
        # Match child rows on the entry's first key only, even if its key names are wrong.
        parent_entries = entries.filter(
            F.col("table_name") == pack_text(F.lit(parent))
        ).withColumn("key2", F.lit(b""))
        return _to_changes(
            find_keys_to_delete(parent_entries, existing_keys, retained_keys),
            WriteStep.PURGED_CHILDREN,
            table_name=F.lit(get_child_table_name(dataset)),
        )

    retained_row_keys = get_current_keys(copy, catalog).unionByName(modified_keys)
    rows_to_delete = find_keys_to_delete(
        entries,
        pack_text_columns(get_current_keys(own, catalog)),
        pack_text_columns(retained_row_keys),
    )
    entries_to_delete = IdBitmap(own["outbox"], ENTRY_KEY).keep(entries)
    outbox_table = F.lit(LOG_TABLES["outbox"])
    return union_all(
        [
            *(
                build_child_deletes(spec.name, link.dataset, link.column)
                for spec in catalog.tables
                for link in spec.children
            ),
            _to_changes(rows_to_delete, WriteStep.PURGED_ROWS, key2=F.col("key2")),
            _to_changes(
                entries_to_delete,
                WriteStep.PURGED_ENTRIES,
                table_name=outbox_table,
                key1=F.col("id").cast("string"),
            ),
        ]
    )


@dataclass(frozen=True)
class TableEdit:
    """A delete or upsert on ``dataset`` (``table`` in the database). ``rows`` holds the typed keys or records."""

    table: str
    dataset: str
    keys: Sequence[str]
    rows: DataFrame
    deletes: bool

    def applied_to(self, table: DataFrame) -> DataFrame:
        """Return ``table`` with this edit applied. Idempotent; columns missing from the edit keep their values."""
        if self.deletes:
            return filter_by_keys(
                table, self.rows, self.keys, "left_anti", may_be_hot=True
            )
        value_columns = [name for name in self.rows.columns if name not in self.keys]
        matched, unmatched = IdBitmap(self.rows, self.keys).split(table)
        joined = join_by_id_blocks(
            matched,
            self.rows.select(*self.keys, F.struct(*value_columns).alias("_new")),
            self.keys,
            "full",
        )
        merged_columns = {
            name: F.expr(f"if(_new IS NULL, `{name}`, _new.`{name}`)")
            for name in value_columns
        }
        return (
            joined.withColumns(merged_columns)
            .select(*table.columns)
            .unionByName(unmatched)
        )


def build_table_edits(
    changes: DataFrame, schemas: Mapping[str, StructType], catalog: Catalog
) -> list[TableEdit]:
    """Group ``changes`` into delete and upsert edits per table, ordered by step with children before their parents.

    ``schemas`` define the writable columns and their types.
    """
    target = catalog.inbound
    table_position = lookup_by_table(
        {spec.name: index for index, spec in enumerate(catalog.tables)}
    )
    single_key_tables = {target.name: (target.dataset, target.key.lower())}
    single_key_tables |= {
        table: (dataset, "id") for dataset, table in LOG_TABLES.items()
    }
    single_key_tables |= {
        get_child_table_name(name): (name, catalog.key_columns(name)[0])
        for name in catalog.child_datasets
    }

    def build_edit(table: str, is_delete: bool) -> TableEdit:
        table_changes = changes.filter(
            (F.col("table_name") == table) & ((F.col("op") == "D") == is_delete)
        )
        if table not in single_key_tables:
            dataset = catalog.table(table).dataset
            rows = to_dataset_keys(table_changes, catalog, dataset, schemas[dataset])
            return TableEdit(table, dataset, rows.columns, rows, is_delete)
        dataset, key = single_key_tables[table]
        current_flag = (
            {target.current_flag: F.lit(True)}
            if table == target.name and target.current_flag
            else {}
        )
        key_columns = [F.col("key1").cast(schemas[dataset][key].dataType).alias(key)]
        columns = (
            key_columns
            if is_delete
            else parse_typed_columns(F.map_from_entries("new_values"), schemas[dataset])
        )
        rows = table_changes.select("source_id", *columns).withColumns(current_flag)
        return TableEdit(
            table, dataset, ["source_id", key, *current_flag], rows, is_delete
        )

    edit_groups = changes.select(
        "step", (-table_position).alias("place"), "table_name", F.col("op") == "D"
    ).distinct()
    return [
        build_edit(table, is_delete)
        for _, _, table, is_delete in sorted(edit_groups.fillna(0).collect())
    ]
