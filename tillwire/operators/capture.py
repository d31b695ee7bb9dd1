"""Create outbox entries from captured changes and existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog, ParentLink
from tillwire.functions.clock import timestamp_ntz_literal
from tillwire.functions.keys import lookup_by_table, key_name
from tillwire.operators.feed import filter_valid_changes, suppress_echo
from tillwire.operators.joins import join_by_id_blocks, salted_join
from tillwire.operators.rows import (
    Tables,
    get_current_keys,
    select_row_keys,
    filter_entries_with_row_key,
)
from tillwire.operators.skew import HASH_BLOCKS, hash_block, add_row_numbers
from tillwire.schemas import ENTRY_HEADER, EVENT_KEY, OUTBOX_COLUMNS, ROW_KEY
from tillwire.sources.scratch import checkpoint


def with_entry_header(df: DataFrame, catalog: Catalog, created_at: Column) -> DataFrame:
    """Add ``created_at`` and the row key in outbox format: one or two pairs of column name and value."""
    return df.withColumns(
        {
            "key1_name": key_name(catalog, 0),
            "key1_val": F.col("key1"),
            "key2_name": key_name(catalog, 1),
            "key2_val": F.when(F.col("key2") != "", F.col("key2")),
            "created_at": created_at,
        }
    )


def capture_tables(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Build one change log for all tracked tables, with ``seq`` and an entry header per valid, non-echo change.

    Inserts and updates carry the new key and deletes the old one. No-op updates are logged like any
    other update.
    """
    changes = filter_valid_changes(suppress_echo(feed, catalog), catalog)
    deduplicated = changes.select(*ROW_KEY, "seq", "op", "changed_at").distinct()
    return with_entry_header(deduplicated, catalog, F.col("changed_at")).select(
        *EVENT_KEY, *ENTRY_HEADER
    )


def capture_changes(feed: DataFrame, catalog: Catalog, table: str) -> DataFrame:
    """Run ``capture_tables`` for a single table, without parsing the row images of other tables."""
    return capture_tables(
        feed.filter(F.col("table_name") == catalog.table(table).name), catalog
    )


def capture_snapshot_diff(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the inserts, updates and deletes between two snapshots of a table.

    Returns ``keys``, ``op``, the other columns (the old values for a delete) and ``changed_columns``.
    """
    value_cols = [name for name in after.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    row = F.struct(*value_cols)
    joined = join_by_id_blocks(
        before.select(*keys, row.alias("_old")),
        after.select(*keys, row.alias("_new")),
        keys,
        "full",
    )
    op = F.when(old.isNull(), "I").when(new.isNull(), "D").otherwise("U")
    changed_cols = (
        F.when((op == "U") & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(value_cols)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys,
        op.alias("op"),
        *(F.coalesce(new, old)[name].alias(name) for name in value_cols),
        F.array_compact(F.array(*changed_cols)).alias("changed_columns"),
    )


def get_last_issued_ids(
    log: DataFrame, saved_ids: DataFrame | None = None
) -> DataFrame:
    """Return each till's ``last_id``: its highest id in ``log``, or in ``saved_ids`` if that entry was purged."""
    log_ids = log.select("source_id", F.col("id").alias("last_id"))
    all_ids = log_ids if saved_ids is None else log_ids.unionByName(saved_ids)
    return all_ids.groupBy("source_id").agg(F.max("last_id").alias("last_id"))


def _with_unsent_state(entries: DataFrame) -> DataFrame:
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return entries.withColumns(
        {
            "updated_at": null_timestamp,
            "status": F.lit(None).cast("int"),
            "attempts": F.lit(0),
            "applied_at": null_timestamp,
            "msg": F.lit(None).cast("string"),
        }
    )


def create_outbox_entries(changes: DataFrame, last_ids: DataFrame) -> DataFrame:
    """Create unsent entries from captured changes, assigning ids in ``seq`` order after each till's last id."""
    return _with_unsent_state(
        add_row_numbers(changes, ["source_id"], ["seq"], "id", after=last_ids)
    )


def append_outbox(
    outbox: DataFrame, changes: DataFrame, saved_ids: DataFrame | None = None
) -> DataFrame:
    """Return the outbox with an unsent entry appended for each captured change."""
    entries = create_outbox_entries(
        checkpoint(changes), get_last_issued_ids(outbox, saved_ids)
    )
    return outbox.unionByName(entries.select(*OUTBOX_COLUMNS))


def backfill_outbox(
    keys: DataFrame, last_ids: DataFrame, catalog: Catalog, now: datetime
) -> DataFrame:
    """Create an unsent insert entry for each existing row in ``keys``.

    Ids increase with ``load_step``, the table's position in the catalog, so parents are delivered before their
    children. Within a table the order is arbitrary but deterministic.
    """
    load_step = lookup_by_table(
        {spec.name: step for step, spec in enumerate(catalog.tables, start=1)}
    )
    inserts = keys.withColumns({"load_step": load_step, "op": F.lit("I")})
    block = F.col("load_step") * HASH_BLOCKS + hash_block("key1", "key2")
    numbered = add_row_numbers(
        inserts, ["source_id"], ["key1", "key2"], "id", block, after=last_ids
    )
    return _with_unsent_state(
        with_entry_header(numbered, catalog, timestamp_ntz_literal(now))
    )


def find_matching_keys(
    tables: Tables,
    catalog: Catalog,
    table: str,
    condition: Column | str,
    parent: ParentLink | None = None,
) -> DataFrame:
    """Return the keys of a table's rows that match ``condition`` and, if ``parent`` is given, have that parent."""

    def select_table_keys(
        table_name: str, df: DataFrame, *extra_cols: Column
    ) -> DataFrame:
        dataset = catalog.table(table_name).dataset
        return select_row_keys({dataset: df}, catalog, dataset, *extra_cols).filter(
            F.col("table_name") == table_name
        )

    matching_rows = tables[catalog.table(table).dataset].filter(condition)
    if parent is None:
        return select_table_keys(table, matching_rows)
    parents = select_table_keys(
        parent.table, tables[catalog.table(parent.table).dataset]
    )
    children = select_table_keys(
        table, matching_rows, F.col(parent.column).cast("string").alias("parent_key")
    )
    join_keys = ["source_id", "parent_key"]
    salt = F.struct("key1", "key2")
    parent_keys = parents.selectExpr("source_id", "key1 AS parent_key")
    return salted_join(children, parent_keys, join_keys, salt, "left_semi").select(
        *ROW_KEY
    )


def find_unlogged_keys(
    tables: Tables, outbox: DataFrame, feed: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the keys of current rows that have neither an outbox entry nor a pending change in the feed.

    Uses an aggregation because Spark would repeat an anti join for every table, parsing the feed each time.
    """
    logged_keys = filter_entries_with_row_key(outbox, catalog).select(*ROW_KEY)
    incoming_keys = filter_valid_changes(suppress_echo(feed, catalog), catalog).select(
        *ROW_KEY
    )
    known_keys = logged_keys.union(incoming_keys).withColumn("known", F.lit(True))
    all_keys = (
        get_current_keys(tables, catalog)
        .withColumn("known", F.lit(False))
        .unionByName(known_keys)
    )
    return (
        all_keys.groupBy(*ROW_KEY)
        .agg(F.bool_or("known").alias("known"))
        .filter("NOT known")
        .drop("known")
    )
