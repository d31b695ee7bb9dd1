"""Retention: find the delivered entries and rows that a till can purge, and remove them from its tables.

A sale is complete once its payment is inserted. The entry for that insert is an *anchor* if it was
delivered by the retention cutoff. All delivered entries up to and including an anchor can be purged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.functions.keys import extract_stored_key
from tillwire.functions.states import is_applied, is_pending
from tillwire.functions.structs import named
from tillwire.operators.id_sets import IdBitmap
from tillwire.operators.joins import salted_join, skew_safe_join
from tillwire.operators.key_filters import filter_by_keys
from tillwire.operators.rows import (
    Tables,
    get_current_keys,
    select_row_keys,
    filter_entries_with_row_key,
    union_all,
    with_row_key,
)
from tillwire.operators.skew import (
    agg_preceding,
    agg_following,
    number_block,
    add_row_numbers,
    running,
)
from tillwire.schemas import ENTRY_KEY, ROW_KEY
from tillwire.sources.scratch import checkpoint


def get_cutoff_date(now: datetime, retention_days: int) -> date:
    """Return the latest delivery date that is old enough to purge."""
    return now.date() - timedelta(days=retention_days)


def _is_updated_on_or_before(cutoff: date) -> Column:
    return F.col("updated_at").cast("date") <= cutoff


def find_purge_anchors(
    outbox: DataFrame, tables: Tables, catalog: Catalog, cutoff: date
) -> DataFrame:
    """Return delivered inserts that closed a sale, were last updated by ``cutoff`` and whose row still exists."""
    closing_spec = catalog.table(catalog.closing_table)
    inserts = outbox.filter(
        (F.col("table_name") == closing_spec.name) & (F.col("op") == "I")
    )
    row_keys = select_row_keys(tables, catalog, closing_spec.dataset).filter(
        F.col("table_name") == closing_spec.name
    )
    expired = inserts.filter(is_applied() & _is_updated_on_or_before(cutoff))
    existing_keys = row_keys.selectExpr("source_id", "key1 AS key1_val")
    return salted_join(
        expired, existing_keys, ["source_id", "key1_val"], "id", "left_semi"
    ).select(*outbox.columns)


def get_purgeable_entries(
    outbox: DataFrame, anchors: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the purge plan: the ``id`` and row key of each delivered entry up to its till's last anchor.

    Undelivered entries before an anchor are skipped and do not block the purge.
    """
    last_anchors = checkpoint(
        anchors.groupBy("source_id").agg(F.max("id").alias("last_anchor_id"))
    )
    delivered = skew_safe_join(
        outbox.filter(is_applied()), last_anchors, ["source_id"], number_block("id")
    )
    return with_row_key(delivered.filter("id <= last_anchor_id"), catalog).select(
        "id", *ROW_KEY
    )


def purge_plan(outbox: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return each purgeable entry with the ``anchor_id`` that covers it and its ``delete_order``.

    A database with foreign keys must delete one sale at a time, and each sale's entries in reverse order.
    """
    delivered = outbox.filter(is_applied()).select(*ENTRY_KEY, "table_name")
    flagged = delivered.join(
        anchors.select(*ENTRY_KEY, F.lit(True).alias("is_anchor")), ENTRY_KEY, "left"
    )
    is_anchor = F.col("is_anchor")
    with_anchor_bounds = running(
        add_row_numbers(checkpoint(flagged), ["source_id"], ["id"], "place"),
        ["source_id"],
        ["id"],
        anchor_id=agg_following(F.min, F.when(is_anchor, F.col("id")), inclusive=True),
        last_place=agg_following(
            F.min, F.when(is_anchor, F.col("place")), inclusive=True
        ),
        done_before=agg_preceding(F.max, F.when(is_anchor, F.col("place"))),
    )
    delete_order = F.expr("coalesce(done_before, 0) + last_place - place + 1").alias(
        "delete_order"
    )
    return with_anchor_bounds.filter("anchor_id IS NOT NULL").select(
        *ENTRY_KEY, "table_name", "anchor_id", delete_order
    )


def _aggregate_pending_by_row(outbox: DataFrame, catalog: Catalog) -> DataFrame:
    pending = filter_entries_with_row_key(outbox.filter(is_pending()), catalog)
    return pending.groupBy(*ROW_KEY).agg(
        F.min("id").alias("pending_id"), F.count("*").alias("pending_entries")
    )


def flag_pending_dependencies(
    plan: DataFrame, outbox: DataFrame, catalog: Catalog
) -> DataFrame:
    """Flag planned entries as ``spared`` if an undelivered entry (``pending_id``) still references their row."""
    pending = _aggregate_pending_by_row(outbox, catalog).drop("pending_entries")
    # Few rows are both planned and pending, so this usually avoids shuffling the plan.
    conflicts = checkpoint(
        pending.join(plan.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi")
    )
    joined = skew_safe_join(plan, conflicts, ROW_KEY, number_block("id"), "left")
    return joined.withColumn("spared", F.isnotnull("pending_id"))


def get_rows_to_purge(
    plan: DataFrame, outbox: DataFrame, tables: Tables, catalog: Catalog
) -> DataFrame:
    """Return the current rows that the plan deletes, with counts of their planned and undelivered entries."""
    planned = plan.groupBy(*ROW_KEY).agg(
        F.count("*").alias("planned_entries"), F.min("id").alias("first_entry_id")
    )
    existing = planned.join(get_current_keys(tables, catalog), ROW_KEY, "left_semi")
    pending = _aggregate_pending_by_row(outbox, catalog).drop("pending_id")
    return existing.join(pending, ROW_KEY, "left").fillna(0, ["pending_entries"])


def purge_rows(
    df: DataFrame, dataset: str, plan: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return a tracked dataset without the rows referenced by the purge plan."""
    specs = catalog.tables_in(dataset)
    if not specs:
        return df
    planned = plan.filter(F.col("table_name").isin([spec.name for spec in specs]))
    return filter_by_keys(
        df.withColumns(extract_stored_key(specs[0])), planned, ROW_KEY, "left_anti"
    ).select(*df.columns)


def purge_children(
    df: DataFrame, dataset: str, plan: DataFrame, catalog: Catalog
) -> DataFrame:
    """Cascade the purge to an untracked dataset by dropping rows whose parent is in the plan."""
    foreign_keys = [
        (spec.name, link.column)
        for spec in catalog.tables
        for link in spec.children
        if link.dataset == dataset
    ]
    for parent_table, fk_col in foreign_keys:
        purged_keys = plan.filter(F.col("table_name") == parent_table).selectExpr(
            "source_id", "key1 AS _parent"
        )
        children = df.withColumn("_parent", F.col(fk_col).cast("string"))
        df = filter_by_keys(
            children, purged_keys, purged_keys.columns, "left_anti", may_be_hot=True
        ).select(*df.columns)
    return df


def purge_outbox(outbox: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the outbox without the entries in the purge plan."""
    return IdBitmap(plan, ENTRY_KEY).drop(outbox)


def purge_orphans(plan: DataFrame, tables: Tables, catalog: Catalog) -> DataFrame:
    """Return the rows that would be left orphaned after the purge.

    ``cause`` is ``purge`` if the plan removes the parent, and ``missing`` if the parent is already absent.
    """
    planned_keys = checkpoint(plan.select(*ROW_KEY).distinct())
    children = union_all(
        select_row_keys(
            tables,
            catalog,
            spec.dataset,
            F.lit(spec.parent.table).alias("parent_table"),
            F.col(spec.parent.column).cast("string").alias("parent_key"),
        )
        for spec in catalog.tables
        if spec.parent
    )
    is_parent = F.col("table_name").isin(
        [spec.parent.table for spec in catalog.tables if spec.parent]
    )
    existing_parents = get_current_keys(tables, catalog).filter(is_parent)
    flagged_parents = existing_parents.join(
        planned_keys.withColumn("gone", F.lit(True)), ROW_KEY, "left"
    )
    parents = flagged_parents.selectExpr(
        "source_id",
        "table_name AS parent_table",
        "key1 AS parent_key",
        "gone <=> true AS gone",
    )
    join_keys = ["source_id", "parent_table", "parent_key"]
    salt = F.struct("key1", "key2")
    joined = salted_join(
        children.filter("parent_key IS NOT NULL"), parents, join_keys, salt, "left"
    )
    cause = F.when(F.isnull("gone"), "missing").when(F.col("gone"), "purge")
    orphans = joined.select(*ROW_KEY, "parent_key", cause.alias("cause")).filter(
        "cause IS NOT NULL"
    )
    return orphans.join(planned_keys, ROW_KEY, "left_anti")


def compare_retention(
    outbox: DataFrame,
    tables: Tables,
    catalog: Catalog,
    now: datetime,
    periods: Sequence[int],
) -> DataFrame:
    """Count the entries that each till would purge and keep under each retention period, in a single pass."""
    anchors = find_purge_anchors(
        outbox, tables, catalog, get_cutoff_date(now, min(periods))
    )
    expired_ids = {
        days: F.when(_is_updated_on_or_before(get_cutoff_date(now, days)), F.col("id"))
        for days in periods
    }
    anchor_stats = anchors.groupBy("source_id").agg(
        *(F.count(ids).alias(f"anchors_{days}") for days, ids in expired_ids.items()),
        *(F.max(ids).alias(f"last_{days}") for days, ids in expired_ids.items()),
    )

    def summarize_period(days: int) -> Column:
        in_purge_range = F.col("id") <= F.col(f"last_{days}")
        purged_count = F.count_if(in_purge_range & is_applied())
        return named(
            retention_days=F.lit(days),
            anchors=F.coalesce(F.max(f"anchors_{days}"), F.lit(0)),
            last_anchor_id=F.max(f"last_{days}"),
            purged=purged_count,
            left_behind=F.count_if(in_purge_range) - purged_count,
            kept=F.count("*") - purged_count,
        )

    entries = skew_safe_join(
        outbox, anchor_stats, ["source_id"], number_block("id"), "left"
    )
    outcomes = entries.groupBy("source_id").agg(
        F.array(*map(summarize_period, periods)).alias("outcomes")
    )
    return outcomes.select("source_id", F.inline("outcomes"))
