"""The two queues in each till's outbox: entries waiting to be stored by the service, and entries waiting to be applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.functions.states import is_pending, is_unapplied, is_unsent
from tillwire.operators.feed import OPS
from tillwire.operators.joins import salted_join, skew_safe_join
from tillwire.operators.rows import (
    Tables,
    get_current_keys,
    filter_entries_with_row_key,
    with_row_key,
)
from tillwire.operators.skew import top_n_per_group, number_block, add_row_numbers
from tillwire.schemas import ENTRY_KEY, ROW_KEY
from tillwire.sources.scratch import checkpoint


def next_unsent(outbox: DataFrame, limit: int = 1) -> DataFrame:
    """Return the first ``limit`` entries of each till's store queue, with a 1-based ``position``."""
    return top_n_per_group(
        outbox.filter(is_unsent()), ["source_id"], "id", limit, "position"
    )


def next_unapplied(outbox: DataFrame, limit: int = 1) -> DataFrame:
    """Return the first ``limit`` entries of each till's apply queue, including failures, with a 1-based ``position``."""
    return top_n_per_group(
        outbox.filter(is_unapplied()), ["source_id"], "id", limit, "position"
    )


def get_deliverable_prefix(
    outbox: DataFrame, tables: Tables, catalog: Catalog
) -> DataFrame:
    """Return each till's unsent entries, stopping before the first one whose source row is missing.

    Includes their queue ``position`` and ``blocker_id``, the id of the till's first entry with a missing row.
    """
    unsent = outbox.filter(is_unsent())
    required_keys = (
        with_row_key(unsent, catalog).groupBy(*ROW_KEY).agg(F.min("id").alias("id"))
    )
    missing_keys = required_keys.join(
        get_current_keys(tables, catalog), ROW_KEY, "left_anti"
    )
    blockers = missing_keys.groupBy("source_id").agg(F.min("id").alias("blocker_id"))
    queue = skew_safe_join(
        unsent.select(*ENTRY_KEY),
        checkpoint(blockers),
        ["source_id"],
        number_block("id"),
        "left",
    )
    deliverable = queue.filter("blocker_id IS NULL OR id < blocker_id")
    return add_row_numbers(deliverable, ["source_id"], ["id"], "position").select(
        *ENTRY_KEY, "position", "blocker_id"
    )


def find_blocking_entries(
    outbox: DataFrame, catalog: Catalog, failure_limit: int
) -> DataFrame:
    """Return stuck pending entries (at least ``failure_limit`` attempts) and later pending entries for the same rows.

    Later entries must not be delivered first. ``stuck_id`` is the row's first stuck id, or a keyless entry's own id.
    """
    pending = with_row_key(outbox.filter(is_pending()), catalog)
    is_stuck = F.col("attempts") >= failure_limit
    first_stuck = checkpoint(
        pending.filter(is_stuck).groupBy(*ROW_KEY).agg(F.min("id").alias("first_stuck"))
    )
    stuck_id = F.when(F.col("first_stuck") <= F.col("id"), F.col("first_stuck")).when(
        is_stuck, F.col("id")
    )
    with_stuck_id = salted_join(pending, first_stuck, ROW_KEY, "id", "left").select(
        *outbox.columns, stuck_id.alias("stuck_id")
    )
    return with_stuck_id.filter("stuck_id IS NOT NULL")


def flag_blocked_by_parked(
    entries: DataFrame, parked: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add a ``held`` flag, set if a ``parked`` entry with the same row key and a lower id must be delivered first."""
    first_parked = checkpoint(
        filter_entries_with_row_key(parked, catalog)
        .groupBy(*ROW_KEY)
        .agg(F.min("id").alias("first_parked"))
    )
    joined = salted_join(
        with_row_key(entries, catalog), first_parked, ROW_KEY, "id", "left"
    )
    return joined.select(
        *entries.columns, F.expr("coalesce(first_parked < id, false) AS held")
    )


def compact_unsent(outbox: DataFrame, catalog: Catalog) -> DataFrame:
    """Compact each row's unsent entries into a single net change, ``net_op``.

    ``net_op`` is ``none`` for a row that was inserted and then deleted before being sent to the service.
    """
    entries = filter_entries_with_row_key(
        outbox.filter(is_unsent() & F.col("op").isin(*OPS)), catalog
    )
    starts_with_insert = F.min(F.when(F.col("op") == "I", F.col("id"))) == F.min("id")
    ends_with_delete = F.max(F.when(F.col("op") == "D", F.col("id"))) == F.max("id")
    net_op = (
        F.when(starts_with_insert & ends_with_delete, "none")
        .when(ends_with_delete, "D")
        .when(starts_with_insert, "I")
        .otherwise("U")
    )
    return entries.groupBy(*ROW_KEY).agg(
        F.count("*").alias("entries"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        net_op.alias("net_op"),
    )
