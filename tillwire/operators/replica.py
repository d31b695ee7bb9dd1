"""Reconstruct rows from the change feed: latest state, version history and point-in-time snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.catalog import Catalog
from tillwire.functions.clock import timestamp_ntz_literal
from tillwire.functions.json_text import with_json_object
from tillwire.functions.keys import extract_stored_key
from tillwire.functions.payloads import parse_typed_columns
from tillwire.functions.structs import named
from tillwire.operators.feed import (
    build_key_events,
    get_key_changes,
    filter_valid_changes,
    with_old_key,
)
from tillwire.operators.joins import salted_join, skew_safe_join
from tillwire.operators.rows import Tables, union_all, with_current_row
from tillwire.operators.skew import (
    agg_preceding,
    agg_following,
    number_block,
    running_in_small_groups,
)
from tillwire.schemas import EVENT_KEY, ROW_KEY
from tillwire.sources.scratch import checkpoint


def get_latest_images(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the latest state per row key from valid ``changes``: ``last_seq``, ``deleted`` and the JSON ``image``.

    Duplicate and out-of-order rows do not affect the result, so this also works as a streaming aggregation.
    """
    latest = (
        build_key_events(changes, catalog)
        .groupBy(*ROW_KEY)
        .agg(F.max(F.struct("seq", "image")).alias("last"))
    )
    return latest.selectExpr(
        *ROW_KEY, "last.seq AS last_seq", "last.image IS NULL AS deleted", "last.image"
    )


def filter_newer_images(incoming: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the ``incoming`` latest images that are absent from ``replica`` or newer than its version.

    The replica keeps tombstones for deleted keys, which prevents a late insert from restoring a deleted row.
    """
    replica_seqs = replica.select(*ROW_KEY, F.col("last_seq").alias("known_seq"))
    return (
        incoming.join(replica_seqs, ROW_KEY, "left")
        .filter("known_seq IS NULL OR known_seq < last_seq")
        .drop("known_seq")
    )


def parse_row_images(
    images: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Parse the JSON in ``image`` into the columns of ``schema``, keeping ``passthrough_cols``."""
    parsed = with_json_object(images, "_values", F.col("image"))
    return parsed.select(
        "source_id", *parse_typed_columns(F.col("_values"), schema), *passthrough_cols
    )


def row_history(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Return every version of each changed row (SCD Type 2), with the changes that opened and closed it."""
    starts_version = F.col("event") == "update"
    events = running_in_small_groups(
        checkpoint(
            build_key_events(filter_valid_changes(feed, catalog), catalog).distinct()
        ),
        ROW_KEY,
        ["seq"],
        version=agg_preceding(F.sum, starts_version.cast("bigint"), inclusive=True),
        next=agg_following(F.min, F.struct("seq", "changed_at", "event")),
    )
    return events.filter(starts_version).selectExpr(
        "source_id",
        "seq AS from_seq",
        "table_name",
        "key1",
        "key2",
        "version",
        "image",
        "changed_at AS valid_from",
        "next.seq AS to_seq",
        "next.changed_at AS valid_to",
        "next.event AS ended_by",
    )


def table_as_of(
    current_rows: DataFrame,
    feed: DataFrame,
    catalog: Catalog,
    table: str,
    as_of: datetime,
) -> DataFrame:
    """Return a table as it was before each till's first change at or after ``as_of``, with a ``restored`` flag.

    Rolling back changes in reverse order leaves each key in its state before the earliest reverted change, so
    a single aggregation replaces the replay. Timestamps only determine where each till's rollback starts.
    """
    spec = catalog.table(table)
    changes = with_old_key(
        filter_valid_changes(feed.filter(F.col("table_name") == table), catalog),
        catalog,
    )
    keyed_changes = changes.select(
        *EVENT_KEY,
        "op",
        "changed_at",
        "key1",
        "key2",
        "old_key1",
        "old_key2",
        "old_row",
    )
    reversible = checkpoint(
        keyed_changes.filter(
            "op != 'U' OR old_key1 IS NOT NULL AND old_key2 IS NOT NULL"
        ).distinct()
    )
    cutoffs = (
        reversible.filter(F.col("changed_at") >= timestamp_ntz_literal(as_of))
        .groupBy("source_id")
        .agg(F.min("seq").alias("cut"))
    )
    to_revert = skew_safe_join(
        reversible, cutoffs, ["source_id"], number_block("seq")
    ).filter("seq >= cut")

    delete_step = named(
        key1=F.col("key1"), key2=F.col("key2"), image=F.lit(None).cast("string")
    )
    restore_step = named(
        key1=F.coalesce("old_key1", "key1"),
        key2=F.expr("if(op = 'D', key2, old_key2)"),
        image=F.col("old_row"),
    )
    undo_steps = F.array_compact(
        F.array(
            F.when(F.expr("op != 'D'"), delete_step),
            F.when(F.expr("op != 'I'"), restore_step),
        )
    )
    # Within a single update, the restore follows the delete and therefore takes precedence.
    earliest_image = F.min_by("image", F.struct("seq", F.isnull("image")))
    key_cols = ["source_id", "key1", "key2"]
    before_images = (
        to_revert.select(*EVENT_KEY, F.inline(undo_steps))
        .groupBy(*key_cols)
        .agg(earliest_image.alias("image"))
    )

    unchanged = (
        current_rows.withColumns(extract_stored_key(spec))
        .join(before_images, key_cols, "left_anti")
        .select(*current_rows.columns)
    )
    restored = parse_row_images(
        before_images.filter("image IS NOT NULL"), current_rows.schema
    )
    return unchanged.withColumn("restored", F.lit(False)).unionByName(
        restored.withColumn("restored", F.lit(True))
    )


def reconcile_feed(feed: DataFrame, tables: Tables, catalog: Catalog) -> DataFrame:
    """Return rows that do not match their latest change, which indicates writes missed by change capture.

    ``finding`` is ``missing``, ``undeleted`` or ``different``; ``differing`` lists the mismatched columns.
    """
    joined = with_current_row(
        get_latest_images(filter_valid_changes(feed, catalog), catalog), tables, catalog
    )
    expected = with_json_object(
        joined, "expected", F.when(F.col("row_found"), F.col("image"))
    )
    differing_cols = F.expr(
        "filter(payload, pair -> NOT deleted AND pair.value != coalesce(expected[pair.name], '')).name"
    )
    finding = (
        F.when(F.expr("NOT deleted AND NOT row_found"), "missing")
        .when(F.expr("deleted AND row_found"), "undeleted")
        .when(F.size("differing") > 0, "different")
    )
    classified = expected.withColumn("differing", differing_cols).withColumn(
        "finding", finding
    )
    return classified.filter("finding IS NOT NULL").select(
        *ROW_KEY, "last_seq", "finding", "differing"
    )


def key_lineage(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve each key change to the row's final key by following its later key changes.

    Uses pointer jumping: each iteration joins every unresolved path to its successor, doubling its length.
    A chain of n key changes takes log2(n) iterations, each of which writes only the previously unresolved paths.
    """
    resolved = []
    paths = checkpoint(_link_key_changes(checkpoint(get_key_changes(feed, catalog))))
    while not (unresolved := paths.filter("next_seq IS NOT NULL")).isEmpty():
        successors = union_all([*resolved, paths]).selectExpr(
            "source_id",
            "seq AS next_seq",
            "struct(final_key1, final_key2, last_seq, hops, next_seq) AS rest",
        )
        updated_cols = {
            name: F.col(f"rest.{name}")
            for name in ("final_key1", "final_key2", "last_seq", "next_seq")
        }
        updated_cols["hops"] = F.expr("hops + rest.hops")
        resolved.append(paths.filter("next_seq IS NULL"))
        joined = salted_join(unresolved, successors, ["source_id", "next_seq"], "seq")
        paths = checkpoint(joined.withColumns(updated_cols).select(*paths.columns))
    return union_all([*resolved, paths]).drop("next_seq")


def _link_key_changes(key_changes: DataFrame) -> DataFrame:
    """Return each key change as a one-hop path, with the ``next_seq`` at which its new key changes again."""
    new_key_event = named(key1=F.col("key1"), key2=F.col("key2"), leaves=F.lit(False))
    old_key_event = named(
        key1=F.col("old_key1"), key2=F.col("old_key2"), leaves=F.lit(True)
    )
    events = key_changes.select(
        *EVENT_KEY,
        "table_name",
        "old_key1",
        "old_key2",
        F.inline(F.array(new_key_event, old_key_event)),
    )
    next_change_seq = agg_following(F.min, F.when(F.col("leaves"), F.col("seq")))
    linked = running_in_small_groups(events, ROW_KEY, ["seq"], next_seq=next_change_seq)
    return linked.filter("NOT leaves").selectExpr(
        *EVENT_KEY,
        "table_name",
        "old_key1",
        "old_key2",
        "key1 AS final_key1",
        "key2 AS final_key2",
        "seq AS last_seq",
        "1L AS hops",
        "next_seq",
    )
