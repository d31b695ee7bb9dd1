"""Change feed parsing: row images, row keys, key changes and echoes (the sync's own writes).

These transformations are row-wise and support both batch and streaming input. Duplicates are retained so
that callers can deduplicate after reducing the data to what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.functions.json_text import with_json_object
from tillwire.functions.keys import extract_image_key
from tillwire.functions.structs import named, with_columns_evaluated_once
from tillwire.functions.text import ascii_lower
from tillwire.operators.sizing import repartition_small_input
from tillwire.schemas import EVENT_KEY

OPS = ("I", "U", "D")


def is_tracked(catalog: Catalog) -> Column:
    """Check whether ``table_name`` exactly matches a tracked table."""
    return F.col("table_name").isin([spec.name for spec in catalog.tables])


def is_echo(catalog: Catalog) -> Column:
    """Check whether the sync account made the change. A change with a null ``changed_by`` is not an echo."""
    return ascii_lower(F.col("changed_by")).eqNullSafe(
        ascii_lower(F.lit(catalog.sync_account))
    )


def suppress_echo(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop the sync's own writes, so that inbound changes and purges are not sent back."""
    return feed.filter(~is_echo(catalog))


def validate_changes(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each change's row ``image``, ``key1``, ``key2`` and ``fault`` (the validation error, if any).

    The image is the old row for a delete and the new row otherwise.
    """
    image_json = F.when(F.col("op") == "D", F.col("old_row")).otherwise(
        F.col("new_row")
    )
    validation_error = (
        F.when(~is_tracked(catalog), "untracked")
        .when(~F.col("op").isin(*OPS), "bad_op")
        .when(F.isnull("image"), "bad_image")
        .when(F.isnull("key1") | F.isnull("key2"), "no_key")
    )
    parsed = with_json_object(
        repartition_small_input(feed, EVENT_KEY), "image", image_json
    )
    return with_columns_evaluated_once(
        parsed, **extract_image_key(F.col("image"), catalog)
    ).withColumn("fault", validation_error)


def filter_valid_changes(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the inserts, updates and deletes on tracked tables whose row image has a complete key."""
    candidates = feed.filter(is_tracked(catalog) & F.col("op").isin(*OPS))
    return (
        validate_changes(candidates, catalog)
        .filter("key1 IS NOT NULL AND key2 IS NOT NULL")
        .drop("fault")
    )


def with_old_key(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``old_image``, ``old_key1`` and ``old_key2`` to valid updates, and a ``renamed`` flag to all changes."""
    key_changed = F.expr(
        "old_key1 IS NOT NULL AND old_key2 IS NOT NULL AND (old_key1 != key1 OR old_key2 != key2)"
    )
    parsed = with_json_object(
        changes, "old_image", F.when(F.col("op") == "U", F.col("old_row"))
    )
    return with_columns_evaluated_once(
        parsed, **extract_image_key(F.col("old_image"), catalog, "old_")
    ).withColumn("renamed", key_changed)


def get_key_changes(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the distinct updates that changed a row's key from ``old_key1``, ``old_key2`` to ``key1``, ``key2``."""
    updates = with_old_key(
        filter_valid_changes(feed.filter("op = 'U'"), catalog), catalog
    )
    columns = ["source_id", "seq", "table_name", "old_key1", "old_key2", "key1", "key2"]
    return updates.filter("renamed").select(*columns).distinct()


def build_key_events(changes: DataFrame, catalog: Catalog) -> DataFrame:
    """Explode valid ``changes`` into one event per affected row key.

    ``event`` is ``update`` when the key gets a new row (with its JSON text in ``image``), ``delete`` when
    the row is deleted, or ``rename`` for the old key of a row whose key changed.
    """
    is_delete = F.col("op") == "D"
    change_event = named(
        key1=F.col("key1"),
        key2=F.col("key2"),
        event=F.when(is_delete, "delete").otherwise("update"),
        image=F.when(~is_delete, F.col("new_row")),
    )
    rename_event = named(
        key1=F.col("old_key1"),
        key2=F.col("old_key2"),
        event=F.lit("rename"),
        image=F.lit(None).cast("string"),
    )
    events = F.when(F.col("renamed"), F.array(change_event, rename_event)).otherwise(
        F.array(change_event)
    )
    return with_old_key(changes, catalog).select(
        "source_id", "table_name", "seq", "changed_at", F.inline(events)
    )
