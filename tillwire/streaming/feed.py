"""Streaming tables built from the change feed. The state store holds the aggregates; each batch upserts changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwire import schemas
from tillwire.catalog import PAYMENTS, RECEIPTS, TICKETS, TICKET_LINES, Catalog
from tillwire.functions.clock import hour_start
from tillwire.functions.keys import lookup_by_table
from tillwire.functions.structs import named
from tillwire.functions.text import parse_decimal
from tillwire.operators.feed import is_echo, filter_valid_changes, suppress_echo
from tillwire.operators.replica import get_latest_images, parse_row_images
from tillwire.schemas import EVENT_KEY
from tillwire.settings import Settings
from tillwire.sources.warehouse import Upsert, Warehouse
from tillwire.streaming.copies import deduplicate
from tillwire.streaming.runner import start_stream

# The column that holds the sale ID in each sales table.
_SALE_COLUMNS = {
    RECEIPTS: "ID",
    TICKETS: "ID",
    TICKET_LINES: "TICKET",
    PAYMENTS: "RECEIPT",
}


def _start_upsert_stream(
    updates_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    table: str,
    keys: Sequence[str],
) -> StreamingQuery:
    return start_stream(
        updates_df,
        warehouse,
        settings,
        table,
        lambda batch_df: warehouse.commit(Upsert(table, batch_df, keys)),
    )


def stream_replica(
    feed: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    table: str = PAYMENTS,
    columns: str = schemas.PAYMENTS,
) -> StreamingQuery:
    """Replicate a tracked table from all tills to ``mirrored_<dataset>``, using the DDL schema in ``columns``.

    Rows are soft-deleted: the key is retained with ``deleted`` set.
    """
    catalog = settings.catalog
    key_columns = ["key1", "key2"]
    changes_df = filter_valid_changes(
        suppress_echo(feed.filter(F.col("table_name") == table), catalog), catalog
    )
    replica_df = parse_row_images(
        get_latest_images(changes_df, catalog),
        StructType.fromDDL(columns),
        "last_seq",
        *key_columns,
        "deleted",
    )
    return _start_upsert_stream(
        replica_df,
        warehouse,
        settings,
        f"mirrored_{catalog.table(table).dataset}",
        ["source_id", *key_columns],
    )


def closed_sales(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate the inserts of each sale with a payment: line and payment counts, amount paid and ``complete`` flag."""
    sale_events_df = feed.filter(
        F.col("table_name").isin(*_SALE_COLUMNS) & (F.col("op") == "I")
    )
    sale_id = F.col("image")[lookup_by_table(_SALE_COLUMNS)]
    total = parse_decimal(F.col("image")["TOTAL"])
    changes_df = filter_valid_changes(suppress_echo(sale_events_df, catalog), catalog)
    projected_df = changes_df.select(
        *EVENT_KEY, "table_name", sale_id.alias("sale"), total.alias("total")
    )
    inserts_df = deduplicate(projected_df.filter("sale IS NOT NULL"), EVENT_KEY)
    is_table = {table: F.col("table_name") == table for table in _SALE_COLUMNS}
    sales_df = inserts_df.groupBy("source_id", "sale").agg(
        F.count_if(is_table[TICKET_LINES]).alias("n_lines"),
        F.count_if(is_table[PAYMENTS]).alias("n_payments"),
        F.coalesce(F.sum(F.when(is_table[PAYMENTS], F.col("total"))), F.lit(0))
        .cast("decimal(28,2)")
        .alias("paid"),
        F.max(F.when(is_table[PAYMENTS], F.col("seq"))).alias("closed_seq"),
        (
            F.bool_or(is_table[RECEIPTS])
            & F.bool_or(is_table[TICKETS])
            & F.bool_or(is_table[TICKET_LINES])
        ).alias("complete"),
    )
    return sales_df.filter("n_payments > 0")


def stream_closed_sales(
    feed: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Update ``closed_sales`` as each sale's events arrive, in any order."""
    sales_df = closed_sales(feed, settings.catalog)
    return _start_upsert_stream(
        sales_df, warehouse, settings, "closed_sales", ["source_id", "sale"]
    )


def change_rates(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Count inserts, updates, deletes, echoes and distinct tills per clock hour and tracked table.

    Streams do not support exact distinct counts, so each change also emits a marker row for its till.
    A single step then deduplicates both the changes and the markers.
    """
    changes_df = filter_valid_changes(feed.filter("changed_at IS NOT NULL"), catalog)
    change = named(
        seq=F.col("seq"), kind=F.when(is_echo(catalog), "echo").otherwise(F.col("op"))
    )
    till_marker = named(seq=F.lit(None).cast("bigint"), kind=F.lit("till"))
    hour = hour_start(F.col("changed_at")).alias("hour_start")
    deduplicated_df = deduplicate(
        changes_df.select(
            hour, "table_name", "source_id", F.inline(F.array(change, till_marker))
        )
    )
    kind_by_metric = {
        "inserts": "I",
        "updates": "U",
        "deletes": "D",
        "echoes": "echo",
        "tills": "till",
    }
    return deduplicated_df.groupBy("hour_start", "table_name").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(metric)
            for metric, kind in kind_by_metric.items()
        )
    )


def stream_change_rates(
    feed: DataFrame, warehouse: Warehouse, settings: Settings
) -> StreamingQuery:
    """Update ``change_rates`` as changes arrive, no matter how late."""
    rates_df = change_rates(feed, settings.catalog)
    return _start_upsert_stream(
        rates_df, warehouse, settings, "change_rates", ["hour_start", "table_name"]
    )
