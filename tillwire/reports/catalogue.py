"""Reports on the rollout of head office's product changes to the tills and the resulting conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog, InboundTarget
from tillwire.functions.clock import epoch_minutes
from tillwire.functions.json_text import (
    get_changed_fields,
    get_field_names,
    with_json_object,
)
from tillwire.functions.states import is_applied
from tillwire.functions.structs import named
from tillwire.operators.feed import suppress_echo
from tillwire.operators.inbound import CHANGE_KEY, get_latest_entries
from tillwire.operators.joins import salted_join, skew_safe_join
from tillwire.operators.rows import union_all
from tillwire.operators.skew import (
    agg_preceding,
    exact_percentiles,
    agg_following,
    number_block,
    running_in_small_groups,
)
from tillwire.schemas import ENTRY_KEY, EVENT_KEY
from tillwire.sources.scratch import checkpoint

# Identifies a cell: one column of one product in one till.
_CELL_KEY = ["source_id", "product", "column_name"]


def _explode_column_updates(valid_messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per updated column, with the raw ``value``."""
    cells = valid_messages.withColumn(
        "column_name", F.explode(get_field_names(F.col("values")))
    )
    update_exprs = [
        "`values`[column_name] AS value",
        "chid",
        "created_at",
        "replied_at",
    ]
    return cells.selectExpr(
        *EVENT_KEY, "key_val AS product", "column_name", *update_exprs
    )


def stale_overwrites(valid_messages: DataFrame) -> DataFrame:
    """Find values that are stale because an older change was delivered after a newer one."""
    update = F.struct("created_at", "seq", "chid", "value")
    last_applied = F.max_by(update, "seq").alias("applied")
    last_created = F.max(update).alias("newest")
    cells = (
        _explode_column_updates(valid_messages)
        .groupBy(*_CELL_KEY)
        .agg(last_applied, last_created)
    )
    return cells.filter(
        "applied.created_at < newest.created_at AND NOT applied.value <=> newest.value"
    ).selectExpr(
        *_CELL_KEY,
        "applied.chid AS applied_chid",
        "applied.value AS applied_value",
        "newest.chid AS newest_chid",
        "newest.value AS newest_value",
    )


def inbound_conflicts(
    feed: DataFrame, valid_messages: DataFrame, catalog: Catalog
) -> DataFrame:
    """Match local product edits to the inbound messages that overwrote them.

    A conflict is ``concurrent`` if head office created its change at or before the time of the edit and so could
    not have seen it. The as-of join uses one timeline per cell to avoid comparing every edit with every message.
    """
    updates = suppress_echo(feed, catalog).filter(
        (F.col("table_name") == catalog.inbound.name)
        & F.expr("op = 'U' AND changed_at IS NOT NULL")
    )
    old, new = F.col("old"), F.col("new")
    row_images = with_json_object(
        with_json_object(updates, "old", F.col("old_row")), "new", F.col("new_row")
    )
    local_edits = checkpoint(
        row_images.withColumns(
            {
                "product": new[catalog.inbound.key],
                "column_name": F.explode(get_changed_fields(old, new)),
            }
        )
        .selectExpr(
            *_CELL_KEY, "seq", "new[column_name] AS local_value", "changed_at AS at"
        )
        .filter("product IS NOT NULL")
        .distinct()
    )
    message = F.struct("seq", "chid", "value", "created_at").alias("message")
    inbound_updates = _explode_column_updates(valid_messages).select(
        *_CELL_KEY, F.col("replied_at").alias("at"), message
    )
    events = union_all([local_edits.select(*_CELL_KEY, "at"), inbound_updates])
    events_by_time = checkpoint(
        events.groupBy(*_CELL_KEY, "at").agg(F.min("message").alias("message"))
    )
    next_message = agg_following(F.min, F.col("message"), inclusive=True)
    timeline = running_in_small_groups(
        events_by_time,
        _CELL_KEY,
        ["at"],
        epoch_minutes(F.col("at")),
        winner=next_message,
    )
    overwritten = salted_join(
        local_edits, timeline.filter("winner IS NOT NULL"), [*_CELL_KEY, "at"], "seq"
    )
    return overwritten.selectExpr(
        *EVENT_KEY,
        "column_name",
        "product",
        "local_value",
        "winner.chid",
        "winner.value AS inbound_value",
        "coalesce(winner.created_at <= at, false) AS concurrent",
    )


def inbound_rollout(inbox: DataFrame) -> DataFrame:
    """Count the tills where each change is applied, failed or waiting, and compute its p90 apply time."""
    latest_entries = get_latest_entries(
        inbox.select(*CHANGE_KEY, "id", "status", "applied_at")
    )
    apply_times = latest_entries.withColumn(
        "applied_at", F.when(is_applied(), F.col("applied_at"))
    )
    totals = apply_times.groupBy("chid").agg(
        F.count("*").alias("tills"),
        F.count_if(is_applied()).alias("applied"),
        F.count_if(F.col("status") < 0).alias("failed"),
        F.count_if(F.expr("coalesce(status, 0) = 0")).alias("waiting"),
        F.min("applied_at").alias("first_applied_at"),
        F.max("applied_at").alias("last_applied_at"),
    )
    minute_bucket = epoch_minutes(F.col("applied_at"))
    p90_times = exact_percentiles(
        apply_times, ["chid"], "applied_at", minute_bucket, {"p90_applied_at": 90}
    )
    return totals.join(p90_times, "chid", "left").select(
        *totals.columns[:-1], "p90_applied_at", "last_applied_at"
    )


def price_drift(products: DataFrame) -> DataFrame:
    """Find tills whose price for a product differs from its most common price (the lowest one, if tied)."""
    price_counts = products.groupBy("id", "pricesell").count()
    sort_key = F.when(
        F.isnotnull("pricesell"),
        named(rarity=-F.col("count"), price=F.col("pricesell")),
    )
    modes = (
        price_counts.groupBy("id")
        .agg(F.min(sort_key).alias("vote"), F.sum("count").alias("tills_carrying"))
        .selectExpr(
            "id",
            "vote.price AS usual_price",
            "tills_carrying",
            "-vote.rarity AS tills_agreeing",
        )
        .filter("tills_agreeing < tills_carrying")
    )
    joined = skew_safe_join(
        products.select("source_id", "id", "pricesell"),
        modes,
        ["id"],
        number_block("source_id"),
    )
    return joined.filter("NOT pricesell <=> usual_price").select(
        "source_id", "id", "pricesell", *modes.columns[1:]
    )


def sales_before_update(
    inbox: DataFrame,
    ticket_lines: DataFrame,
    receipts: DataFrame,
    target: InboundTarget,
) -> DataFrame:
    """For each applied change, aggregate the till's sales of the product between ``created_at`` and ``applied_at``.

    Sales in an interval are the difference of two running totals, so overlapping intervals cost no more
    than disjoint ones. Each ticket has a single timestamp, so ticket counts are additive too.
    """
    product_key = ["source_id", "product"]
    measures = {"n_lines": "bigint", "n_tickets": "bigint", "units": "decimal(28,3)"}
    matches_target = (F.col("table_name") == target.name) & (
        F.col("key_name") == target.key
    )
    changes = inbox.filter(
        matches_target
        & is_applied()
        & F.isnotnull("created_at")
        & F.isnotnull("applied_at")
    )
    start = named(at=F.col("created_at"), is_end=F.lit(False))
    end = named(at=F.greatest("created_at", "applied_at"), is_end=F.lit(True))
    bounds = changes.select(
        *ENTRY_KEY,
        "chid",
        F.col("key_val").alias("product"),
        F.inline(F.array(start, end)),
    )

    ticket_times = receipts.filter("datenew IS NOT NULL").selectExpr(
        "source_id", "id AS ticket", "datenew AS at"
    )
    changed_products = changes.selectExpr("source_id", "key_val AS product").distinct()
    matched_lines = salted_join(
        ticket_lines,
        changed_products,
        product_key,
        F.struct("ticket", "line"),
        "left_semi",
    )
    sales = (
        salted_join(matched_lines, ticket_times, ["source_id", "ticket"], "line")
        .groupBy(*product_key, "ticket", "at")
        .agg(
            F.count("*").alias("n_lines"),
            F.lit(1).alias("n_tickets"),
            F.sum("units").alias("units"),
        )
    )
    events = union_all([bounds.select(*product_key, "at", "is_end"), sales])
    sums = (
        F.sum(name).cast(data_type).alias(name) for name, data_type in measures.items()
    )
    events_by_time = checkpoint(
        events.groupBy(*product_key, "at").agg(
            *sums, (F.count("is_end") > 0).alias("is_bound")
        )
    )

    # Running totals exclude sales at the current timestamp, so intervals are half-open: [start, end).
    totals = {f"{name}_before": agg_preceding(F.sum, F.col(name)) for name in measures}
    timeline = running_in_small_groups(
        events_by_time, product_key, ["at"], F.col("at").cast("date"), **totals
    )
    boundary_totals = salted_join(
        bounds,
        timeline.filter("is_bound").select(*product_key, "at", *totals),
        [*product_key, "at"],
        "id",
    )
    interval_sums = (
        F.expr(f"sum(if(is_end, {name}_before, -{name}_before))")
        .cast(data_type)
        .alias(name)
        for name, data_type in measures.items()
    )
    return boundary_totals.groupBy(*ENTRY_KEY, "chid", "product").agg(*interval_sums)
