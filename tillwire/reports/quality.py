"""Data quality reports for the change feed and outbox: invalid records, missing data and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.functions.json_text import (
    get_changed_fields,
    get_field_names,
    with_json_object,
)
from tillwire.functions.states import APPLIED, FAILED, STORED
from tillwire.functions.structs import named
from tillwire.operators.feed import (
    OPS,
    is_echo,
    is_tracked,
    get_key_changes,
    validate_changes,
    filter_valid_changes,
    suppress_echo,
    with_old_key,
)
from tillwire.operators.joins import JoinProbe, salted_join
from tillwire.operators.rows import (
    Tables,
    get_current_keys,
    filter_entries_with_row_key,
    prune_tables,
    union_all,
    with_row_key,
)
from tillwire.operators.sizing import repartition_small_input
from tillwire.operators.skew import aggregate_across_blocks, agg_preceding, number_block
from tillwire.schemas import EVENT_KEY, ROW_KEY
from tillwire.sources.scratch import checkpoint


def feed_verdicts(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each change's number of ``copies`` and its ``verdict``: ``captured``, ``echo`` or its validation error."""
    verdict = F.coalesce(
        "fault", F.when(is_echo(catalog), "echo").otherwise("captured")
    )
    change_counts = (
        validate_changes(feed, catalog)
        .groupBy(*EVENT_KEY, "table_name", "op", verdict.alias("verdict"))
        .count()
    )
    return change_counts.selectExpr(
        *EVENT_KEY, "table_name", "op", "count AS copies", "verdict"
    )


def faulty_entries(outbox: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the outbox entries that fail validation, with the violated rules listed in ``problems``."""
    rules = {
        "unknown_table": ~is_tracked(catalog),
        "bad_key": is_tracked(catalog) & F.isnull("key2"),
        "bad_op": ~F.col("op").isin(*OPS),
        "unknown_status": ~F.col("status").isin(FAILED, STORED, APPLIED),
        "no_created_at": F.isnull("created_at"),
        "status_without_reply": F.expr(
            "status IS NOT NULL AND (attempts < 1 OR updated_at IS NULL)"
        ),
    }
    problems = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    validated = with_row_key(outbox, catalog).select(
        *outbox.columns, problems.alias("problems")
    )
    return validated.filter(F.size("problems") > 0)


def audit_key_changes(
    feed: DataFrame, outbox: DataFrame, tables: Tables, catalog: Catalog
) -> DataFrame:
    """Return key changes made by the tills, flagging whether the old key was ever logged and is currently in use."""
    key_changes = get_key_changes(
        suppress_echo(feed, catalog), catalog
    ).withColumnsRenamed({"key1": "new_key1", "key2": "new_key2"})
    by_old_key = checkpoint(key_changes).selectExpr(
        "*", "old_key1 AS key1", "old_key2 AS key2"
    )
    keys_by_flag = {
        "old_key_logged": JoinProbe(by_old_key, ROW_KEY).narrow(
            filter_entries_with_row_key(outbox, catalog).select(*ROW_KEY)
        ),
        "old_key_exists": get_current_keys(
            prune_tables(tables, catalog, by_old_key), catalog
        ),
    }
    tagged_keys = union_all(
        keys.withColumn(flag, F.lit(True)) for flag, keys in keys_by_flag.items()
    )
    key_flags = tagged_keys.groupBy(*ROW_KEY).agg(
        *(F.bool_or(flag).alias(flag) for flag in keys_by_flag)
    )
    flagged = salted_join(by_old_key, key_flags, ROW_KEY, "seq", "left")
    return flagged.select(
        *key_changes.columns, *(F.isnotnull(flag).alias(flag) for flag in keys_by_flag)
    )


def find_sequence_gaps(df: DataFrame, seq_col: str, time_col: str) -> DataFrame:
    """Find gaps in each till's ``seq_col``, with the ``time_col`` values of the rows before and after each gap.

    Adjacent values are compared within each block of sequence numbers and across block boundaries. Rows are
    deduplicated before the shuffle, so a block stays small regardless of the number of duplicates.
    """
    blocks = df.groupBy("source_id", number_block(seq_col).alias("block"))
    points = blocks.agg(
        F.sort_array(
            F.collect_set(named(number=F.col(seq_col), at=F.col(time_col)))
        ).alias("points")
    )
    num_pairs = F.size("points") - 1
    adjacent_pairs = F.arrays_zip(
        F.slice("points", 1, num_pairs).alias("low"),
        F.slice("points", 2, num_pairs).alias("high"),
    )
    within_block_pairs = points.select("source_id", F.inline(adjacent_pairs))

    block_bounds = blocks.agg(
        named(number=F.min(seq_col), at=F.min_by(time_col, seq_col)).alias("first"),
        named(number=F.max(seq_col), at=F.max_by(time_col, seq_col)).alias("last"),
    )
    with_previous_end = aggregate_across_blocks(
        block_bounds, ["source_id"], "block", low=agg_preceding(F.max, F.col("last"))
    )
    cross_block_pairs = with_previous_end.select(
        "source_id", "low", F.col("first").alias("high")
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter("high.number - 1 > low.number")
        .selectExpr(
            "source_id",
            "low.number + 1 AS gap_start",
            "high.number - 1 AS gap_end",
            "high.number - 1 - low.number AS missing",
            "low.at AS before_at",
            "high.at AS after_at",
        )
    )


def column_changes(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per non-private column changed by an update, with its old and new values and who changed it."""
    updates = with_old_key(
        filter_valid_changes(feed.filter("op = 'U'"), catalog), catalog
    )
    changed_fields = updates.withColumn(
        "column_name", F.explode(get_changed_fields(F.col("old_image"), F.col("image")))
    )
    return (
        changed_fields.filter(~F.col("column_name").isin(*catalog.private_columns))
        .selectExpr(
            *EVENT_KEY,
            "column_name",
            "table_name",
            "key1",
            "key2",
            "old_image[column_name] AS old_value",
            "image[column_name] AS new_value",
            "changed_at",
            "changed_by",
        )
        .distinct()
    )


def schema_drift(feed: DataFrame) -> DataFrame:
    """For each table and column in the new row images, count the changes and tills with and without that column."""
    image = F.col("image")
    shape = F.transform(
        get_field_names(image),
        lambda name: named(column_name=name, is_null=image[name].isNull()),
    )
    images = with_json_object(
        repartition_small_input(feed, EVENT_KEY), "image", F.col("new_row")
    ).filter("image IS NOT NULL")
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # A till has few distinct row shapes, so pre-aggregating by shape leaves few rows to explode.
    shape_counts = (
        images.select(*EVENT_KEY, "table_name", "changed_at", shape.alias("shape"))
        .distinct()
        .groupBy("table_name", "source_id", "shape")
        .agg(
            F.count("*").alias("n"),
            F.min("changed_at").alias("first_seen"),
            F.max("changed_at").alias("last_seen"),
        )
    )
    table_totals = shape_counts.groupBy("table_name").agg(
        F.sum("n").alias("all_changes"),
        F.count_distinct("source_id").alias("all_tills"),
    )
    column_stats = (
        shape_counts.select("*", F.inline_outer("shape"))
        .filter("column_name IS NOT NULL")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n").alias("changes"),
            F.expr("sum(if(is_null, n, 0))").alias("null_values"),
            F.count_distinct("source_id").alias("tills"),
            *time_range_aggs,
        )
    )
    return column_stats.join(table_totals, "table_name").selectExpr(
        "table_name",
        "column_name",
        "changes",
        "null_values",
        "all_changes - changes AS lacking",
        "tills",
        "all_tills - tills AS tills_without",
        "first_seen",
        "last_seen",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a table: position, row count, null count and number of tills with a non-null value."""
    positions = range(1, len(df.columns) + 1)
    non_null_exprs = (
        f"count(`{name}`) AS filled_{position}"
        for position, name in zip(positions, df.columns, strict=True)
    )
    per_till = df.groupBy("source_id").agg(
        F.count("*").alias("n"), *map(F.expr, non_null_exprs)
    )
    column_profiles = (
        named(
            column_name=F.lit(name),
            position=F.lit(position).cast("bigint"),
            n_rows=F.expr("coalesce(sum(n), 0)"),
            n_null=F.expr(f"coalesce(sum(n - filled_{position}), 0)"),
            n_tills=F.expr(f"count_if(filled_{position} > 0)"),
        )
        for position, name in zip(positions, df.columns, strict=True)
    )
    return per_till.agg(F.array(*column_profiles).alias("lines")).select(
        F.inline("lines")
    )
