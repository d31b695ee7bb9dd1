"""Reports that use bounded-size sketches to count changed rows and find frequently updated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog
from tillwire.operators.rows import filter_entries_with_row_key
from tillwire.schemas import ROW_KEY
from tillwire.sources.scratch import checkpoint

# A sketch has 2 ** 14 registers: at most 16 KB, with a standard error below one percent.
_SKETCH_BITS = 14
# Hash buckets per potential hot row. This keeps the average bucket count to an eighth of the threshold.
_COUNTERS_PER_HOT_ROW = 8


def daily_row_sketches(outbox: DataFrame, catalog: Catalog) -> DataFrame:
    """Count ``entries`` and build a HyperLogLog ``sketch`` of their row keys per table and day."""
    entries = filter_entries_with_row_key(
        outbox.filter("created_at IS NOT NULL"), catalog
    )
    return entries.groupBy(
        "table_name", F.col("created_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg(F.xxhash64(*ROW_KEY), _SKETCH_BITS).alias("sketch"),
    )


def estimate_changed_rows(sketches: DataFrame) -> DataFrame:
    """Estimate distinct changed rows per table for each day and its trailing 7-day window from daily sketches."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_current_day = F.col("age") == 0
    estimates = exploded.groupBy(
        "table_name", F.date_add("day", "age").alias("day")
    ).agg(
        F.max(F.when(is_current_day, F.col("entries"))).alias("entries"),
        F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
            "rows_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("rows_week"),
    )
    return estimates.filter("entries IS NOT NULL")


def hot_rows(
    outbox: DataFrame,
    catalog: Catalog,
    threshold_divisor: int = 5000,
    min_entries: int = 3,
) -> DataFrame:
    """Find heavy hitters: rows with at least ``min_entries`` entries and at least ``1 / threshold_divisor`` of the total.

    The first pass counts entries in a fixed number of hash buckets. A hot row's bucket must reach the
    threshold, so the second pass shuffles only the keys in those buckets and counts them exactly.
    """
    bucket = F.pmod(
        F.xxhash64(*ROW_KEY), F.lit(threshold_divisor * _COUNTERS_PER_HOT_ROW)
    )
    entries = filter_entries_with_row_key(outbox, catalog).select(
        *ROW_KEY, bucket.alias("counter")
    )
    bucket_counts = checkpoint(entries.groupBy("counter").count())
    total_entries = bucket_counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(min_entries, -(-total_entries // threshold_divisor))
    # At most ``threshold_divisor`` buckets can reach the threshold, which bounds the broadcast size.
    candidates = entries.join(
        F.broadcast(bucket_counts.filter(F.col("count") >= threshold)),
        "counter",
        "left_semi",
    )
    entry_counts = candidates.groupBy(*ROW_KEY).agg(F.count("*").alias("entries"))
    return entry_counts.filter(F.col("entries") >= threshold).withColumn(
        "threshold", F.lit(threshold).cast("bigint")
    )
