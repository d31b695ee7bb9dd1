"""Helpers for building structs and evaluating column expressions only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each of them only once per row.

    Spark inlines a column's expression into every downstream predicate that references it, so a document would be
    parsed once per predicate. Generator output is never inlined.
    """
    return df.select("*", F.inline(F.array(named(**columns))))
