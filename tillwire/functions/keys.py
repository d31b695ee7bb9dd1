"""Normalized row keys for joining outbox entries, row images and stored rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.catalog import Catalog, TableSpec
from tillwire.functions.text import parse_integer

_UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
_UUID_BYTES = 16


def lookup_by_table(values: Mapping[str, str | int]) -> Column:
    """Look up the row's ``table_name`` in ``values``, returning null if it is missing."""
    if not values:
        return F.lit(None).cast("string")
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col("table_name")
    ]


def key_name(catalog: Catalog, position: int) -> Column:
    """Return the name of the first (0) or second (1) key column of the row's table, or null if it has none."""
    return lookup_by_table(
        {
            spec.name: spec.keys[position]
            for spec in catalog.tables
            if position < len(spec.keys)
        }
    )


def _normalize_key2(name: Column, text: Column) -> Column:
    return F.when(name.isNull(), "").otherwise(parse_integer(text).cast("string"))


def entry_key2(catalog: Catalog) -> Column:
    """Return an outbox entry's normalized ``key2``, or null if its table or key columns are invalid."""
    key2_name = F.col("key2_name")
    names_match = (F.col("key1_name") == key_name(catalog, 0)) & key2_name.eqNullSafe(
        key_name(catalog, 1)
    )
    return F.when(names_match, _normalize_key2(key2_name, F.col("key2_val")))


def extract_image_key(
    image: Column, catalog: Catalog, prefix: str = ""
) -> dict[str, Column]:
    """Extract ``key1`` and ``key2`` from a row image. The key is complete if neither is null."""
    key2_name = key_name(catalog, 1)
    return {
        f"{prefix}key1": image[key_name(catalog, 0)],
        f"{prefix}key2": _normalize_key2(key2_name, image[key2_name]),
    }


def extract_stored_key(spec: TableSpec) -> dict[str, Column]:
    """Extract ``table_name``, ``key1`` and ``key2`` from a row of the dataset that stores ``spec``."""
    if spec.as_images:
        return {
            "table_name": F.col("table_name"),
            "key1": F.col("row_key"),
            "key2": F.lit(""),
        }
    key1, *other_keys = (F.col(key.lower()).cast("string") for key in spec.keys)
    return {
        "table_name": F.lit(spec.name),
        "key1": key1,
        "key2": other_keys[0] if other_keys else F.lit(""),
    }


def pack_text(text: Column) -> Column:
    """Encode a string losslessly as binary. Lowercase UUIDs take 16 bytes, a length reserved for them."""
    size = F.octet_length(text)
    raw = text.cast("binary")
    return (
        F.when(size < _UUID_BYTES, raw)
        .when(
            (size == 36) & text.rlike(_UUID_PATTERN),
            F.unhex(F.replace(text, F.lit("-"))),
        )
        .otherwise(F.concat(raw, F.lit(b"\0")))
    )


def unpack_text(packed: Column) -> Column:
    """Decode the output of ``pack_text`` back to the original string."""
    size = F.length(packed)
    uuid = F.regexp_replace(
        F.lower(F.hex(packed)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    raw = F.when(size < _UUID_BYTES, packed).otherwise(F.substring(packed, 1, size - 1))
    return F.when(size == _UUID_BYTES, uuid).otherwise(raw.cast("string"))


def pack_text_columns(df: DataFrame) -> DataFrame:
    """Pack all string columns before a shuffle. The generator stops Spark from deferring this past the shuffle."""
    columns = (
        pack_text(F.col(name)).alias(name) if dtype == "string" else name
        for name, dtype in df.dtypes
    )
    return df.select(F.inline(F.array(F.struct(*columns))))
