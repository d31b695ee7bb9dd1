"""Payloads: rows serialized as (uppercase column name, string) pairs sorted by name, with nulls as empty strings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwire.functions.json_text import let, get_field_names, parse_object
from tillwire.functions.structs import named
from tillwire.functions.text import from_text, to_text
from tillwire.schemas import PAYLOAD


def empty_payload() -> Column:
    """Return the empty payload sent for a delete, or when the row no longer exists."""
    return F.array().cast(PAYLOAD)


def _make_name_value_pair(name: Column, text: Column) -> Column:
    return named(name=name, value=F.coalesce(text, F.lit("")))


def row_payload(row: Column, schema: StructType, private: Collection[str]) -> Column:
    """Build a payload from a struct of typed columns, excluding the ``private`` columns."""
    fields = {
        field.name.upper(): field
        for field in schema
        if field.name.upper() not in private
    }
    return F.array(
        *(
            _make_name_value_pair(F.lit(name), to_text(row[field.name], field.dataType))
            for name, field in sorted(fields.items())
        )
    )


def map_payload(values: Column, private: Collection[str] = ()) -> Column:
    """Build a payload from a map of strings, excluding the ``private`` keys."""
    names = get_field_names(values)
    for name in private:
        names = F.array_remove(names, name)
    return F.transform(
        F.sort_array(names), lambda name: _make_name_value_pair(name, values[name])
    )


def image_payload(text: Column, private: Collection[str]) -> Column:
    """Build a payload from a JSON row image, or return an empty payload if the image is invalid."""
    return F.coalesce(
        let(parse_object(text), lambda image: map_payload(image, private)),
        empty_payload(),
    )


def parse_typed_columns(values: Column, schema: StructType) -> list[Column]:
    """Parse the columns of ``schema``, except ``source_id``, from a map of uppercase names to strings."""
    return [
        from_text(values[field.name.upper()], field.dataType).alias(field.name)
        for field in schema
        if field.name != "source_id"
    ]
