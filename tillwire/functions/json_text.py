"""Strict JSON parsing, and helpers for row images (JSON objects that map column names to strings or null).

``from_json`` ignores trailing content after the first value, so it would accept a truncated response concatenated
with another one. To detect this, the input is wrapped in an array with a sentinel appended, and is valid only if the
sentinel is parsed as the second element. The sentinel value is random, so the input cannot spoof it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions.structs import named, with_columns_evaluated_once

_MARK, _MARK_VALUE = "tillwire_end", uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}])"
# Java regexes do not support recursion, so nested arrays and objects are skipped up to a fixed depth.
_MAX_SKIP_DEPTH = 16


def quote_numbers(text: Column, fields: str | None = None) -> Column:
    """Quote the numbers in a JSON object that ``fields``, or a row image, would read as strings.

    Otherwise ``from_json`` converts them through a double, turning ``12345678.5`` into ``1.23456785E7``.
    """
    nested_pattern = "(?!)"
    for _ in range(_MAX_SKIP_DEPTH):
        nested_pattern = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|{nested_pattern})*+[\]}}]'
        )
    object_keys = "".join(
        rf'|"{name}"\s*+:'
        for name in re.findall(r"(\w+)`?[: ](?:struct|map)<", fields or "")
    )
    skip_pattern = (
        rf'(?:\A{object_keys})\s*+\{{|{_STRING_PATTERN}|{nested_pattern}|[^"\[{{\d-]++'
    )
    quoted = F.regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({_NUMBER_PATTERN})", '$1"$2"'
    )
    return F.when(text.rlike(r'"\s*+:\s*+[\d-]'), quoted).otherwise(text)


def _parse_wrapped(text: Column, fields: str | None) -> Column:
    element_type = (
        f"struct<{fields},{_MARK}:string>" if fields else "map<string,string>"
    )
    wrapped = F.concat(
        F.lit(f'{{"{_MARK}":['),
        quote_numbers(text, fields),
        F.lit(f',{{"{_MARK}":"{_MARK_VALUE}"}}]}}'),
    )
    return F.from_json(
        wrapped, f"{_MARK} array<{element_type}>, unparsed string", _STRICT_JSON_OPTIONS
    )


def _unwrap(parsed: Column) -> Column:
    values = parsed[_MARK]
    has_sentinel = F.get(values, 1)[_MARK] == _MARK_VALUE
    return F.when(has_sentinel & parsed["unparsed"].isNull(), F.get(values, 0))


def with_json_object(
    df: DataFrame, name: str, text: Column, fields: str | None = None
) -> DataFrame:
    """Parse ``text`` into a new column ``name``, which is null unless the input is exactly one JSON object.

    The column is a struct of ``fields`` (``name:type, ...``), or a map of strings if ``fields`` is omitted. A field
    that does not match its declared type makes the whole object null.
    """
    parsed_df = with_columns_evaluated_once(df, **{name: _parse_wrapped(text, fields)})
    return parsed_df.withColumn(name, _unwrap(F.col(name)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def parse_object(text: Column) -> Column:
    """Parse JSON into a map like ``with_json_object``, as an expression. Slower, as Spark has no codegen for it."""
    return let(_parse_wrapped(text, None), _unwrap)


def to_json_object(**fields: Column) -> Column:
    """Serialize the given fields as a JSON object, omitting nulls."""
    return F.to_json(named(**fields), {"ignoreNullFields": "true"})


def get_field_names(image: Column) -> Column:
    """Return the distinct field names of a row image, whose JSON may contain duplicate keys."""
    return F.array_distinct(F.map_keys(image))


def get_changed_fields(old: Column, new: Column) -> Column:
    """Return the names of the fields that differ between two row images, treating missing fields as null."""
    names = F.array_union(F.map_keys(old), F.map_keys(new))
    return F.filter(names, lambda name: ~old[name].eqNullSafe(new[name]))
