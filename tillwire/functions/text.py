"""Conversions between typed values and their string wire format.

The parsers are stricter than Spark's casts, which would accept ``4.995`` as a price or ``yes`` as a boolean.
They return null for invalid input and never raise.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r" *-?[0-9]+ *"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
_BOOLEAN_PATTERN = r"(?i:true|false)"
_HEX_PATTERN = r"(?:[0-9a-fA-F]{2})*+"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an integer that fits ``data_type``, allowing a leading minus sign and surrounding spaces."""
    return F.when(_is_full_match(text, _INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Parse a number in plain notation that fits ``decimal(precision, scale)`` without rounding."""
    integer_part = f"[0-9]{{1,{max(precision - scale, 1)}}}"
    fraction = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
    return F.when(
        _is_full_match(text, f"-?{integer_part}{fraction}"),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits."""
    return F.when(
        _is_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``. The empty string becomes null for non-string types."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, data_type)
        case DecimalType():
            return parse_decimal(text, data_type.precision, data_type.scale)
        case BooleanType():
            return F.when(
                _is_full_match(text, _BOOLEAN_PATTERN), text.try_cast(data_type)
            )
        case TimestampNTZType() | TimestampType():
            return parse_timestamp(text).cast(data_type)
        case BinaryType():
            return F.when(
                (text != "") & _is_full_match(text, _HEX_PATTERN), F.unhex(text)
            )
        case _:
            return text.try_cast(data_type)


def format_time(moment: Column, digits: int = 3) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` with ``digits`` fractional digits, truncating the rest.

    ``date_format`` would convert through the session time zone and shift timestamps that fall into a DST gap.
    """
    text = moment.cast("string")
    return F.concat(
        F.substring(text, 1, 19),
        F.lit("."),
        F.rpad(F.substring(text, 21, digits), digits, "0"),
    )


def to_text(value: Column, data_type: DataType, time_digits: int = 3) -> Column:
    """Serialize a value to the string format that the service expects, preserving nulls."""
    match data_type:
        case StringType():
            return value
        case TimestampNTZType() | TimestampType():
            return format_time(value, time_digits)
        case BinaryType():
            return F.lower(F.hex(value))
        case _:
            return value.cast("string")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also convert homoglyphs such as the Kelvin sign."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def message_signature(message: Column) -> Column:
    """Normalize a message: collapse whitespace, lowercase it, and replace words containing a digit with ``#``."""
    collapsed = F.trim(F.regexp_replace(message, r"[ \t\r\n]+", " "))
    return ascii_lower(
        F.regexp_replace(collapsed, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")
    )
