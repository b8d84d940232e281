"""Column functions for cutting positional pipe-delimited text into typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR_PATTERN = r"\|"
PLAIN_INTEGER_PATTERN = r"^[0-9]+$"


def split_fields(line: Column | str) -> Column:
    """Split a line on ``|`` keeping empty and trailing empty fields."""
    return F.split(F.col(line) if isinstance(line, str) else line, FIELD_SEPARATOR_PATTERN, -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, or null when the line is too short."""
    return F.get(fields, position)


def is_plain_integer(value: Column) -> Column:
    """True when the text is an unsigned base-10 integer that fits 64 bits.

    Spaces, signs, decimals, letters and the empty string all fail; a null
    field (line too short) is false, never null.
    """
    ok = value.rlike(PLAIN_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return F.coalesce(ok, F.lit(False))


def to_long(value: Column) -> Column:
    """Text already checked by :func:`is_plain_integer` as a 64-bit integer."""
    return value.try_cast("bigint")


def to_int(value: Column) -> Column:
    """Text already checked by :func:`is_plain_integer` as a 32-bit integer."""
    return value.try_cast("int")
