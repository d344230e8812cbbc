"""Expressions for parsing fields and numbers from raw text lines.

Lines are split on every comma, with no unquoting or trimming, because the cleaning rules distinguish
empty fields from missing ones. These expressions never raise on malformed input, regardless of ANSI mode.
"""

from __future__ import annotations

import string
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, rtrim, split, substring, when

HEADER_PREFIX = "ID,DATE,"
TENTHS_PER_UNIT = 10
MISSING_VALUE = -9999

_INTEGER = r"^\s*[+-]?\d+\s*\z"
_NUMBER = (
    r"^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"
)


class Field(IntEnum):
    """Positions of the fields in an observation line."""

    STATION = 0
    DATE = 1
    ELEMENT = 2
    VALUE = 3
    M_FLAG = 4
    Q_FLAG = 5
    S_FLAG = 6
    OBS_TIME = 7


def split_fields(line: Column | str, last: Field | None = None) -> Column:
    """Split on commas, keeping empty fields. Any text after the ``last`` field is left unsplit."""
    return split(line, ",", -1 if last is None else last + 2)


def field(position: Field, fields: Column | str = "fields") -> Column:
    """Return the field at ``position``, or null if the line has too few fields."""
    return get(fields, int(position))


def is_header(line: Column) -> Column:
    """Check whether the line is a header row. Headers can appear anywhere in a file."""
    return line.startswith(HEADER_PREFIX)


def _is_digits(text: Column) -> Column:
    """Check for digit-only text. This fast path avoids a regex match for nearly all years and values."""
    return (rtrim(text, lit(string.digits)) == "") & (text != "")


def is_integer(text: Column) -> Column:
    """Check whether the text is a decimal integer, allowing a sign and surrounding whitespace."""
    return _is_digits(text) | text.rlike(_INTEGER)


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number, ``nan`` or infinity, allowing a sign and surrounding whitespace.

    A plain cast is too permissive: it also accepts Java literals such as ``12d`` and ``0x1p3``.
    """
    return _is_digits(text) | text.rlike(_NUMBER)


def cast_validated_number(text: Column) -> Column:
    """Cast text validated by ``is_number`` to double. Only a signed ``nan`` fails the cast, so fall back to NaN."""
    return coalesce(text.try_cast("double"), lit(float("nan")))


def parse_integer(text: Column) -> Column:
    """Parse the text as a 32-bit integer, returning null if invalid."""
    return when(is_integer(text), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse the text as a double, returning null if invalid."""
    return when(is_number(text), cast_validated_number(text))


def year_text(date: Column) -> Column:
    """Return the first four characters of a date field. These parse to at most 10,999 distinct integers."""
    return substring(date, 1, 4)


def from_tenths(tenths: Column) -> Column:
    """Convert archive values from tenths to degrees Celsius or millimetres."""
    return tenths / TENTHS_PER_UNIT
