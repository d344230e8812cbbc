"""Expressions for validating observation lines and extracting typed columns.

Station, date and element are fixed-width in a valid line. A single anchored regex can therefore validate
the line, and columns are extracted by position, which is cheaper than splitting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nullif,
    substr,
    substring,
    substring_index,
    when,
)

from obsflow.functions.parsing import Field, field, is_header, split_fields

FIRST_YEAR, LAST_YEAR = 1700, 2099
OBSERVATION_KEY = ["station_id", "obs_date", "element"]

# Valid YYYYMMDD calendar dates from FIRST_YEAR to LAST_YEAR.
_UP_TO_28TH = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])"
_END_OF_MONTH = r"(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_DAY = r"(?<=0[48]|[2468][048]|[13579][26]|2000)0229"
_DATE = rf"(?:19|20|18|17)\d\d(?:{_UP_TO_28TH}|{_END_OF_MONTH}|{_LEAP_DAY})"

_STATION = r"[0-9A-Z]{11}"
_ELEMENT = r"[A-Z0-9]{4}"
_VALUE = r"-?\d{1,5}"
_MISSING = r"-0?9999"

_FIELD_END = r"(?:,|\z)"
_KEY = rf"^{_STATION},{_DATE},{_ELEMENT},"
_USABLE_VALUE = rf"(?!{_MISSING}{_FIELD_END}){_VALUE}"
_NO_FLAG = rf"(?:,[^,]*+(?:,{_FIELD_END}|\z)|\z)"
_VALID = _KEY + _USABLE_VALUE + _FIELD_END
_VALID_UNFLAGGED = _KEY + _USABLE_VALUE + _NO_FLAG


def starts_with_station(line: Column) -> Column:
    """Check whether the first field is a well-formed station id, ignoring the rest of the line."""
    return line.rlike(f"^{_STATION}{_FIELD_END}")


def is_observation(line: Column) -> Column:
    """Check for a well-formed station and element, a valid date and a non-missing integer value."""
    return line.rlike(_VALID)


def is_unflagged_observation(line: Column) -> Column:
    """Check whether the line is a valid observation with an empty or missing quality flag."""
    return line.rlike(_VALID_UNFLAGGED)


def observation_columns(line: Column) -> dict[str, Column]:
    """Extract the key columns and unscaled value. Invalid lines produce undefined values but never raise."""
    year_month_day = (
        substring(line, start, width) for start, width in ((13, 4), (17, 2), (19, 2))
    )
    return {
        "station_id": substring(line, 1, 11),
        "obs_date": concat_ws("-", *year_month_day).try_cast("date"),
        "element": substring(line, 22, 4),
        "data_value": substring_index(substring(line, 27, 6), ",", 1).try_cast("int"),
    }


def key_prefix(line: Column) -> Column:
    """Return the line prefix containing the station, date and element of a valid observation."""
    return substring(line, 1, 25)


def station_month_prefix(line: Column) -> Column:
    """Return the line prefix containing the station, year and month of a valid observation."""
    return substring(line, 1, 18)


def has_valid_key(line: Column) -> Column:
    """Validate the station, date and element. This is the more expensive part of ``is_unflagged_observation``."""
    return line.rlike(_KEY)


def has_unflagged_value(line: Column) -> Column:
    """Apply the value and flag checks of ``is_unflagged_observation`` to the text after the 26-character key."""
    return substr(line, lit(27)).rlike(f"^{_USABLE_VALUE}{_NO_FLAG}")


def month_and_day(line: Column) -> dict[str, Column]:
    """Extract ``month_key`` (the line's key with the day set to 01) and ``day``.

    ``day`` is positive only for two-digit input: with a 1 prepended, no other input parses to 100 or more.
    """
    return {
        "month_key": concat(substring(line, 1, 18), lit("01"), substring(line, 21, 6)),
        "day": concat(lit("1"), substring(line, 19, 2)).try_cast("int") - 100,
    }


def flag_columns(fields: Column | str) -> dict[str, Column]:
    """Extract the four optional fields of a split line verbatim, with null for empty or missing fields."""
    optional_fields = (Field.M_FLAG, Field.Q_FLAG, Field.S_FLAG, Field.OBS_TIME)
    return {
        position.name.lower(): nullif(field(position, fields), lit(""))
        for position in optional_fields
    }


def rejection_reason(line: Column) -> Column:
    """Return the reason code for the first validation check that an invalid line fails."""
    fields = split_fields(line, last=Field.VALUE)

    def matches(position: Field, pattern: str) -> Column:
        return field(position, fields).rlike(rf"^{pattern}\z")

    return (
        when(line.isNull() | (line == ""), "blank")
        .when(is_header(line), "header")
        .when(field(Field.VALUE, fields).isNull(), "too_short")
        .when(~matches(Field.STATION, _STATION), "bad_station")
        .when(~matches(Field.DATE, _DATE), "bad_date")
        .when(~matches(Field.ELEMENT, _ELEMENT), "bad_element")
        .when(matches(Field.VALUE, _MISSING), "missing_value")
        .otherwise("bad_value")
    )
