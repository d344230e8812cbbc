"""Parse raw lines into readings, using the permissive rules that define the published yearly series.

A reading needs only the right element, an integer year, a number and no quality flag. Dates and ranges
are not validated: ``-9999`` and ``nan`` are readings, and duplicate lines are kept. For validated
data, see ``obsflow.operators.observations``.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from obsflow.functions.parsing import (
    Field,
    field,
    from_tenths,
    is_integer,
    is_number,
    cast_validated_number,
    split_fields,
    year_text,
)

TMAX = "TMAX"
BY_YEAR, BY_STATION = "by_year", "by_station"


class QualityRule(Enum):
    """Quality-flag filtering mode. Both drop flagged lines; ``STRICT`` also drops lines missing the flag field."""

    LENIENT = "lenient"
    STRICT = "strict"

    def accepts(self, q_flag: Column) -> Column:
        """Return whether ``q_flag`` passes this rule. A null flag means the field is missing."""
        is_empty = q_flag.eqNullSafe("")
        return is_empty if self is QualityRule.STRICT else is_empty | q_flag.isNull()


LAYOUT_RULES = {BY_YEAR: QualityRule.LENIENT, BY_STATION: QualityRule.STRICT}


def with_fields(lines: DataFrame, last: Field | None = Field.Q_FLAG) -> DataFrame:
    """Add a ``fields`` array by splitting each ``line`` up to the field ``last``.

    A single-row explode blocks predicate pushdown. With a plain projection, every downstream
    filter would split the line again.
    """
    return lines.withColumn("fields", explode(array(split_fields("line", last))))


def filter_by_element(df: DataFrame, element: str = TMAX) -> DataFrame:
    """Keep split lines that match ``element`` exactly. A substring prefilter avoids splitting most other lines."""
    return df.filter(
        col("line").contains(f",{element}") & (field(Field.ELEMENT) == element)
    )


def filter_has_value(df: DataFrame) -> DataFrame:
    """Keep split lines whose value field is present and non-empty."""
    return df.filter(field(Field.VALUE) != "")


def filter_unflagged(df: DataFrame, rule: QualityRule) -> DataFrame:
    """Keep split lines that passed quality control according to ``rule``."""
    return df.filter(rule.accepts(field(Field.Q_FLAG)))


def drop_malformed(df: DataFrame) -> DataFrame:
    """Drop split lines that lack an integer year or a numeric value, such as headers, and cast the rest.

    Adds ``station_id``, ``year``, ``element``, ``number`` (unscaled) and ``q_flag`` (null if absent).
    """
    year = year_text(field(Field.DATE))
    value = field(Field.VALUE)
    typed_columns = {
        "station_id": field(Field.STATION),
        "year": year.try_cast("int"),
        "element": field(Field.ELEMENT),
        "number": cast_validated_number(value),
        "q_flag": field(Field.Q_FLAG),
    }
    return (
        df.filter(is_integer(year) & is_number(value))
        .withColumns(typed_columns)
        .drop("fields")
    )


def parse_readings(
    lines: DataFrame, rule: QualityRule | None, element: str | None = TMAX
) -> DataFrame:
    """Parse ``lines`` into readings, keeping the input columns and adding those of ``drop_malformed``.

    ``rule=None`` keeps flagged lines and ``element=None`` keeps all elements. Supports streaming DataFrames.
    """
    df = with_fields(lines)
    if element is not None:
        df = filter_by_element(df, element)
    if rule is not None:
        df = filter_unflagged(df, rule)
    return drop_malformed(filter_has_value(df))


def union_layouts(by_year: DataFrame, by_station: DataFrame) -> DataFrame:
    """Union same-schema DataFrames from both layouts, recording the source in a ``layout`` column."""
    return by_year.withColumn("layout", lit(BY_YEAR)).unionByName(
        by_station.withColumn("layout", lit(BY_STATION))
    )


def parse_layout_readings(
    year_lines: DataFrame, station_lines: DataFrame, element: str | None = TMAX
) -> DataFrame:
    """Parse each layout with its own quality rule and union the readings, adding a ``layout`` column."""
    return union_layouts(
        parse_readings(year_lines, LAYOUT_RULES[BY_YEAR], element),
        parse_readings(station_lines, LAYOUT_RULES[BY_STATION], element),
    )


def select_celsius(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, ``year`` and the temperature in Celsius as ``temp_c``."""
    return readings.select(
        *extra_columns, "year", from_tenths(col("number")).alias("temp_c")
    )
