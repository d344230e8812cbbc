"""Parse raw lines into validated observations and deduplicate them per station, day and element.

The *daily value* is the maximum of the unflagged reports. Valid dates span 400 years, so a station
has at most 146,097 daily values per element, regardless of its number of raw lines. Operators that
sort or collect a station's days rely on this bound.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    dayofmonth,
    explode,
    last_day,
    lit,
    posexplode,
    sequence,
    trunc,
    when,
    year,
)

from obsflow.functions.parsing import Field, from_tenths, split_fields
from obsflow.functions.validation import (
    OBSERVATION_KEY,
    flag_columns,
    has_unflagged_value,
    has_valid_key,
    is_observation,
    is_unflagged_observation,
    month_and_day,
    observation_columns,
    rejection_reason,
)
from obsflow.operators.readings import TMAX

TMIN = "TMIN"
PRCP = "PRCP"
SNOW = "SNOW"
SNWD = "SNWD"
MAX_DAYS_PER_MONTH = 31


def _prefilter_elements(lines: DataFrame, elements: Sequence[str] | None) -> DataFrame:
    """Filter to ``elements`` by field position, before the more expensive validation."""
    if elements is None:
        return lines
    line = col("line")
    contains_element = reduce(
        operator.or_, (line.contains(f",{element},") for element in elements)
    )
    return lines.filter(
        contains_element & observation_columns(line)["element"].isin(*elements)
    )


def parse_valid_observations(
    lines: DataFrame, elements: Sequence[str] | None = None
) -> DataFrame:
    """Parse valid observations into all eight typed fields, keeping duplicates and flagged rows."""
    line = col("line")
    columns = observation_columns(line) | flag_columns(
        split_fields(line, last=Field.OBS_TIME)
    )
    return (
        _prefilter_elements(lines, elements)
        .filter(is_observation(line))
        .withColumns(columns)
        .select(*columns)
    )


def parse_unflagged_observations(
    lines: DataFrame, elements: Sequence[str] | None = None
) -> DataFrame:
    """Parse the key and ``data_value`` of valid observations that passed quality control, keeping duplicates."""
    line = col("line")
    columns = observation_columns(line)
    return (
        _prefilter_elements(lines, elements)
        .filter(is_unflagged_observation(line))
        .withColumns(columns)
        .select(*columns)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per line: typed fields if valid, otherwise ``file_name``, ``line`` and rejection ``reason``."""
    line, is_valid = col("line"), col("valid")
    typed_columns = observation_columns(line) | flag_columns("fields")
    rejection_columns = {
        "file_name": col("file_name"),
        "line": line,
        "reason": rejection_reason(line),
    }
    return lines.withColumns(
        {
            "valid": is_observation(line),
            "fields": split_fields(line, last=Field.OBS_TIME),
        }
    ).select(
        *(when(is_valid, column).alias(name) for name, column in typed_columns.items()),
        *(
            when(~is_valid, column).alias(name)
            for name, column in rejection_columns.items()
        ),
    )


def parse_unflagged_by_month(
    lines: DataFrame, elements: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``month_key``, ``day`` and ``data_value`` from lines with an unflagged value.

    Key validation is deferred to ``explode_month``, so it runs once per month instead of once per line.
    """
    line = col("line")
    columns = month_and_day(line) | {
        "data_value": observation_columns(line)["data_value"]
    }
    return (
        _prefilter_elements(lines, elements)
        .filter(has_unflagged_value(line))
        .withColumns(columns)
        .select(*columns)
    )


def aggregate_per_day(
    aggregate: Callable[[Column], Column], day_column: str = "day"
) -> Column:
    """Build an array expression that applies ``aggregate`` to ``data_value`` for each day of a month."""
    days = range(1, MAX_DAYS_PER_MONTH + 1)
    return array(
        *(aggregate(when(col(day_column) == day, col("data_value"))) for day in days)
    )


def explode_month(months: DataFrame, *array_columns: str) -> DataFrame:
    """Explode each valid ``month_key`` into one row per calendar day.

    Each row has the station, date, element and that day's entries from the ``aggregate_per_day`` arrays.
    """
    key = col("month_key")
    day_offset = col("slot")
    month_starts = months.withColumns(
        {name: observation_columns(key)[name] for name in OBSERVATION_KEY}
    )
    day_offsets = when(
        has_valid_key(key), sequence(lit(0), dayofmonth(last_day("obs_date")) - 1)
    )
    return month_starts.withColumn("slot", explode(day_offsets)).select(
        "station_id",
        date_add("obs_date", day_offset).alias("obs_date"),
        "element",
        *(col(name)[day_offset].alias(name) for name in array_columns),
    )


def rebalance_by_year(df: DataFrame, date_column: Column | str) -> DataFrame:
    """Add ``year`` and rebalance on it, coalescing small partitions and splitting skewed ones."""
    return df.withColumn("year", year(date_column)).hint("rebalance", "year")


def daily_values(
    lines: DataFrame, elements: Sequence[str] | None = None, *, by_year: bool = False
) -> DataFrame:
    """Compute the unscaled daily value and number of ``reports`` per station, date and element.

    Duplicates are rare, so grouping by day would buffer and shuffle a row for nearly every line.
    Grouping by month needs one row for up to 31 days. With ``by_year``, months are also rebalanced by
    year before exploding, so a year-partitioned table can be written without shuffling daily rows.
    """
    months = (
        parse_unflagged_by_month(lines, elements)
        .groupBy("month_key")
        .agg(
            aggregate_per_day(F.max).alias("data_value"),
            aggregate_per_day(count).alias("reports"),
        )
    )
    if by_year:
        months = rebalance_by_year(
            months, observation_columns(col("month_key"))["obs_date"]
        )
    return explode_month(months, "data_value", "reports").filter(
        col("data_value").isNotNull()
    )


def max_for_element(element: str) -> Column:
    """Build an aggregate expression for the maximum ``data_value`` of one element."""
    return F.max(when(col("element") == element, col("data_value")))


def station_days_wide(lines: DataFrame) -> DataFrame:
    """Pivot to one row per station and day, with the five core elements scaled to their units or null if missing."""
    return (
        parse_unflagged_observations(lines, (TMAX, TMIN, PRCP, SNOW, SNWD))
        .groupBy("station_id", "obs_date")
        .agg(
            from_tenths(max_for_element(TMAX)).alias("tmax_c"),
            from_tenths(max_for_element(TMIN)).alias("tmin_c"),
            from_tenths(max_for_element(PRCP)).alias("prcp_mm"),
            max_for_element(SNOW).alias("snow_mm"),
            max_for_element(SNWD).alias("snow_depth_mm"),
            from_tenths(max_for_element(TMAX) - max_for_element(TMIN)).alias("range_c"),
        )
    )


def _pack_months(observations: DataFrame, *keys: str) -> DataFrame:
    return (
        observations.withColumns(
            {"month_start": trunc("obs_date", "month"), "day": dayofmonth("obs_date")}
        )
        .groupBy(*keys, "month_start")
        .agg(aggregate_per_day(F.max).alias("day_values"))
    )


def pack_element_months(
    lines: DataFrame, elements: Sequence[str] | None = None
) -> DataFrame:
    """Pack daily values by month into ``station_id``, ``element``, ``month_start`` and 31 ``day_values``.

    Deduplicating in this layout lets map-side aggregation reduce a month to one row before the shuffle,
    and keeps a month's days together for downstream operators.
    """
    return _pack_months(
        parse_unflagged_observations(lines, elements), "station_id", "element"
    )


def pack_tmax_months(lines: DataFrame) -> DataFrame:
    """Pack maximum temperatures as in ``pack_element_months``, without the ``element`` column."""
    return _pack_months(parse_unflagged_observations(lines, [TMAX]), "station_id")


def unpack_days(months: DataFrame) -> DataFrame:
    """Explode ``day_values`` into one row per observed day, with ``obs_date`` and the unscaled ``data_value``."""
    other_columns = [name for name in months.columns if name != "day_values"]
    return (
        months.select(
            *other_columns, posexplode("day_values").alias("slot", "data_value")
        )
        .filter(col("data_value").isNotNull())
        .select(
            *other_columns,
            date_add("month_start", col("slot")).alias("obs_date"),
            "data_value",
        )
    )


def unpack_days_by_station(months: DataFrame) -> DataFrame:
    """Repartition by station before ``unpack_days``, so per-station windows shuffle months instead of days."""
    return unpack_days(months.repartition("station_id"))
