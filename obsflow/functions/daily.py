"""Window expressions for data with one row per ``station_id`` and ``obs_date``.

All windows are partitioned by station and ordered by date, so they share a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lead, when


def station_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by date."""
    return Window.partitionBy("station_id").orderBy("obs_date")


def value_at_day_offset(value: Column | str, offset: int) -> Column:
    """Return the station's value ``offset`` days later (earlier if negative), or null across a date gap."""
    is_contiguous = lead("obs_date", offset).over(station_window()) == date_add(
        "obs_date", offset
    )
    return when(is_contiguous, lead(value, offset).over(station_window()))


def streak_position(continues_streak: Column) -> Column:
    """Return the 1-based day number within a streak, resetting where ``continues_streak`` is false or null."""
    cumulative_window = station_window().rowsBetween(Window.unboundedPreceding, 0)
    streak_start = F.max(
        when(~continues_streak.eqNullSafe(True), col("obs_date"))
    ).over(cumulative_window)
    return datediff("obs_date", streak_start) + 1


def in_streak_of(min_days: int, position: Column | str) -> Column:
    """Check whether a row's streak lasts at least ``min_days``. ``position`` comes from ``streak_position``."""
    return (
        F.max(position).over(station_window().rowsBetween(0, min_days - 1)) >= min_days
    )
