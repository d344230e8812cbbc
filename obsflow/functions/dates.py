"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofyear,
    floor,
    pmod,
    unix_seconds,
)

DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - pmod(year, 10)


def season_angle(date: Column) -> Column:
    """Return the position of a date in the annual cycle, in radians."""
    return 2 * math.pi * dayofyear(date) / DAYS_PER_YEAR
