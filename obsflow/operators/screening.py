"""Data quality checks that detect suspect temperatures with no quality flag.

Thresholds are in tenths of a degree, the archive's native unit, so that every comparison is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    datediff,
    dayofmonth,
    explode,
    get,
    greatest,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from obsflow.functions.daily import streak_position, in_streak_of, value_at_day_offset
from obsflow.functions.numeric import median_of_sorted
from obsflow.functions.parsing import from_tenths
from obsflow.operators.observations import TMIN, unpack_days
from obsflow.operators.readings import TMAX
from obsflow.operators.skew import salted_join
from obsflow.workspace import materialize

PLAUSIBLE_RANGE_TENTHS = (-900, 600)
SPIKE_TENTHS = 150
STUCK_DAYS = 5
CONTRADICTION_TENTHS = 100


def screen_days(
    months: DataFrame,
    plausible_range: tuple[int, int] = PLAUSIBLE_RANGE_TENTHS,
    min_spike: int = SPIKE_TENTHS,
    stuck_days: int = STUCK_DAYS,
) -> DataFrame:
    """Run range, consistency, spike and stuck-value checks on each daily maximum, marking failures ``suspect``.

    ``months`` is ``pack_element_months`` output for TMAX and TMIN. A check passes if a required value is missing.
    """

    def day_values_for(element: str) -> Column:
        return any_value(
            when(col("element") == element, col("day_values")), ignoreNulls=True
        )

    pivoted = (
        months.repartition("station_id")
        .groupBy("station_id", "month_start")
        .agg(
            day_values_for(TMAX).alias("day_values"),
            day_values_for(TMIN).alias("minima"),
        )
    )
    tmax = col("data_value")
    diff_prev = col("over_before")
    diff_next = col("over_after")
    days = unpack_days(pivoted).select(
        "station_id",
        "obs_date",
        tmax,
        get("minima", dayofmonth("obs_date") - 1).alias("tmin"),
    )
    checks = {
        "out_of_range": ~tmax.between(*plausible_range),
        "below_tmin": tmax < col("tmin"),
        "spike": ((diff_prev >= min_spike) & (diff_next >= min_spike))
        | ((diff_prev <= -min_spike) & (diff_next <= -min_spike)),
        "stuck": in_streak_of(stuck_days, "equal_days"),
    }
    diff_columns = {
        "over_before": tmax - value_at_day_offset(tmax, -1),
        "over_after": tmax - value_at_day_offset(tmax, 1),
    }
    return (
        days.withColumns(diff_columns)
        .withColumn("equal_days", streak_position(diff_prev == 0))
        .select(
            "station_id",
            "obs_date",
            tmax,
            from_tenths(tmax).alias("temp_c"),
            *(failed.eqNullSafe(True).alias(name) for name, failed in checks.items()),
        )
        .withColumn("suspect", greatest(*checks))
    )


def find_suspect_days(months: DataFrame) -> DataFrame:
    """Return the daily maxima that fail any ``screen_days`` check at the default thresholds."""
    return screen_days(months).filter("suspect").drop("data_value", "suspect")


def join_neighbour_values(
    monthly: DataFrame, neighbours: DataFrame, value_column: str
) -> DataFrame:
    """Join each station-month of a materialized table to its neighbours' values that month, as ``neighbour_value``.

    A station has few neighbours but may be the neighbour of many, so the join on ``neighbour_id`` is salted.
    """
    neighbour_pairs = monthly.join(
        neighbours.select("station_id", "neighbour_id"), "station_id"
    )
    neighbour_values = monthly.select(
        col("station_id").alias("neighbour_id"),
        "month_start",
        col(value_column).alias("neighbour_value"),
    )
    return salted_join(
        neighbour_pairs,
        neighbour_values,
        ["neighbour_id", "month_start"],
        ["station_id"],
    )


def neighbour_outliers(
    months: DataFrame,
    neighbours: DataFrame,
    threshold: int = CONTRADICTION_TENTHS,
    min_neighbours: int = 2,
) -> DataFrame:
    """Return days that deviate from their neighbours' same-day median by more than ``threshold``.

    ``months`` comes from ``pack_tmax_months`` and ``neighbours`` from ``nearest_stations``. The join
    runs on monthly rather than daily rows.
    """
    months = materialize(months, "tmax-months")
    neighbours = materialize(neighbours, "neighbours")
    neighbour_months = (
        join_neighbour_values(months, neighbours, "day_values")
        .groupBy("station_id", "month_start")
        .agg(collect_list("neighbour_value").alias("around"))
        .filter(size("around") >= min_neighbours)
    )
    same_day_values = transform(
        "around",
        lambda day_values: get(day_values, datediff("obs_date", "month_start")),
    )
    value = col("data_value")
    median = col("median")
    neighbour_count = size("others")
    return (
        unpack_days(months.join(neighbour_months, ["station_id", "month_start"]))
        .withColumn(
            "others", explode(array(sort_array(array_compact(same_day_values))))
        )
        .withColumn("median", median_of_sorted(col("others"), neighbour_count))
        .filter(
            (neighbour_count >= min_neighbours) & (F.abs(value - median) > threshold)
        )
        .select(
            "station_id",
            "obs_date",
            from_tenths(value).alias("temp_c"),
            neighbour_count.alias("neighbours"),
            from_tenths(median).alias("median_c"),
            from_tenths(value - median).alias("deviation_c"),
        )
    )


def find_duplicate_months(
    months: DataFrame, min_days: int = 20, min_distinct: int = 5
) -> DataFrame:
    """Return ``pack_tmax_months`` rows with duplicate ``day_values``, each with its group's earliest member.

    Sparse or near-constant months are excluded, as they could match by chance. Grouping by value
    avoids pairwise comparison.
    """
    observed_values = array_compact("day_values")
    eligible_months = materialize(
        months.withColumn("days", size(observed_values)).filter(
            (col("days") >= min_days)
            & (size(array_distinct(observed_values)) >= min_distinct)
        ),
        "month-patterns",
    )
    duplicate_groups = (
        eligible_months.groupBy("day_values")
        .agg(
            count("*").alias("group_size"),
            F.min(struct("month_start", "station_id")).alias("first"),
        )
        .filter(col("group_size") > 1)
    )
    return salted_join(
        eligible_months, duplicate_groups, ["day_values"], ["station_id", "month_start"]
    ).select(
        "station_id",
        "month_start",
        "days",
        "group_size",
        col("first.station_id").alias("first_station_id"),
        col("first.month_start").alias("first_month_start"),
    )
