"""Weather extremes: quantiles, hottest days, records, heat waves, droughts and heavy rain.

``packed_months`` is the output of ``obsflow.operators.observations.pack_tmax_months`` unless documented otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    dayofmonth,
    desc,
    floor,
    month,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from obsflow.functions.daily import streak_position, station_window, value_at_day_offset
from obsflow.functions.names import country_code
from obsflow.functions.parsing import from_tenths
from obsflow.operators.climatology import WET_DAY_FROM
from obsflow.operators.observations import unpack_days_by_station, unpack_days
from obsflow.operators.skew import get_top_k_per_group

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def yearly_quantiles(
    packed_months: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute each year's extremes, standard deviation and exact, linearly interpolated quantiles.

    The statistics are derived from a histogram. Values have at most five digits, so the histogram stays
    small regardless of the row count, and no task has to sort the daily rows.
    """
    value = col("data_value")
    count = col("count")
    day_count = col("days")
    year_window = Window.partitionBy("year")
    histogram = (
        unpack_days(packed_months)
        .groupBy(year("month_start").alias("year"), "data_value")
        .count()
        .withColumn("up_to_here", F.sum(count).over(year_window.orderBy(value)))
        .withColumns(
            {
                "days": F.sum(count).over(year_window),
                "total": F.sum(value * count).over(year_window),
            }
        )
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("up_to_here") > rank, value))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (day_count - 1)
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    sum_of_squares = F.sum(count * F.pow(value - col("total") / day_count, 2))
    return histogram.groupBy("year", "days").agg(
        from_tenths(F.min(value)).alias("lowest"),
        *(
            from_tenths(interpolate_quantile(probability)).alias(name)
            for name, probability in quantiles.items()
        ),
        from_tenths(F.max(value)).alias("highest"),
        from_tenths(sqrt(try_divide(sum_of_squares, day_count - 1))).alias("std_dev"),
    )


def find_hottest_days(
    packed_months: DataFrame, stations: DataFrame, countries: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` hottest station-days per year, with names where known. Ties go to the earlier date."""
    daily_values = unpack_days(packed_months).withColumn("year", year("month_start"))
    return (
        get_top_k_per_group(
            daily_values,
            ["year"],
            [desc("data_value"), "obs_date", "station_id"],
            top_k,
        )
        .withColumns(
            {
                "temp_c": from_tenths(col("data_value")),
                "country_code": country_code(col("station_id")),
            }
        )
        .join(stations, "station_id", "left")
        .join(countries, "country_code", "left")
        .select(
            "year",
            "place",
            "station_id",
            "obs_date",
            "temp_c",
            "station_name",
            "country_name",
        )
    )


def count_record_highs_per_year(
    packed_months: DataFrame, min_prior_years: int = 3
) -> DataFrame:
    """Count daily station record highs and lows per year, and the number ``expected`` in a stationary climate.

    Without a trend, a value with n prior values for its calendar day is the highest with probability 1/(n+1).
    """
    value = col("data_value")
    prior_years = col("earlier")
    prior_window = (
        Window.partitionBy("station_id", "month_day")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        unpack_days_by_station(packed_months)
        .withColumns(
            {
                "year": year("obs_date"),
                "month_day": 100 * month("obs_date") + dayofmonth("obs_date"),
            }
        )
        .select(
            "year",
            F.count("*").over(prior_window).alias("earlier"),
            (value > F.max(value).over(prior_window)).alias("is_high"),
            (value < F.min(value).over(prior_window)).alias("is_low"),
        )
        .filter(prior_years >= min_prior_years)
        .groupBy("year")
        .agg(
            F.count("*").alias("eligible"),
            count_if("is_high").alias("record_highs"),
            count_if("is_low").alias("record_lows"),
            F.sum(1 / (prior_years + 1)).alias("expected"),
        )
    )


def compute_monthly_record_highs(
    packed_months: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute each station's unscaled all-time high per calendar ``month`` with at least ``min_days`` values."""
    return (
        unpack_days(packed_months)
        .groupBy("station_id", month("month_start").alias("month"))
        .agg(F.count("*").alias("days"), F.max("data_value").alias("record"))
        .filter(col("days") >= min_days)
        .drop("days")
    )


def heat_waves(
    packed_months: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days above the station's percentile threshold. A missing day ends a run."""
    value = col("data_value")
    window = Window.partitionBy("station_id")
    # Use integer arithmetic to keep the threshold rank exact.
    meets_threshold_rank = 100 * row_number().over(
        window.orderBy(value)
    ) >= percentile * F.count("*").over(window)
    hot_days = (
        unpack_days_by_station(packed_months)
        .withColumn("from_threshold_up", meets_threshold_rank)
        .filter("from_threshold_up")
        .withColumn("threshold", F.min(value).over(window))
        .filter(value > col("threshold"))
    )
    return (
        hot_days.withColumn(
            "spell",
            unix_date("obs_date") - row_number().over(window.orderBy("obs_date")),
        )
        .groupBy("station_id", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            from_tenths(F.max("threshold")).alias("threshold_c"),
            from_tenths(F.max(value)).alias("peak_c"),
            from_tenths(avg(value)).alias("mean_c"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )


def compute_precipitation_indices(
    packed_months: DataFrame, wet_threshold: int = WET_DAY_FROM, event_days: int = 5
) -> DataFrame:
    """Compute drought and heavy-rain indices per station and year from ``pack_element_months`` precipitation rows.

    Spells and multi-day totals require an observation on every day. They may start in the previous year,
    and are counted at the length they have reached by the end of the year.
    """
    amount = col("data_value")
    is_wet = col("data_value") >= wet_threshold
    has_full_window = value_at_day_offset(amount, 1 - event_days).isNotNull()
    event_total = when(
        has_full_window,
        F.sum(amount).over(station_window().rowsBetween(1 - event_days, 0)),
    )
    return (
        unpack_days_by_station(packed_months)
        .withColumns(
            {
                "as_before": is_wet == value_at_day_offset(is_wet, -1),
                "event_total": event_total,
            }
        )
        .withColumn("spell_days", streak_position(col("as_before")))
        .groupBy("station_id", year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("days"),
            from_tenths(F.sum(amount)).alias("total_mm"),
            from_tenths(F.max(amount)).alias("wettest_day_mm"),
            from_tenths(F.max("event_total")).alias("wettest_event_mm"),
            F.max(when(is_wet, 0).otherwise(col("spell_days"))).alias(
                "longest_dry_spell"
            ),
            F.max(when(is_wet, col("spell_days")).otherwise(0)).alias(
                "longest_wet_spell"
            ),
        )
    )
