"""Aggregate readings into yearly series.

Means pool all readings. They are computed in the archive's native tenths and scaled afterwards: integer
tenths sum exactly in a double, so the result does not depend on how the input is partitioned.
Map-side aggregation shuffles one sum per task and year, so skew towards one year adds no cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, rank

from obsflow.functions.numeric import is_finite
from obsflow.functions.parsing import TENTHS_PER_UNIT

SERIES_SCHEMA = "year INT, avg_temp DOUBLE"


def compute_yearly_totals(
    readings: DataFrame, *group_columns: str, divisor: float = TENTHS_PER_UNIT
) -> DataFrame:
    """Compute ``readings``, ``sum_temp`` and ``avg_temp`` by ``group_columns`` and year. Counts and sums are additive."""
    return readings.groupBy(*group_columns, "year").agg(
        count("*").alias("readings"),
        (F.sum("number") / divisor).alias("sum_temp"),
        (avg("number") / divisor).alias("avg_temp"),
    )


def yearly_mean(readings: DataFrame, divisor: float = TENTHS_PER_UNIT) -> DataFrame:
    """The series ``year, avg_temp``, unrounded. One NaN reading makes its year NaN."""
    return compute_yearly_totals(readings, divisor=divisor).select("year", "avg_temp")


def get_elements_with_valid_divisor(element_units: DataFrame) -> DataFrame:
    """Return ``element``, ``unit_name`` and ``divisor`` for elements with a positive divisor."""
    valid_units = element_units.filter(col("divisor") > 0)
    return valid_units.select(
        col("element_code").alias("element"), "unit_name", "divisor"
    )


def compute_yearly_mean_by_element(
    readings: DataFrame, element_units: DataFrame
) -> DataFrame:
    """Compute the yearly mean of each listed element in its own unit. Units are joined after aggregation."""
    means = readings.groupBy("element", "year").agg(
        count("*").alias("readings"), avg("number").alias("mean")
    )
    return means.join(get_elements_with_valid_divisor(element_units), "element").select(
        "element",
        "year",
        "unit_name",
        "readings",
        (col("mean") / col("divisor")).alias("avg_value"),
    )


def smooth_series(series: DataFrame, half_width: int = 5) -> DataFrame:
    """Keep years with a finite mean and add year-over-year change, a centred moving average and a warmth rank.

    Missing years are not filled. The windows need no partitioning, as a series has one row per year.
    """
    year_window = Window.orderBy("year")
    moving_window = year_window.rangeBetween(-half_width, half_width)
    return series.filter(is_finite(col("avg_temp"))).select(
        "year",
        "avg_temp",
        (
            col("avg_temp") - F.max("avg_temp").over(year_window.rangeBetween(-1, -1))
        ).alias("change"),
        avg("avg_temp").over(moving_window).alias("smoothed"),
        count("*").over(moving_window).cast("int").alias("years_in_window"),
        rank().over(Window.orderBy(desc("avg_temp"))).alias("warmth_rank"),
    )
