"""Yearly series and reconciliation between the two layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import clipping, layouts, reconcile, series
from obsflow.operators.readings import BY_STATION, BY_YEAR, QualityRule, parse_readings
from obsflow.queries import inputs
from obsflow.sources.tables import read_table


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily maximum temperature per year directly from the line table."""
    return inputs.load_yearly_series(spark, data_dir)


def yearly_mean_per_station_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly series per station file, with partial counts and sums for the overall mean."""
    return series.compute_yearly_totals(
        inputs.load_readings(spark, data_dir, BY_STATION), "file_name"
    )


def yearly_mean_all_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean of each element in ``element_units``, in that element's unit."""
    readings = parse_readings(
        inputs.read_layout_lines(spark, data_dir), QualityRule.LENIENT, element=None
    )
    return series.compute_yearly_mean_by_element(
        readings, read_table(spark, data_dir, "element_units")
    )


def smoothed_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly series with year-over-year change, an eleven-year moving average and a temperature rank."""
    return series.smooth_series(inputs.load_yearly_series(spark, data_dir))


def clipped_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean after sigma clipping at four standard deviations, iterating until convergence."""
    return clipping.compute_clipped_yearly_mean(inputs.load_readings(spark, data_dir))


def compare_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the layouts' means per common year, and flag whether it is within tolerance."""
    return reconcile.compare_series(
        inputs.load_yearly_series(spark, data_dir, BY_STATION),
        inputs.load_yearly_series(spark, data_dir, BY_YEAR),
    )


def reconcile_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the layouts per station and year to expose differences masked by the overall mean."""
    return layouts.reconcile_station_years(*inputs.read_both_layouts(spark, data_dir))


def reconcile_all_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the layouts and return a pass/fail result for each element in ``element_units``."""
    element_units = read_table(spark, data_dir, "element_units")
    return layouts.reconcile_elements(
        *inputs.read_both_layouts(spark, data_dir), element_units
    )


def diff_layout_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the two layouts by station, day and element."""
    return layouts.diff_daily_values(*inputs.read_both_layouts(spark, data_dir))


def explain_yearly_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's difference between the series into a cleaning rule effect and a data effect."""
    return layouts.explain_yearly_gap(*inputs.read_both_layouts(spark, data_dir))


def yearly_gap_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each year's difference between the series to individual stations, to prioritize file repairs."""
    return layouts.compute_gap_by_station(*inputs.read_both_layouts(spark, data_dir))
