"""Climate statistics of the daily maximum temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import climatology, extremes, heat_events, trends
from obsflow.operators.observations import PRCP, pack_element_months
from obsflow.queries import inputs
from obsflow.sources.tables import read_table


def country_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and station-averaged mean temperatures by country and year, with all subtotals."""
    countries = read_table(spark, data_dir, "countries")
    return climatology.compute_country_year_rollup(
        inputs.load_tmax_months(spark, data_dir), countries
    )


def station_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station-month: mean and extreme temperatures, precipitation, and summer, frost and wet days."""
    return climatology.compute_monthly_summary(
        pack_element_months(
            inputs.read_layout_lines(spark, data_dir), climatology.SUMMARY_ELEMENTS
        )
    )


def station_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's TMAX climate normal per calendar month."""
    return climatology.station_normals(inputs.load_monthly_means(spark, data_dir))


def gridded_yearly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted yearly anomaly over five-degree grid cells."""
    return climatology.compute_area_weighted_anomaly(
        inputs.load_cell_anomalies(spark, data_dir)
    )


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature trend per decade using least squares and the Theil-Sen estimator."""
    return trends.station_trends(inputs.load_monthly_anomalies(spark, data_dir))


def station_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and magnitude of the most likely mean shift in each station's series."""
    return trends.station_break_points(inputs.load_monthly_anomalies(spark, data_dir))


def yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact extremes, quantiles and spread of the daily maxima per year."""
    return extremes.yearly_quantiles(inputs.load_tmax_months(spark, data_dir))


def hottest_days_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest station-days per year, with station and country names."""
    stations, countries = (
        read_table(spark, data_dir, name) for name in ("stations", "countries")
    )
    return extremes.find_hottest_days(
        inputs.load_tmax_months(spark, data_dir), stations, countries
    )


def record_highs_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily station record highs per year, alongside the number expected without climate change."""
    return extremes.count_record_highs_per_year(
        inputs.load_tmax_months(spark, data_dir)
    )


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of three or more consecutive days in a station's hottest decile."""
    return extremes.heat_waves(inputs.load_tmax_months(spark, data_dir))


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, extent and peak of heat events spanning several stations within 100 km of each other."""
    return heat_events.detect_regional_heat_events(
        heat_waves(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def precipitation_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, maximum 1-day and 5-day precipitation, and the longest dry and wet spells per station-year."""
    return extremes.compute_precipitation_indices(
        pack_element_months(inputs.read_layout_lines(spark, data_dir), [PRCP])
    )
