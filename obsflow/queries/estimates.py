"""Approximate aggregates, sampling and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import resampling, sketches
from obsflow.operators.climatology import compute_station_year_totals
from obsflow.operators.observations import (
    parse_unflagged_observations,
    parse_valid_observations,
)
from obsflow.queries import inputs
from obsflow.sources.tables import replace_table
from obsflow.workspace import make_temp_path


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles per element and year, with a relative rank error of at most 0.001."""
    return sketches.approx_yearly_quantiles(
        parse_unflagged_observations(inputs.read_layout_lines(spark, data_dir))
    )


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and station-days per year, per decade and overall from stored yearly sketches."""
    yearly_sketches = sketches.build_yearly_station_sketches(
        parse_valid_observations(inputs.read_layout_lines(spark, data_dir))
    )
    return sketches.estimate_station_counts(
        replace_table(yearly_sketches, make_temp_path(spark, "yearly-sketches"))
    )


def sampled_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly means from a stored random sample of 500 station-days per year."""
    sample = resampling.sample_days(inputs.load_tmax_months(spark, data_dir))
    return resampling.compute_sample_means(
        replace_table(sample, make_temp_path(spark, "sampled-days"))
    )


def bootstrap_yearly_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each yearly mean's standard error and 95% confidence interval with a station-level cluster bootstrap."""
    return resampling.bootstrap_yearly_interval(
        compute_station_year_totals(inputs.load_tmax_months(spark, data_dir))
    )
