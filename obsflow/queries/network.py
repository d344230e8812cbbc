"""Station network queries: locations and reporting coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import climatology, coverage, neighbours, sites
from obsflow.operators.observations import parse_unflagged_observations
from obsflow.operators.readings import TMAX
from obsflow.queries import inputs
from obsflow.sources.tables import read_table


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range, completeness and longest gap for each station and element."""
    observations = parse_unflagged_observations(
        inputs.read_layout_lines(spark, data_dir)
    )
    return coverage.station_coverage(
        observations, read_table(spark, data_dir, "stations")
    )


def network_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that start, continue, resume and stop reporting TMAX each year."""
    return coverage.compute_network_turnover(
        parse_unflagged_observations(inputs.read_layout_lines(spark, data_dir), [TMAX])
    )


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate TMAX for gaps of up to five days in each station's series."""
    return coverage.fill_short_gaps(inputs.load_tmax_months(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 100 km."""
    return neighbours.nearest_stations(read_table(spark, data_dir, "stations"))


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations transitively into sites using a 2 km threshold, so that each location is counted once."""
    return sites.assign_station_sites(read_table(spark, data_dir, "stations"))


def yearly_mean_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly mean based on one value per site and day with the mean over all stations."""
    return climatology.compute_yearly_mean_by_site(
        inputs.load_tmax_months(spark, data_dir), station_site_groups(spark, data_dir)
    )


def fill_months_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing monthly means from neighbouring stations."""
    monthly_means = inputs.load_monthly_means(spark, data_dir)
    return coverage.fill_months_from_neighbours(
        monthly_means, nearest_stations(spark, data_dir)
    )
