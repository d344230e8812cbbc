"""Statistical and machine learning models of daily maximum temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.models import (
    anomaly_field,
    climate_types,
    homogenization,
    location,
    patterns,
    seasonal,
    station_effects,
)
from obsflow.models.return_levels import return_levels
from obsflow.operators.climatology import (
    compute_monthly_anomalies,
    get_reported_monthly_means,
)
from obsflow.operators.neighbours import nearest_stations
from obsflow.operators.observations import TMIN, pack_element_months
from obsflow.operators.readings import TMAX
from obsflow.operators.screening import screen_days
from obsflow.plans.training import NEXT_DAY_FORECAST, QUALITY_FLAGS, train_and_test
from obsflow.queries import inputs
from obsflow.sources.tables import read_table
from obsflow.workspace import make_temp_path


def _run_homogenization(
    spark: SparkSession, data_dir: str
) -> homogenization.HomogenizationResult:
    neighbours = nearest_stations(
        read_table(spark, data_dir, "stations"), k=homogenization.COMPARED_NEIGHBOURS
    )
    return homogenization.homogenize(
        inputs.load_monthly_means(spark, data_dir), neighbours
    )


def fit_seasonal_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth annual temperature curve for each station."""
    return seasonal.fit_seasonal_cycles(inputs.load_tmax_months(spark, data_dir))


def station_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly series adjusted for each year's station and month coverage."""
    return station_effects.compute_station_adjusted_series(
        inputs.load_monthly_means(spark, data_dir)
    )


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly series before and after removing level shifts not seen at neighbouring stations."""
    return homogenization.homogenized_yearly_series(
        _run_homogenization(spark, data_dir).monthly
    )


def station_shift_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month, size and evidence of each shift removed by homogenization, to check against station logs."""
    return _run_homogenization(spark, data_dir).shifts


def reconstruct_anomaly_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the full anomaly field for every year, with a standard error for each estimated cell."""
    return anomaly_field.reconstruct_field(inputs.load_cell_anomalies(spark, data_dir))


def anomaly_field_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the global mean of each reconstructed field and the model's skill on held-out cells."""
    return anomaly_field.field_summary(reconstruct_anomaly_field(spark, data_dir))


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five leading spatial patterns of the partner network's monthly anomalies."""
    monthly_means = get_reported_monthly_means(
        read_table(spark, data_dir, "partner_months")
    )
    partner_stations = read_table(
        spark, data_dir, "partner_stations"
    ).withColumnRenamed("partner_id", "station_id")
    return patterns.anomaly_patterns(
        compute_monthly_anomalies(monthly_means), partner_stations
    )


def heat_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 20- and 100-year TMAX return levels per station and calendar month, excluding suspect days."""
    screened_days = screen_days(
        pack_element_months(inputs.read_layout_lines(spark, data_dir), (TMAX, TMIN))
    )
    return return_levels(screened_days.filter("NOT suspect"))


def learn_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the flag probability of each TMAX reading from 2010 on, using a saved model trained on earlier years."""
    return train_and_test(
        QUALITY_FLAGS,
        inputs.read_layout_lines(spark, data_dir),
        make_temp_path(spark, "flag-model"),
    )


def learn_tmax_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly mean with its prediction from location and season, cross-validated by station."""
    stations = read_table(spark, data_dir, "stations")
    return location.cross_validate_locations(
        inputs.load_monthly_means(spark, data_dir), stations
    )


def forecast_next_day_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day forecasts and observed values from 2010 on, using a saved model trained on earlier years."""
    return train_and_test(
        NEXT_DAY_FORECAST,
        inputs.read_layout_lines(spark, data_dir),
        make_temp_path(spark, "forecast-model"),
    )


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into up to six climate types by their twelve monthly means."""
    return climate_types.cluster_profiles(
        climate_types.station_profiles(inputs.load_tmax_months(spark, data_dir))
    )
