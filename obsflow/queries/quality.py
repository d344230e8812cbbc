"""Data quality queries: raw file audits and value screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import audit, screening
from obsflow.operators.neighbours import nearest_stations
from obsflow.operators.observations import TMIN, pack_element_months
from obsflow.operators.readings import TMAX
from obsflow.queries import inputs
from obsflow.sources.tables import read_table


def line_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that the yearly jobs accept or reject, by rejection reason."""
    return audit.count_line_outcomes(*inputs.read_both_layouts(spark, data_dir))


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive file for malformed, duplicate and misfiled lines."""
    return audit.audit_files(*inputs.read_both_layouts(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what ingestion would quarantine by file and reason, with a sample line to send to the provider."""
    return audit.build_quarantine_report(inputs.read_layout_lines(spark, data_dir))


def metadata_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations, countries and elements that appear only in the observations or only in the reference tables."""
    reference_tables = (
        read_table(spark, data_dir, name)
        for name in ("stations", "countries", "element_units")
    )
    return audit.find_metadata_mismatches(
        inputs.read_layout_lines(spark, data_dir), *reference_tables
    )


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations and flag those with conflicting values."""
    return audit.duplicate_observations(inputs.read_layout_lines(spark, data_dir))


def quality_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality flag rate and most frequent flag per element, source and decade."""
    return audit.compute_quality_flag_rates(inputs.read_layout_lines(spark, data_dir))


def cleaning_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean with and without flagged lines, short lines, missing-value sentinels and duplicates."""
    return audit.cleaning_rule_sensitivity(inputs.read_layout_lines(spark, data_dir))


def suspect_daily_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged TMAX readings that are out of range, below the day's TMIN, spikes or stuck values."""
    return screening.find_suspect_days(
        pack_element_months(inputs.read_layout_lines(spark, data_dir), (TMAX, TMIN))
    )


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find TMAX readings more than ten degrees from the same-day median of the nearest stations."""
    neighbours = nearest_stations(read_table(spark, data_dir, "stations"))
    return screening.neighbour_outliers(
        inputs.load_tmax_months(spark, data_dir), neighbours
    )


def copied_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-months whose daily TMAX values duplicate those of another station or month."""
    return screening.find_duplicate_months(inputs.load_tmax_months(spark, data_dir))
