"""Validation queries over the stored results of all previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import stored_runs
from obsflow.plans.reports import load_result_files, spot_check_all_runs
from obsflow.sources.tables import read_table
from obsflow.workspace import make_temp_path


def _read_result_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_objects")


def find_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file that each check would read from each result folder, with the number of candidate files."""
    return stored_runs.find_result_files(_read_result_objects(spark, data_dir))


def scan_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored result files into typed rows using each file's header. Unreadable files are reported."""
    return load_result_files(
        _read_result_objects(spark, data_dir), make_temp_path(spark, "unreadable-files")
    )


def reconcile_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's reconciliation result, or the reason it could not be reconciled."""
    return stored_runs.reconcile_runs(_read_result_objects(spark, data_dir))


def spot_check_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot-check years from both results of each stored run. Skipped sources are reported."""
    return spot_check_all_runs(
        _read_result_objects(spark, data_dir), make_temp_path(spark, "skipped-sources")
    )


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching pairs and passing runs at each of seven tolerances."""
    return stored_runs.tolerance_sweep(_read_result_objects(spark, data_dir))
