"""Reporting jobs that export spot checks and chart series from stored results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obsflow.errors import MissingResultError
from obsflow.operators import stored_runs
from obsflow.operators.reports import (
    SPOT_CHECK_YEARS,
    build_chart_points,
    build_spot_check,
    year_sort_order,
)
from obsflow.sources import files
from obsflow.sources.results import (
    read_available_series,
    read_series,
    write_csv_file,
    write_csv_folder,
)
from obsflow.sources.tables import replace_table

# Legend labels for the two published charts.
BY_YEAR_LABEL = "TMAX Media Global"
BY_STATION_LABEL = "TMAX mean of all stations"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportResult:
    """Whether the output was written, and the reason for each skipped source."""

    written: bool
    skipped: dict[str, str]


def run_spot_check(
    spark: SparkSession,
    root: str,
    sources: Sequence[str],
    output_file: str,
    years: Sequence[int] = SPOT_CHECK_YEARS,
) -> ReportResult:
    """Union the rows for ``years`` from several result folders into a single CSV file at exactly ``output_file``.

    ``sources`` are folders relative to ``root``, and appear verbatim in the ``origin`` column. Sources that
    cannot be loaded are skipped. If all are skipped, nothing is written.
    """
    loaded, skipped = read_available_series(
        spark, {source: files.join(root, source) for source in sources}
    )
    if loaded:
        write_csv_file(
            build_spot_check(loaded, years), output_file, year_sort_order("origin")
        )
    else:
        log.warning("No source could be loaded, so %s was not written", output_file)
    return ReportResult(bool(loaded), skipped)


def run_chart_series(
    spark: SparkSession, result_folder: str, label: str, output_folder: str
) -> ReportResult:
    """Export a stored series as labelled chart points sorted by year. Write nothing if the result is missing."""
    files.require_no_path_overlap(spark, result_folder, output_folder)
    try:
        series = read_series(spark, result_folder)
    except MissingResultError as error:
        log.warning("%s, so %s was not written", error, output_folder)
        return ReportResult(False, {result_folder: str(error)})
    write_csv_folder(
        build_chart_points(series, label), output_folder, year_sort_order()
    )
    return ReportResult(True, {})


def _report_problems(problems: DataFrame, report_path: str, description: str) -> None:
    count = replace_table(problems, report_path).count()
    if count:
        log.warning(
            "%d %s; the table %s gives the reasons", count, description, report_path
        )


def load_result_files(objects: DataFrame, report_path: str) -> DataFrame:
    """Load the rows of all stored result files. Unreadable files are listed in a table at ``report_path``."""
    _report_problems(
        stored_runs.find_unreadable_files(objects),
        report_path,
        "result files are unreadable",
    )
    return stored_runs.parse_data_rows(
        stored_runs.inspect_csv_files(objects), "object_key"
    )


def spot_check_all_runs(
    objects: DataFrame, report_path: str, years: Sequence[int] = SPOT_CHECK_YEARS
) -> DataFrame:
    """Spot-check every stored run. Skipped sources are listed in a table at ``report_path``."""
    _report_problems(
        stored_runs.find_skipped_sources(objects), report_path, "sources were skipped"
    )
    return stored_runs.spot_check_runs(objects, years)
