"""Incrementally update yearly results as archive files arrive. State is limited to a few sums per year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsflow.functions.agreement import TOLERANCE
from obsflow.operators.layouts import compare_yearly_means
from obsflow.operators.readings import QualityRule, parse_readings
from obsflow.operators.series import compute_yearly_totals
from obsflow.streaming.job import StreamJob, build_summary_job


def yearly_mean_job(
    lines: DataFrame, folder: str, rule: QualityRule = QualityRule.LENIENT
) -> StreamJob:
    """Maintain ``year, readings, avg_temp`` over a stream of lines, without rereading earlier files."""
    return build_summary_job(
        compute_yearly_totals(parse_readings(lines, rule)).drop("sum_temp"), folder
    )


def layout_comparison_job(
    year_lines: DataFrame,
    station_lines: DataFrame,
    folder: str,
    tolerance: float = TOLERANCE,
) -> StreamJob:
    """Maintain the year-by-year comparison of two streams. They share one aggregation, so no lines are buffered."""
    return build_summary_job(
        compare_yearly_means(year_lines, station_lines, tolerance), folder
    )
