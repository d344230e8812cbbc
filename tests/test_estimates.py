"""Tests comparing sketches, sampling, bootstrapping and sigma clipping with exact or brute-force results."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from obsflow.operators.clipping import compute_clipped_yearly_mean
from obsflow.operators.observations import pack_tmax_months
from obsflow.operators.resampling import bootstrap_yearly_interval, sample_days
from obsflow.queries import estimates, inputs, yearly
from obsflow.queries.catalog import with_shared_terms
from tests.support import INF, NAN, make_arrow_table, assert_rows, sorted_rows, run_sql

STATION_YEAR_SCHEMA = "station_id STRING, year INT, days BIGINT, tenths BIGINT"


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_data, sample_data):
    return awkward_data if request.param == "awkward" else str(sample_data / "sf0.01")


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return sorted_rows(run_sql(data_dir, with_shared_terms(query)))


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    query = "SELECT element, year(obs_date), list(data_value) FROM observations WHERE q_flag IS NULL GROUP BY ALL"
    groups = {
        (element, year): np.array(values)
        for element, year, values in run_exact_query(data_dir, query)
    }
    result = sorted_rows(estimates.approx_yearly_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == groups.keys()
    for element, year, count, *quantiles in result:
        values = groups[element, year]
        assert count == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


def test_station_counts_are_within_five_percent(spark, data_dir):
    subquery = """
        SELECT unnest(['year', 'decade', 'all']) AS level, station_id, obs_date,
            unnest([year(obs_date), year(obs_date) // 10 * 10, 0]) AS start
        FROM observations"""
    count_exprs = (
        "count(*), count(DISTINCT station_id), count(DISTINCT (station_id, obs_date))"
    )
    expected = run_exact_query(
        data_dir, f"SELECT level, start, {count_exprs} FROM ({subquery}) GROUP BY ALL"
    )
    for actual_row, expected_row in zip(
        sorted_rows(estimates.approx_station_counts(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_sample_means_are_close_to_exact_means(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        "SELECT year, count(*), avg(temp_c), stddev_pop(temp_c) FROM daily_tmax GROUP BY ALL",
    )
    result = sorted_rows(estimates.sampled_yearly_mean(spark, data_dir))
    for actual_row, (year, days, mean, stddev) in zip(result, expected, strict=True):
        tolerance = 5 * stddev / math.sqrt(500) if days > 500 else 1e-9
        assert actual_row == (
            year,
            days,
            min(days, 500),
            pytest.approx(mean, abs=tolerance),
        )


def test_sample_depends_on_seed_but_not_line_order(spark, awkward_data):
    lines_df = inputs.read_layout_lines(spark, awkward_data)
    sample = sorted_rows(sample_days(pack_tmax_months(lines_df), per_year=20))
    assert len(set(sample)) == len(sample)
    assert (
        sorted_rows(
            sample_days(pack_tmax_months(lines_df.repartition(7, "line")), per_year=20)
        )
        == sample
    )
    assert (
        sorted_rows(sample_days(pack_tmax_months(lines_df), per_year=20, seed=1))
        != sample
    )


@pytest.mark.parametrize("stations_per_block", [30, 4_000])
def test_bootstrap_matches_analytic_standard_error(spark, stations_per_block):
    rng = np.random.default_rng(0)
    days = rng.integers(1, 366, 400)
    tenths = (days * rng.normal(150, 80, 400)).astype(int)
    records = [
        (f"S{index}", 2000, int(count), int(total))
        for index, (count, total) in enumerate(zip(days, tenths))
    ]
    df = spark.createDataFrame(make_arrow_table(records, STATION_YEAR_SCHEMA))
    mean = tenths.sum() / days.sum() / 10
    analytic_error = np.linalg.norm(tenths / 10 - days * mean) / days.sum()

    result, repartitioned_result = (
        sorted_rows(
            bootstrap_yearly_interval(totals_df, stations_per_block=stations_per_block)
        )
        for totals_df in (df, df.repartition(5, "days"))
    )
    assert result == repartitioned_result
    ((_, station_count, avg_temp, std_error, low, high),) = result
    assert (station_count, avg_temp) == (400, pytest.approx(mean))
    assert std_error == pytest.approx(analytic_error, rel=0.12)
    assert (low, high) == pytest.approx(
        (mean - 1.96 * analytic_error, mean + 1.96 * analytic_error),
        abs=0.4 * analytic_error,
    )


def test_bootstrap_intervals_contain_exact_archive_means(spark, data_dir):
    intervals = estimates.bootstrap_yearly_interval(spark, data_dir).toArrow()
    expected = run_exact_query(
        data_dir,
        "SELECT year, count(DISTINCT station_id), avg(temp_c) FROM daily_tmax GROUP BY ALL",
    )
    assert_rows(intervals.select(["year", "stations", "avg_temp"]), expected)
    assert all(
        low <= mean <= high for _, _, mean, _, low, high in sorted_rows(intervals)
    )


def test_bootstrap_resample_size_equals_station_count(spark):
    """The mean of two draws from 0 and 10 degrees is 0, 5 or 10, with a standard deviation of sqrt(12.5)."""
    records = [("A", 2000, 3, 30), ("A", 2001, 1, 0), ("B", 2001, 1, 100)]
    df = spark.createDataFrame(make_arrow_table(records, STATION_YEAR_SCHEMA))
    one_station_row, two_station_row = sorted_rows(
        bootstrap_yearly_interval(df, replicates=4_000, stations_per_block=1)
    )
    assert one_station_row == (2000, 1, 1.0, 0.0, 1.0, 1.0)
    assert two_station_row == (
        2001,
        2,
        5.0,
        pytest.approx(math.sqrt(12.5), rel=0.03),
        0.0,
        10.0,
    )


def sigma_clip_exact(year: int, numbers: list[float]) -> tuple:
    retained, passes = [
        Fraction(number) for number in numbers if math.isfinite(number)
    ], 0
    reading_count = len(retained)
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 16 * variance]
        if len(inliers) == len(retained):
            return (
                year,
                len(retained),
                reading_count - len(retained),
                passes,
                float(mean) / 10,
                math.sqrt(variance) / 10,
            )
        retained, passes = inliers, passes + 1


def test_clipping_matches_exact_arithmetic_on_archive(spark, data_dir):
    query = "SELECT year, list(number) FROM tmax_readings WHERE layout = 'by_year' AND isfinite(number) GROUP BY ALL"
    assert_rows(
        yearly.clipped_yearly_mean(spark, data_dir),
        [sigma_clip_exact(*group) for group in run_exact_query(data_dir, query)],
    )


def test_clipping_at_threshold_and_over_multiple_passes(spark):
    rng = random.Random(2)
    values_by_year = {
        # A single outlier is exactly 4 standard deviations from the mean of 17 values, and more than 4 with 18.
        1: [101.0] * 16 + [333.0],
        2: [101.0] * 17 + [333.0],
        3: [27.3] * 3 + [NAN, INF],
        4: [float(rng.randint(0, 300)) for _ in range(200)]
        + [(-10.0) ** power for power in range(4, 13)],
    }
    records = [
        (year, number) for year, numbers in values_by_year.items() for number in numbers
    ]
    result_df = compute_clipped_yearly_mean(
        spark.createDataFrame(make_arrow_table(records, "year INT, number DOUBLE"))
    )
    expected = [sigma_clip_exact(*group) for group in values_by_year.items()]
    assert [row[3] for row in expected] == [0, 1, 0, 9]
    assert_rows(result_df, expected)


def test_clipping_removes_values_whose_squares_or_sums_overflow(spark):
    inliers = [float(number % 37) for number in range(100)]
    values_by_year = {
        1: [*inliers, 1e200],
        2: [*inliers, -1e300, 1e200],
        3: [*inliers, 1.7e308, 1.7e308],
        4: [0.0] * 3,
    }
    records = [
        (year, number) for year, numbers in values_by_year.items() for number in numbers
    ]
    expected = [sigma_clip_exact(*group) for group in values_by_year.items()]
    assert [row[2] for row in expected] == [1, 2, 2, 0]
    assert_rows(
        compute_clipped_yearly_mean(
            spark.createDataFrame(make_arrow_table(records, "year INT, number DOUBLE"))
        ),
        expected,
    )
