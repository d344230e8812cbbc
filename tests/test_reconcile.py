"""Tests for reconciling two series, both for a single pair and in bulk across stored runs."""

from __future__ import annotations

import random

import pytest
from obsflow.operators.stored_runs import (
    SWEEP_TOLERANCES,
    reconcile_runs,
    tolerance_sweep,
)
from obsflow.plans.reports import load_result_files, spot_check_all_runs
from obsflow.sources.tables import SCHEMAS
from tests.support import INF, NAN, make_arrow_table, assert_rows, timestamp_at


def make_constant_series(
    first_year: int, last_year: int, mean: float = 20.0
) -> list[tuple]:
    return [(year, mean) for year in range(first_year, last_year + 1)]


# Each case holds the by-station series, the by-year series and the expected (matched, total, shown_pct, passed).
CASES = {
    "identical": (
        make_constant_series(2000, 2009),
        make_constant_series(2000, 2009),
        (10, 10, "100.00", True),
    ),
    "on the threshold": (
        make_constant_series(2000, 2009),
        make_constant_series(2000, 2008) + [(2009, 21.0)],
        (9, 10, "90.00", True),
    ),
    "below the threshold": (
        make_constant_series(2000, 2009),
        make_constant_series(2000, 2007) + make_constant_series(2008, 2009, 21.0),
        (8, 10, "80.00", False),
    ),
    "at the edge": (
        [(1, 0.05), (2, 20.05), (3, 32.05)],
        [(1, 0.0), (2, 20.0), (3, 32.0)],
        (2, 3, "66.67", False),
    ),
    "no common year": (
        make_constant_series(2000, 2000),
        make_constant_series(2001, 2001),
        (0, 0, None, False),
    ),
    "one-sided years": (
        make_constant_series(1990, 2000),
        make_constant_series(2000, 2010),
        (1, 1, "100.00", True),
    ),
    "missing means": (
        [(1, None), (2, NAN), (3, 5.0)],
        [(1, 5.0), (2, NAN), (3, 5.0)],
        (1, 3, "33.33", False),
    ),
    "repeated years": (
        [(1, 20.0), (1, 21.0)],
        [(1, 20.0), (1, 21.0)],
        (2, 4, "50.00", False),
    ),
    "half to even": (
        make_constant_series(1970, 2001),
        make_constant_series(1970, 1998) + make_constant_series(1999, 2001, 21.0),
        (29, 32, "90.62", True),
    ),
}


def make_result_objects_df(spark, contents_by_key: dict[str, str | None]):
    records = [
        (key, timestamp_at(0), content) for key, content in contents_by_key.items()
    ]
    return spark.createDataFrame(make_arrow_table(records, SCHEMAS["result_objects"]))


def make_run_files(
    run: str, station_series: list[tuple], year_series: list[tuple]
) -> dict[str, str]:
    return {
        f"{run}/{source}/part-0.csv": "year,avg_temp\n"
        + "".join(f"{year},{mean}\n" for year, mean in series)
        for source, series in (("stations", station_series), ("years", year_series))
    }


def test_reconcile_runs_returns_expected_counts_and_status(spark):
    contents_by_key = {
        key: content
        for run, (*series_pair, _) in CASES.items()
        for key, content in make_run_files(run, *series_pair).items()
    }
    result_df = reconcile_runs(make_result_objects_df(spark, contents_by_key))
    assert_rows(
        result_df.selectExpr(
            "run", "matched", "total", "shown_pct", "status = 'passed' AS passed"
        ),
        [(run, *expected) for run, (*_, expected) in CASES.items()],
    )


def test_pair_counts_match_brute_force(spark):
    rng = random.Random(1)
    means = [NAN, INF, -INF, 1e308, -1e308, -0.0]
    means += [base + step / 100 for base in (0, 20, 32) for step in range(-9, 10)]
    station_series, year_series = (
        [(rng.randrange(3), rng.choice(means)) for _ in range(size)]
        for size in (300, 257)
    )
    abs_diffs = [
        abs(left_mean - right_mean)
        for left_year, left_mean in station_series
        for right_year, right_mean in year_series
        if left_year == right_year
    ]
    sweep_df = tolerance_sweep(
        make_result_objects_df(
            spark, make_run_files("run", station_series, year_series)
        )
    )
    expected = [
        (tolerance, len(abs_diffs), sum(diff <= tolerance for diff in abs_diffs))
        for tolerance in SWEEP_TOLERANCES
    ]
    assert_rows(sweep_df.select("max_diff", "pairs", "matched"), expected)


def test_counts_billions_of_pairs_without_materializing_them(spark):
    series = [(2020, float(index % 10)) for index in range(60_000)]
    row = reconcile_runs(
        make_result_objects_df(spark, make_run_files("run", series, series))
    ).first()
    assert (row.total, row.matched) == (3_600_000_000, 360_000_000)


def test_unreadable_files_and_skipped_sources_are_reported(spark, tmp_path):
    contents_by_key = {
        "a/years/part-0.csv": "year,avg_temp\n2000,1",
        "b/years/part-0.csv": None,
        "b/stations/part-0.csv": "year",
    }
    objects_df = make_result_objects_df(spark, contents_by_key)
    report_path = str(tmp_path / "report")

    assert_rows(
        load_result_files(objects_df, report_path),
        [("a/years/part-0.csv", 1, 2000, 1.0)],
    )
    unreadable = [
        ("b/years/part-0.csv", "unreadable"),
        ("b/stations/part-0.csv", "no_avg_temp_column"),
    ]
    assert_rows(spark.read.parquet(report_path), unreadable)

    assert_rows(
        spot_check_all_runs(objects_df, report_path), [("a", 2000, "years/", 1.0)]
    )
    assert_rows(
        spark.read.parquet(report_path).select("object_key", "problem"),
        [*unreadable, (None, "no_file")],
    )
