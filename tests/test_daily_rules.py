"""Boundary tests for the rules applied to daily observations."""

from __future__ import annotations

from datetime import date

from obsflow.operators.coverage import fill_short_gaps
from obsflow.operators.extremes import (
    heat_waves,
    compute_precipitation_indices,
    count_record_highs_per_year,
    yearly_quantiles,
)
from obsflow.operators.observations import pack_element_months, pack_tmax_months
from obsflow.operators.screening import neighbour_outliers, find_suspect_days
from tests.support import (
    assert_rows,
    make_daily_lines,
    make_line,
    make_lines_df,
    station,
)

STATION_ID = station(1)


def compute_tmax_months(spark, lines):
    return pack_tmax_months(make_lines_df(spark, lines))


def test_heat_wave_spans_year_boundary_but_not_missing_day(spark):
    baseline_lines = make_daily_lines(STATION_ID, date(1999, 1, 1), [200] * 72)
    hot_day_lines = make_daily_lines(
        STATION_ID,
        date(1999, 12, 30),
        [300, 310, 350, 320, None, 300, 300, None, 300, 300],
    )
    expected_wave = (
        STATION_ID,
        date(1999, 12, 30),
        date(2000, 1, 2),
        4,
        20.0,
        35.0,
        32.0,
    )
    assert_rows(
        heat_waves(compute_tmax_months(spark, baseline_lines + hot_day_lines)),
        [expected_wave],
    )


def test_fills_five_day_gap_but_not_six_day_gap(spark):
    lines = make_daily_lines(
        STATION_ID, date(2000, 2, 27), [0, *[None] * 5, 60, *[None] * 6, 0]
    )
    filled_days = [
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2000, 3, 1),
        date(2000, 3, 2),
        date(2000, 3, 3),
    ]
    assert_rows(
        fill_short_gaps(compute_tmax_months(spark, lines)),
        [(STATION_ID, day, 5, float(step)) for step, day in enumerate(filled_days, 1)],
    )


def test_record_highs_exclude_ties_and_track_leap_day_separately(spark):
    lines = [
        make_line(STATION_ID, date(year, 2, 28), value)
        for year, value in enumerate([10, 30, 20, 30, 31, 9], 2000)
    ]
    lines.append(make_line(STATION_ID, date(2004, 2, 29), 99))
    expected = [(2003, 1, 0, 0, 1 / 4), (2004, 1, 1, 0, 1 / 5), (2005, 1, 0, 1, 1 / 6)]
    assert_rows(
        count_record_highs_per_year(compute_tmax_months(spark, lines)), expected
    )


def test_quantiles_interpolate_between_tied_values(spark):
    lines = make_daily_lines(STATION_ID, date(2000, 12, 28), [10, 30, 10, 30, 70])
    expected = [
        (2000, 4, 1.0, 1.0, 2.0, 3.0, 3.0, (4 / 3) ** 0.5),
        (2001, 1, 7.0, 7.0, 7.0, 7.0, 7.0, None),
    ]
    assert_rows(yearly_quantiles(compute_tmax_months(spark, lines)), expected)


def test_screening_thresholds_are_exact(spark):
    values = [
        0,
        150,
        0,
        None,
        0,
        149,
        0,
        None,
        600,
        601,
        None,
        *[7] * 4,
        None,
        *[7] * 5,
    ]
    lines = make_daily_lines(STATION_ID, date(2000, 1, 1), values) + make_daily_lines(
        STATION_ID, date(2000, 1, 1), [0, None, 1], "TMIN"
    )
    suspect_days_df = find_suspect_days(
        pack_element_months(make_lines_df(spark, lines))
    )
    expected = [
        (2, False, False, True, False),
        (3, False, True, False, False),
        (10, True, False, False, False),
    ]
    expected += [(day, False, False, False, True) for day in range(17, 22)]
    assert_rows(
        suspect_days_df.selectExpr(
            "day(obs_date)", "out_of_range", "below_tmin", "spike", "stuck"
        ),
        expected,
    )


def test_outlier_requires_two_neighbours_and_deviation_above_ten_degrees(spark):
    values_by_station = {1: [205, 205, 900], 2: [100, 100, 100], 3: [110, 109, None]}
    lines = [
        line
        for n, values in values_by_station.items()
        for line in make_daily_lines(station(n), date(2000, 1, 1), values)
    ]
    neighbours_df = spark.createDataFrame(
        [(STATION_ID, station(2)), (STATION_ID, station(3))],
        "station_id STRING, neighbour_id STRING",
    )
    assert_rows(
        neighbour_outliers(compute_tmax_months(spark, lines), neighbours_df),
        [(STATION_ID, date(2000, 1, 2), 20.5, 2, 10.45, 10.05)],
    )


def test_dry_spells_and_rolling_precipitation_totals_span_year_boundary(spark):
    lines = make_daily_lines(
        STATION_ID, date(1999, 12, 28), [500, 10, 0, 9, 0, 20, None, 0], "PRCP"
    )
    expected = [
        (STATION_ID, 1999, 4, 51.9, 50.0, None, 2, 2),
        (STATION_ID, 2000, 3, 2.0, 2.0, 51.9, 3, 1),
    ]
    assert_rows(
        compute_precipitation_indices(pack_element_months(make_lines_df(spark, lines))),
        expected,
    )
