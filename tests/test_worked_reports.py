"""Test queries against hand-computed results on small archives. All input lines are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest

from obsflow.operators.readings import BY_STATION, BY_YEAR
from obsflow.operators.trends import station_break_points
from obsflow.queries import climate, curation, network, quality, runs, streams, yearly
from tests.support import (
    HEADER,
    assert_rows,
    timestamp_at,
    make_daily_lines,
    make_line,
    station,
    write_data_folder,
)

A, B, C = station(1), station(2), station(3, "ZZ")
FIRST, SECOND, THIRD = (date(2000, 1, day) for day in (1, 2, 3))


def write_archive(folder, lines: list[str], **tables: list[tuple]) -> str:
    return write_data_folder(
        folder, year_lines=[("all.csv", line) for line in lines], **tables
    )


class TestTwoCopiesOfOneYear:
    """The by-year layout has lenient readings of 10, 10, 20 and 40 degrees (40 on a truncated line); by-station has 10 and 50."""

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(tmp_path_factory):
        by_year = [
            HEADER,
            "",
            make_line(A, FIRST, 100),
            make_line(A, FIRST, 100),
            make_line(A, FIRST, 200, source="a"),
        ]
        by_year += [
            f"{B},20000102,TMAX,400",
            make_line(A, THIRD, 700, q_flag="X"),
            make_line(A, THIRD, "n/a"),
        ]
        by_station = [
            make_line(A, FIRST, 100),
            f"{B},20000102,TMAX,400",
            make_line(C, THIRD, 500),
            make_line(C, FIRST, 5, "PRCP"),
        ]
        return write_data_folder(
            tmp_path_factory.mktemp("copies"),
            year_lines=[
                *(("2000.csv", line) for line in by_year),
                ("2001.csv", make_line(C, FIRST, 5, "PRCP")),
            ],
            station_lines=[(f"{A}.csv", line) for line in by_station],
            stations=[(A,), (B,), (station(9),)],
            countries=[("XA", "Examplia")],
            element_units=[
                ("TMAX", "maximum", "degC", 10),
                ("PRCP", "rain", "mm", 10),
                ("SNOW", "snow", "mm", 1),
            ],
        )

    EXPECTED = {
        quality.line_rejection_report: [
            *(
                (BY_YEAR, reason, 1, 100 / 9)
                for reason in (
                    "header",
                    "blank",
                    "flagged",
                    "bad_value",
                    "other_element",
                )
            ),
            (BY_YEAR, "accepted", 4, 400 / 9),
            (BY_STATION, "accepted", 2, 50.0),
            (BY_STATION, "no_flag_field", 1, 25.0),
            (BY_STATION, "other_element", 1, 25.0),
        ],
        quality.archive_file_audit: [
            (BY_YEAR, "2000.csv", 8, 1, 5, 0, 1, len(HEADER), FIRST, THIRD),
            (BY_YEAR, "2001.csv", 1, 0, 1, 1, 0, 32, FIRST, FIRST),
            (BY_STATION, f"{A}.csv", 4, 0, 4, 3, 0, 34, FIRST, THIRD),
        ],
        quality.quarantine_report: [
            ("2000.csv", "header", 1, HEADER),
            ("2000.csv", "blank", 1, ""),
            ("2000.csv", "bad_value", 1, make_line(A, THIRD, "n/a")),
        ],
        quality.metadata_mismatches: [
            ("station", C, "unlisted", 1),
            ("station", station(9), "unused", 0),
            ("country", "ZZ", "unlisted", 1),
            ("element", "SNOW", "unused", 0),
        ],
        quality.duplicate_observations: [(A, FIRST, "TMAX", 3, 2, 100, 200, "S,a")],
        quality.quality_flag_rates: [
            ("TMAX", "S", 2000, 3, 1, 100 / 3, "X"),
            ("TMAX", "a", 2000, 1, 0, 0.0, None),
            ("TMAX", "", 2000, 1, 0, 0.0, None),
            ("PRCP", "S", 2000, 1, 0, 0.0, None),
        ],
        quality.cleaning_rule_sensitivity: [
            (2000, 5, 30.0, 20.0, 40 / 3, 20.0, 70 / 3)
        ],
        yearly.reconcile_station_years: [
            (A, 2000, 1, 3, 10.0, 40 / 3, "mismatch"),
            (B, 2000, 0, 1, None, 40.0, "only_years"),
            (C, 2000, 1, 0, 50.0, None, "only_stations"),
        ],
        yearly.reconcile_all_elements: [
            ("TMAX", 1, 0, 0, 0.0, False),
            ("PRCP", 1, 0, 1, 100.0, True),
            ("SNOW", 0, 0, 0, None, False),
        ],
        yearly.diff_layout_observations: [
            (A, FIRST, "TMAX", 200, 100, "different_value"),
            (C, THIRD, "TMAX", None, 500, "only_stations"),
        ],
        yearly.explain_yearly_gap: [(2000, 10.0, 40 / 3 - 20, 30 - 40 / 3, 2, 1)],
        yearly.yearly_gap_by_station: [
            (2000, A, 1, 3, -10 / 2 + 20 / 4, 10.0),
            (2000, B, 0, 1, -20 / 4, 10.0),
            (2000, C, 1, 0, 30 / 2, 10.0),
        ],
        yearly.yearly_mean_all_elements: [
            ("TMAX", 2000, "degC", 4, 20.0),
            ("PRCP", 2000, "mm", 1, 0.5),
        ],
        yearly.yearly_mean_per_station_file: [(f"{A}.csv", 2000, 2, 60.0, 30.0)],
        streams.stream_reconcile_layouts: [(2000, 30.0, 20.0, "mismatch")],
    }

    @pytest.mark.parametrize("query", EXPECTED)
    def test_query(self, spark, data_dir, query):
        assert_rows(query(spark, data_dir), self.EXPECTED[query])


class TestFiveJanuaries:
    """Twenty days per January. A averages 10, 11, 12, 13 and 24 degrees; nearby B has one year; C, far north, has three."""

    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(tmp_path_factory):
        tmax_tenths = {A: [100, 110, 120, 130, 240], B: [200], C: [0, None, 30, 60]}
        lines = [
            line
            for station_id, values in tmax_tenths.items()
            for year, value in enumerate(values, 2000)
            for line in make_daily_lines(station_id, date(year, 1, 1), [value] * 20)
        ]
        stations = [(A, 1.0, 1.0), (B, 1.0, 1.001), (C, 61.0, 1.0)]
        return write_archive(
            tmp_path_factory.mktemp("januaries"),
            lines,
            stations=stations,
            countries=[("XA", "Examplia")],
        )

    def test_normals_require_three_years(self, spark, data_dir):
        expected = [
            (A, 1, 5, 2000, 2004, 14.0, math.sqrt(130 / 4)),
            (C, 1, 3, 2000, 2003, 3.0, 3.0),
        ]
        assert_rows(climate.station_normals(spark, data_dir), expected)

    def test_robust_trend_ignores_outlier_year(self, spark, data_dir):
        assert_rows(
            climate.station_trends(spark, data_dir), [(A, 5, 2000, 2004, 30.0, 10.0)]
        )

    def test_grid_cells_are_weighted_by_area(self, spark, data_dir):
        south_weight = math.cos(math.radians(2.5))
        north_weight = math.cos(math.radians(62.5))
        paired_anomalies = [(2000, -4, -3), (2002, -2, 0), (2003, -1, 3)]
        expected = [
            (
                year,
                2,
                2,
                (a * south_weight + c * north_weight) / (south_weight + north_weight),
            )
            for year, a, c in paired_anomalies
        ]
        expected += [(2001, 1, 1, -3.0), (2004, 1, 1, 10.0)]
        assert_rows(climate.gridded_yearly_anomaly(spark, data_dir), expected)

    def test_rollup_computes_pooled_mean_and_mean_of_station_means(
        self, spark, data_dir
    ):
        assert_rows(
            climate.country_year_rollup(spark, data_dir).filter(
                "period IN ('2000', 'ALL')"
            ),
            [
                ("XA", "2000", "Examplia", 2, 40, 15.0, 15.0),
                ("ZZ", "2000", None, 1, 20, 0.0, 0.0),
                ("ALL", "2000", None, 3, 60, 10.0, 10.0),
                ("XA", "ALL", "Examplia", 2, 120, 15.0, 17.0),
                ("ZZ", "ALL", None, 1, 60, 3.0, 3.0),
                ("ALL", "ALL", None, 3, 180, 11.0, 37 / 3),
            ],
        )

    def test_stations_at_same_site_count_once(self, spark, data_dir):
        assert_rows(
            network.yearly_mean_by_site(spark, data_dir).filter("year = 2000"),
            [(2000, 60, 40, 10.0, 7.5)],
        )

    def test_network_turnover(self, spark, data_dir):
        counts = [
            (3, 3, 0, 0, 1),
            (1, 0, 1, 0, 0),
            (2, 0, 1, 1, 0),
            (2, 0, 2, 0, 1),
            (1, 0, 1, 0, 1),
        ]
        assert_rows(
            network.network_turnover(spark, data_dir),
            [(year, *row) for year, row in enumerate(counts, 2000)],
        )


def test_detects_break_point_at_step_change(spark):
    step_series = [
        (A, date(2000, month, 1), 0.0 if month <= 4 else 2.0) for month in range(1, 11)
    ]
    short_series = [(B, *row[1:]) for row in step_series[:9]]
    anomalies_df = spark.createDataFrame(
        step_series + short_series,
        "station_id STRING, month_start DATE, anomaly_c DOUBLE",
    )
    assert_rows(
        station_break_points(anomalies_df),
        [(A, 10, date(2000, 5, 1), 2.0, 4 * 6 / 10 * 2**2)],
    )


def test_daily_pivot_and_monthly_summary(spark, tmp_path):
    values_by_element = {
        "TMAX": [250, 251],
        "TMIN": [0, -1],
        "PRCP": [9, 10],
        "SNOW": [None, 3],
    }
    data_dir = write_archive(
        tmp_path,
        [
            line
            for element, values in values_by_element.items()
            for line in make_daily_lines(A, FIRST, values, element)
        ],
    )
    expected_wide = [
        (A, FIRST, 25.0, 0.0, 0.9, None, None, 25.0),
        (A, SECOND, 25.1, -0.1, 1.0, 3, None, 25.2),
    ]
    assert_rows(curation.station_days_wide(spark, data_dir), expected_wide)
    expected_summary = (A, 2000, 1, 2, 2, 2, 25.05, 25.1, -0.05, -0.1, 1.9, 1, 1, 1)
    assert_rows(climate.station_monthly_summary(spark, data_dir), [expected_summary])


def test_copied_month_references_earliest_occurrence(spark, tmp_path):
    march = date(2000, 3, 1)
    may = date(1999, 5, 1)
    varied_values = [day % 5 for day in range(20)]
    lines = (
        make_daily_lines(A, march, varied_values)
        + make_daily_lines(B, may, varied_values)
        + make_daily_lines(C, march, [None, *varied_values])
    )
    low_cardinality_lines = [
        line
        for station_id in (A, B)
        for line in make_daily_lines(station_id, FIRST, [day % 4 for day in range(20)])
    ]
    expected = [(A, march, 20, 2, B, may), (B, may, 20, 2, B, may)]
    assert_rows(
        quality.copied_station_months(
            spark, write_archive(tmp_path, lines + low_cardinality_lines)
        ),
        expected,
    )


def test_finds_longest_gap_within_month_or_across_years(spark, tmp_path):
    lines = make_daily_lines(
        A, date(1999, 12, 30), [1, None, None, 1, 1]
    ) + make_daily_lines(B, FIRST, [1, 1, *[None] * 7, 1])
    expected = [
        (A, "TMAX", date(1999, 12, 30), THIRD, 3, 2, 0.6, 2, True),
        (B, "TMAX", FIRST, date(2000, 1, 10), 3, 1, 0.3, 7, False),
    ]
    assert_rows(
        network.station_coverage(
            spark, write_archive(tmp_path, lines * 2, stations=[(A,)])
        ),
        expected,
    )


def test_hottest_days_break_ties_by_date_then_station(spark, tmp_path):
    lines = make_daily_lines(A, FIRST, [300, 300, *range(10)]) + [
        make_line(C, FIRST, 300)
    ]
    data_dir = write_archive(
        tmp_path,
        lines,
        stations=[(A, 0.0, 0.0, 0.0, None, "Alpha")],
        countries=[("XA", "Examplia")],
    )
    expected = [
        (2000, 1, A, FIRST, 30.0, "Alpha", "Examplia"),
        (2000, 2, C, FIRST, 30.0, None, None),
    ]
    expected.append((2000, 3, A, SECOND, 30.0, "Alpha", "Examplia"))
    expected += [
        (
            2000,
            4 + offset,
            A,
            date(2000, 1, 12 - offset),
            (9 - offset) / 10,
            "Alpha",
            "Examplia",
        )
        for offset in range(7)
    ]
    assert_rows(climate.hottest_days_per_year(spark, data_dir), expected)


def test_smoothing_window_spans_five_years_on_each_side(spark, tmp_path):
    lines = [
        make_line(A, date(year, 1, 1), value)
        for year, value in {2000: 100, 2001: 200, 2002: "nan", 2006: 200}.items()
    ]
    expected = [
        (2000, 10.0, None, 15.0, 2, 3),
        (2001, 20.0, 10.0, 50 / 3, 3, 1),
        (2006, 20.0, None, 20.0, 2, 1),
    ]
    assert_rows(
        yearly.smoothed_yearly_series(spark, write_archive(tmp_path, lines)), expected
    )


def test_history_and_as_of_snapshots_of_revised_values(spark, tmp_path):
    changes = [
        (2, timestamp_at(9), "delete", make_line(A, FIRST, 0)),
        (1, timestamp_at(5), "update", make_line(A, FIRST, 11)),
    ] * 2
    changes.append((3, timestamp_at(6), "insert", make_line(A, THIRD, 30)))
    data_dir = write_archive(
        tmp_path, make_daily_lines(A, FIRST, [10, 20]), line_changes=changes
    )
    versions = [
        (FIRST, 0, 10, None, timestamp_at(5)),
        (FIRST, 1, 11, timestamp_at(5), timestamp_at(9)),
        (FIRST, 2, None, timestamp_at(9), None),
    ]
    versions.append((THIRD, 1, 30, timestamp_at(6), None))
    assert_rows(
        curation.observation_history(spark, data_dir).drop("station_id", "element"),
        versions,
    )
    for hour, expected in {
        5: [(FIRST, 11, 1), (SECOND, 20, None)],
        9: [(SECOND, 20, None), (THIRD, 30, 3)],
    }.items():
        assert_rows(
            curation.daily_values_as_of(spark, data_dir, timestamp_at(hour)).drop(
                "station_id", "element"
            ),
            expected,
        )


def test_alerts_only_when_value_exceeds_record_with_sufficient_history(spark, tmp_path):
    day = date(2025, 1, 5)
    incoming_lines = [
        make_line(A, day, 20),
        make_line(A, day, 19),
        make_line(A, day, 99, q_flag="X"),
        make_line(A, date(2025, 2, 1), 99),
    ]
    changes = [
        (change_id, timestamp_at(0), "insert", line)
        for change_id, line in enumerate([*incoming_lines, make_line(B, day, 99)])
    ]
    lines = make_daily_lines(A, FIRST, range(20)) + make_daily_lines(
        B, FIRST, range(19)
    )
    alerts_df = streams.stream_record_alerts(
        spark, write_archive(tmp_path, lines, line_changes=changes * 2)
    )
    assert_rows(alerts_df, [(0, A, day, 2.0, 1.9)])


def test_finds_first_csv_and_first_part_file_per_folder(spark, tmp_path):
    keys = [
        "run/years/part-1.csv",
        "run/years/part-0.csv",
        "run/years/a.csv",
        "run/years/_SUCCESS",
        "run/b.csv",
    ]
    data_dir = write_data_folder(
        tmp_path, result_objects=[(key, timestamp_at(0), "") for key in keys]
    )
    result_files_df = runs.find_result_files(spark, data_dir)
    assert_rows(
        result_files_df,
        [("run", "years", 3, keys[2], keys[1]), ("run", "stations", 0, None, None)],
    )
