"""Tests that the audits keep a bounded number of lines in memory per task. The malformed lines are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from obsflow.operators import audit, skew
from obsflow.queries import inputs
from tests.support import (
    HEADER,
    assert_rows,
    make_daily_lines,
    make_line,
    count_shuffled_rows,
    station,
    write_data_folder,
)

ID = station(1)
START = date(1950, 1, 1)
SECOND = date(1950, 1, 2)


@pytest.fixture
def layouts(spark, tmp_path):
    def build_layouts(by_year, by_station=()):
        return inputs.read_both_layouts(
            spark,
            write_data_folder(tmp_path, year_lines=by_year, station_lines=by_station),
        )

    return build_layouts


def make_single_file_rows(lines: list[str | None]) -> list[tuple]:
    return [("1950.csv", line) for line in lines]


def get_first_shuffle(df: DataFrame) -> tuple[int, str]:
    """Return the partition count and subplan of the shuffle closest to the scans."""
    subplan = (
        df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange ")[2]
    )
    return int(re.match(r"hashpartitioning\(.*, (\d+)\),", subplan)[1]), subplan


@pytest.mark.parametrize("days", [5_000, 20_000])
def test_file_audit_scales_partitions_without_pre_aggregation(
    layouts, monkeypatch, days
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    num_partitions, subplan = get_first_shuffle(
        audit.audit_files(
            *layouts(make_single_file_rows(make_daily_lines(ID, START, range(days))))
        )
    )
    assert num_partitions == days // 1_000
    assert not re.search("Aggregate|Sort", subplan)


def test_file_audit_aggregates_hot_key_before_shuffle(layouts, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    lines = make_daily_lines(ID, START, range(365)) + [make_line(ID, START, 0)] * 5_000
    profile_df = audit.audit_files(*layouts(make_single_file_rows(lines)))
    assert [
        (row.line_count, row.valid, row.repeated) for row in profile_df.collect()
    ] == [(5_365, 5_365, 5_000)]
    assert count_shuffled_rows(profile_df) < 400


@pytest.mark.parametrize(
    "rows_per_task", [1, 30, 1_000], ids=["all hot", "some hot", "none hot"]
)
def test_file_audit_profiles_edge_case_lines_and_file_names(
    layouts, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    valid_line = make_line(ID, START, 5)
    by_year = make_single_file_rows(
        [
            valid_line,
            valid_line,
            f"{valid_line} ",
            make_line(ID, SECOND, 5),
            HEADER,
            HEADER,
            "",
            "",
            None,
            None,
        ]
    )
    by_year += [
        (None, valid_line),
        (None, valid_line),
        ("1951.csv", valid_line),
        ("void.csv", None),
    ]
    expected = [
        ("by_year", "1950.csv", 10, 2, 4, 0, 4, len(HEADER), START, SECOND),
        ("by_year", None, 2, 0, 2, 0, 1, len(valid_line), START, START),
        ("by_year", "1951.csv", 1, 0, 1, 1, 0, len(valid_line), START, START),
        ("by_year", "void.csv", 1, 0, 0, 0, 0, None, None, None),
        ("by_station", "1950.csv", 1, 0, 1, 1, 0, len(valid_line), START, START),
    ]
    assert_rows(
        audit.audit_files(*layouts(by_year, make_single_file_rows([valid_line]))),
        expected,
    )


@pytest.mark.parametrize("days", [5_000, 20_000])
def test_duplicate_audit_scales_partitions_without_pre_aggregation(
    layouts, monkeypatch, days
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    lines_df, _ = layouts(
        make_single_file_rows(make_daily_lines(ID, START, range(days)))
    )
    num_partitions, subplan = get_first_shuffle(audit.duplicate_observations(lines_df))
    assert num_partitions == days // 1_000
    assert not re.search("Aggregate|Sort", subplan)


def test_duplicate_audit_aggregates_hot_key_before_shuffle(layouts, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    hot_key_lines = [
        make_line(ID, START, value, source="AB"[value % 2]) for value in range(5_000)
    ]
    lines_df, _ = layouts(
        make_single_file_rows(make_daily_lines(ID, START, range(365)) + hot_key_lines)
    )
    duplicates_df = audit.duplicate_observations(lines_df)
    assert duplicates_df.collect() == [
        (ID, START, "TMAX", 5_001, 5_000, 0, 4_999, "A,B,S")
    ]
    assert count_shuffled_rows(duplicates_df) < 400


@pytest.mark.parametrize(
    "rows_per_task", [1, 30, 1_000], ids=["all hot", "some hot", "none hot"]
)
def test_only_valid_observations_count_as_duplicates(
    layouts, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    conflicting = [make_line(ID, START, value) for value in (5, 5, "005", -9999, "n/a")]
    conflicting += [make_line(ID, START, -7, q_flag="X", source="a")]
    missing_source = [f"{ID},19500102,TMAX,3", make_line(ID, SECOND, 3, source="")]
    single_valid = [make_line(ID, START, 1, "TMIN"), make_line(ID, START, "", "TMIN")]
    invalid = [None, "", HEADER, f"{ID},19500230,TMAX,5"] * 2
    lines_df, _ = layouts(
        [
            *make_single_file_rows(
                conflicting + missing_source + single_valid + invalid
            ),
            (None, make_line(ID, START, 6)),
        ]
    )
    expected = [
        (ID, START, "TMAX", 5, 3, -7, 6, "S,a"),
        (ID, SECOND, "TMAX", 2, 1, 3, 3, ""),
    ]
    assert_rows(audit.duplicate_observations(lines_df), expected)
