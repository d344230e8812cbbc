"""Tests for the production jobs and their failure modes, using real files and an in-process database."""

from __future__ import annotations

import threading
from dataclasses import replace
from pathlib import Path

import pytest
from obsflow.plans.reports import run_chart_series, run_spot_check
from obsflow.sources.database import Database
from obsflow.sources.tables import read_table
from tests.support import (
    write_files,
)

UNREACHABLE_DATABASE = Database("jdbc:derby:memory:never-created")


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def get_single_csv(folder: Path) -> Path:
    (path,) = folder.glob("*.csv")
    return path


def make_raw_csv(*readings: tuple[int, object]) -> str:
    return "".join(f"ST1,{year}0101,TMAX,{value},,,S,\n" for year, value in readings)


class TestReconcile:
    @staticmethod
    def folders(root: Path, stations_csv: str, years_csv: str) -> tuple[str, str]:
        write_files(
            root,
            {
                "stations/s.csv": f"year,avg_temp\n{stations_csv}",
                "years/y.csv": f"year,avg_temp\n{years_csv}",
            },
        )
        return f"{root}/stations", f"{root}/years"

    def test_jdbc_timeout_defaults_to_ten_seconds_unless_overridden(self):
        # These URLs are placeholders; no connection is opened.
        assert Database("jdbc:mysql://db.invalid/x").properties == {
            "connectTimeout": "10000"
        }
        custom_timeout_db = Database(
            "jdbc:postgresql://db.invalid/x?connectTimeout=3", {"loginTimeout": "5"}
        )
        assert custom_timeout_db.properties == {"loginTimeout": "5"}


class TestReports:
    RESULTS = {
        "years/part-0.csv": "year,avg_temp\n1975,20\n1960,12\n1950,11.25\n,3\n",
        "stations/part-0.csv": "avg_temp,year\n11.25,1950\n10,1975\n",
        "renamed/part-0.csv": "year,mean\n1950,1\n",
        "empty/part-0.csv": "",
        "marker/_SUCCESS": "",
    }
    BROKEN = ["renamed/", "empty/", "marker/", "absent/"]

    def test_spot_check_overwrites_target_file_and_skips_invalid_sources(
        self, spark, tmp_path
    ):
        root = write_files(
            tmp_path, self.RESULTS | {"out/check.csv": "old", "out/other.txt": "kept"}
        )
        result = run_spot_check(
            spark, root, ["years/", *self.BROKEN, "stations/"], f"{root}/out/check.csv"
        )
        assert result.written and list(result.skipped) == self.BROKEN
        assert (tmp_path / "out/check.csv").read_text().splitlines() == [
            "year,origin,result",
            "1950,stations/,11.25",
            "1950,years/,11.25",
            "1975,stations/,10.0",
            "1975,years/,20.0",
        ]
        assert sorted(path.name for path in (tmp_path / "out").glob("[!.]*")) == [
            "check.csv",
            "other.txt",
        ]

    def test_spot_check_writes_only_header_when_no_years_match(self, spark, tmp_path):
        root = write_files(tmp_path, self.RESULTS)
        run_spot_check(spark, root, ["years/"], f"{root}/check.csv", years=[1800])
        assert (tmp_path / "check.csv").read_text() == "year,origin,result\n"

    def test_spot_check_writes_nothing_without_valid_sources(self, spark, tmp_path):
        root = write_files(tmp_path, self.RESULTS)
        assert not run_spot_check(
            spark, root, self.BROKEN, f"{root}/out/check.csv"
        ).written
        assert not (tmp_path / "out").exists()

    def test_spot_check_does_not_overwrite_directory(self, spark, tmp_path):
        root = write_files(tmp_path, self.RESULTS)
        with pytest.raises(IsADirectoryError):
            run_spot_check(spark, root, ["years/"], f"{root}/stations")
        assert (tmp_path / "stations/part-0.csv").exists()

    def test_chart_points_are_ordered_and_labelled(self, spark, tmp_path):
        root = write_files(tmp_path, self.RESULTS)
        assert run_chart_series(spark, f"{root}/years", "L", f"{root}/chart").written
        points = get_single_csv(tmp_path / "chart").read_text()
        assert (
            points
            == "series,year,avg_temp\nL,1950,11.25\nL,1960,12.0\nL,1975,20.0\nL,,3.0\n"
        )
