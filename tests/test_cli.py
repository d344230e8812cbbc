"""End-to-end CLI tests, from raw input files to each output type."""

from __future__ import annotations

import shlex
from datetime import date

import pytest

from obsflow.cli import main
from obsflow.plans.daily_store import DailyStore
from obsflow.sources.database import SETTING_PREFIX, Database
from tests.support import (
    assert_rows,
    timestamp_at,
    make_changes_df,
    make_daily_lines,
    make_line,
    station,
    write_files,
)

STATION_ID = station(1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing raw files and a change feed."""
    write_files(
        tmp_path,
        {
            "raw/2000.csv": "\n".join(
                make_daily_lines(STATION_ID, date(2000, 1, 1), range(0, 210, 10))
            )
        },
    )
    make_changes_df(
        spark,
        [(1, timestamp_at(0), "insert", make_line(STATION_ID, date(2025, 1, 1), 300))],
    ).write.parquet(f"{tmp_path}/feed")
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
    )


@pytest.fixture
def database(spark):
    embedded_db = Database.embedded(spark)
    spark.conf.set(f"{SETTING_PREFIX}url", embedded_db.url)
    yield embedded_db
    spark.conf.unset(f"{SETTING_PREFIX}url")


def test_repair_command(spark, run, database, tmp_path):
    write_files(
        tmp_path,
        {f"stale/{STATION_ID}.csv": make_line(STATION_ID, date(2000, 1, 1), 900)},
    )
    assert run("repair @/raw @/stale @/repaired") == 0
    assert_rows(database.read_series(spark, "from_stations"), [(2000, 10.0)])


def test_single_job_commands(spark, run, database, tmp_path):
    assert run("yearly-mean @/raw/*.csv @/years --layout by_year") == 0
    assert run("yearly-mean @/raw @/stations --layout by_station --divisor 9") == 0
    assert run("reconcile @/stations @/years") == 1
    assert run("reconcile @/stations @/years --tolerance 2") == 0
    assert_rows(database.read_series(spark, "from_years"), [(2000, 10.0)])
    assert run("spot-check @ @/check.csv --sources years/") == 0
    assert (
        tmp_path / "check.csv"
    ).read_text() == "year,origin,result\n2000,years/,10.0\n"
    assert run("chart-series @/years Legend @/chart") == 0
    assert_rows(
        spark.read.csv(f"{tmp_path}/chart", header=True), [("Legend", "2000", "10.0")]
    )


def test_full_run_command(run, database, capsys):
    assert run("full-run @/raw @/raw @/root") == 0
    assert "chart_by_station" in capsys.readouterr().out


def test_publishing_fails_without_database_url(run, caplog):
    assert run("full-run @/raw @/raw @/root") == 1
    assert f"{SETTING_PREFIX}url" in caplog.text


def test_store_commands(spark, run, tmp_path):
    assert run("load-store @/raw @/store") == run("merge-changes @/feed @/store") == 0
    assert_rows(
        DailyStore(spark, f"{tmp_path}/store").refresh_series(),
        [(2000, 21, 10.0), (2025, 1, 30.0)],
    )


def test_streamed_changes_appear_in_base_table_after_compaction(spark, run, tmp_path):
    store = DailyStore(spark, f"{tmp_path}/store")
    assert run("follow-changes @/feed @/store") == 0
    assert store.values().count() == 1 and store.table.read().isEmpty()
    assert run("fold-changes @/store") == 0
    assert_rows(store.table.read().select("data_value"), [(300,)])


def test_release_command(spark, run, tmp_path, awkward_data):
    assert run(f"release @/raw {awkward_data}/stations.parquet @/raw/release") == 1
    assert run(f"release @/raw {awkward_data}/stations.parquet @/release") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/release/daily_tmax")
        .filter("status = 'accepted'")
        .count()
        == 21
    )


def test_model_commands(spark, run, tmp_path):
    assert run("train @/raw @/model --task next-day-forecast") == 0
    assert run("predict @/raw @/model @/forecasts --task next-day-forecast") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/forecasts")
        .filter("abs(forecast_c - actual_c) < 0.01")
        .count()
        == 20
    )


def test_query_command(spark, run, tmp_path, awkward_data):
    assert run(f"query {awkward_data} tolerance_sweep --output @/sweep") == 0
    assert spark.read.parquet(f"{tmp_path}/sweep").count() == 7


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("ingest @/raw @/out", "output=observations/year=2000"),
        ("compact @/raw @/out", "year_label=2000"),
        ("follow-archive @/raw @/out --layout by_year", "summary"),
        ("follow-layouts @/raw @/raw @/out", "summary"),
        ("follow-health @/feed @/out", "summary"),
        ("follow-sessions @/feed @/out --copies-within '90 days'", "spans"),
        ("follow-records @/feed @/raw @/out", "alerts"),
    ],
)
def test_other_commands_write_their_output(run, tmp_path, command, output):
    assert run(command) == 0
    assert list((tmp_path / "out" / output).rglob("part-*"))
