"""Tests for computing daily values from rows packed by month. The malformed lines are synthetic."""

from __future__ import annotations

import itertools
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from obsflow.functions.validation import OBSERVATION_KEY
from obsflow.operators import changes, layouts, observations
from obsflow.plans.daily_store import DailyStore
from tests import support
from tests.support import (
    assert_rows,
    make_daily_lines,
    make_line,
    make_lines_df,
    count_shuffled_rows,
    station,
)

ID = station(1)
START = date(1950, 1, 1)
DAYS = 3_000
DAILY_LINES = make_daily_lines(ID, START, range(DAYS))


def test_daily_values_shuffle_months_instead_of_days(spark):
    values_df = observations.daily_values(
        make_lines_df(spark, [*DAILY_LINES, make_line(ID, START, 7)])
    )
    actual = [(row.data_value, row.reports) for row in sorted(values_df.collect())]
    assert actual == [(7, 2), *((value, 1) for value in range(1, DAYS))]
    assert count_shuffled_rows(values_df) < DAYS / 20


def test_monthly_validation_matches_per_line_validation(spark):
    valid_line = make_line(ID, date(2000, 2, 11), -999)
    mutated_lines = [
        valid_line[:pos] + text + valid_line[pos + 1 :]
        for pos in range(len(valid_line))
        for text in ("", "99", *" +-.,09é٣\t")
    ]
    months = [
        f"{year}{month:02}"
        for year in (1699, 1700, 1900, 2000, 2023, 2024, 2099, 2100)
        for month in range(14)
    ]
    lines_df = make_lines_df(
        spark,
        mutated_lines
        + [f"{ID},{month}{day:02},TMAX,5" for month in months for day in range(34)],
    )
    grouped_by_day = observations.parse_unflagged_observations(lines_df).groupBy(
        *OBSERVATION_KEY
    )
    assert_rows(
        observations.daily_values(lines_df),
        grouped_by_day.agg(F.max("data_value"), count("*")),
    )


def test_layouts_are_compared_by_month(spark):
    station_lines = [
        make_line(ID, START, -1),
        *DAILY_LINES[2:],
        make_line(ID, date(1949, 12, 31), 4),
        f"{ID},19500230,TMAX,5",
    ]
    diff_df = layouts.diff_daily_values(
        make_lines_df(spark, DAILY_LINES), make_lines_df(spark, station_lines)
    )
    assert sorted(diff_df.collect()) == [
        (ID, date(1949, 12, 31), "TMAX", None, 4, "only_stations"),
        (ID, START, "TMAX", 0, -1, "different_value"),
        (ID, date(1950, 1, 2), "TMAX", 1, None, "only_years"),
    ]
    assert count_shuffled_rows(diff_df) < 2 * DAYS / 20


def test_as_of_query_shuffles_archive_once(spark):
    change_feed = [
        (
            change_id,
            support.timestamp_at(change_id),
            "update",
            make_line(ID, START, -change_id),
        )
        for change_id in (1, 2, 9)
    ]
    archive_df = observations.daily_values(make_lines_df(spark, DAILY_LINES))
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        snapshot_df = changes.get_values_as_of(
            archive_df,
            support.make_changes_df(spark, change_feed),
            support.timestamp_at(5),
        )
        assert sorted(row.data_value for row in snapshot_df.collect()) == [
            -2,
            *range(1, DAYS),
        ]
    assert count_shuffled_rows(snapshot_df) <= DAYS + 10


def test_merge_shuffles_stored_values_once_and_ignores_stale_change(spark, tmp_path):
    store = DailyStore(spark, str(tmp_path))
    second_day = date(1950, 1, 2)
    store.load(make_lines_df(spark, DAILY_LINES[:365]))
    store.merge(
        support.make_changes_df(
            spark, [(3, support.timestamp_at(3), "update", make_line(ID, START, -3))]
        )
    )
    late_changes = [
        (1, support.timestamp_at(1), "update", make_line(ID, START, -1)),
        (2, support.timestamp_at(2), "update", make_line(ID, second_day, -2)),
    ]
    store.defer(support.make_changes_df(spark, late_changes))
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        values_df = store.values()
        assert sorted(row.data_value for row in values_df.collect()) == [
            -3,
            -2,
            *range(2, 365),
        ]
    assert count_shuffled_rows(values_df) <= 365 + 20


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_load_and_merge_avoid_shuffling_daily_rows(spark, tmp_path, broadcast_limit):
    sc, days = spark.sparkContext._jsc.sc(), 730

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    archive_lines = [
        line
        for number in range(30)
        for line in make_daily_lines(station(number), START, [5] * days)
    ]
    store = DailyStore(spark, str(tmp_path))
    bytes_before = get_shuffle_write_bytes()
    with support.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        store.load(make_lines_df(spark, archive_lines))
        store.merge(
            support.make_changes_df(
                spark,
                [(1, support.timestamp_at(1), "update", make_line(ID, START, -1))],
            )
        )
    assert 0 < get_shuffle_write_bytes() - bytes_before < 5 * len(archive_lines)
    assert_rows(
        store.table.read().groupBy("data_value").count(),
        [(-1, 1), (5, len(archive_lines) - 1)],
    )
    assert len(store.table.read().inputFiles()) == 3


def test_apply_changes_by_year_matches_apply_changes(spark):
    row_states = [
        None,
        (None, None, 1),
        (None, None, 2),
        (None, None, None),
        (None, 4, 0),
    ]
    row_states += [
        (support.timestamp_at(1), 5, -3),
        (support.timestamp_at(2), 6, None),
        (support.timestamp_at(3), None, -4),
    ]
    cases = {
        date(1951, 12, 30) + timedelta(offset): pair
        for offset, pair in enumerate(itertools.product(row_states, row_states))
    }

    def make_state_df(side_index):
        records = [
            (ID, day, "TMAX", *pair[side_index], day.year)
            for day, pair in cases.items()
            if pair[side_index]
        ]
        return spark.createDataFrame(records, changes.STATE_SCHEMA)

    assert_rows(
        changes.apply_changes_by_year(make_state_df(0), make_state_df(1)),
        changes.apply_changes(make_state_df(0), make_state_df(1)),
    )
