"""Tests for merging the change feed into stored tables: ordering, idempotency and failure recovery."""

from __future__ import annotations

from datetime import date

import pytest

from obsflow.plans.daily_store import DailyStore
from obsflow.sources import files
from obsflow.sources.versioned import VersionedTable
from tests.support import (
    assert_rows,
    timestamp_at,
    make_changes_df,
    make_daily_lines,
    make_line,
    make_lines_df,
    sorted_rows,
    settings,
    count_shuffled_rows,
    station,
)

STATION_ID = station(1)
KEPT = date(1950, 1, 1)
REVISED = date(1960, 1, 1)
WITHDRAWN = date(1970, 1, 1)
ADDED = date(2025, 1, 1)
CHANGES = [
    (1, timestamp_at(5), "update", make_line(STATION_ID, REVISED, 21)),
    (3, timestamp_at(9), "update", make_line(STATION_ID, REVISED, 23)),
    (2, timestamp_at(9), "insert", make_line(STATION_ID, REVISED, 99)),
    (4, timestamp_at(1), "insert", make_line(STATION_ID, WITHDRAWN, 31)),
    (5, timestamp_at(2), "delete", make_line(STATION_ID, WITHDRAWN, 0)),
    (6, timestamp_at(3), "update", make_line(STATION_ID, ADDED, 40)),
    (7, timestamp_at(4), "UPDATE", make_line(STATION_ID, KEPT, 99)),
    (8, timestamp_at(4), "update", None),
]
EXPECTED_VALUES = [
    (STATION_ID, KEPT, "TMAX", 10, None),
    (STATION_ID, REVISED, "TMAX", 23, 3),
    (STATION_ID, ADDED, "TMAX", 40, 6),
]
EXPECTED_SERIES = [(1950, 1, 1.0), (1960, 1, 2.3), (2025, 1, 4.0)]


@pytest.fixture
def store(spark, tmp_path):
    daily_store = DailyStore(spark, str(tmp_path))
    daily_store.load(
        make_lines_df(
            spark,
            [
                make_line(STATION_ID, KEPT, 10),
                make_line(STATION_ID, REVISED, 20),
                make_line(STATION_ID, WITHDRAWN, 30),
            ],
        )
    )
    return daily_store


@pytest.mark.parametrize(
    "batches",
    [[CHANGES, CHANGES], [CHANGES[4:], CHANGES[1:2], [], CHANGES[:1] + CHANGES[2:4]]],
    ids=["twice", "newest first"],
)
def test_merge_is_independent_of_order_and_batching(spark, store, batches):
    for batch in batches:
        store.merge(make_changes_df(spark, batch))
        series_df = store.refresh_series()
    assert_rows(store.values(), EXPECTED_VALUES)
    assert_rows(series_df, EXPECTED_SERIES)
    assert_rows(
        store.quarantine().select("change_id", "reason"),
        [(7, "bad_change_type"), (8, "blank")],
    )


@pytest.mark.parametrize(
    "stopped_at",
    [
        "pending/_versions/0000000001",
        "values/_versions",
        "pending/_versions/0000000002",
    ],
)
def test_interrupted_merge_is_atomic_and_retryable(
    spark, store, monkeypatch, stopped_at
):
    rows_before = sorted_rows(store.values())
    write_marker = files.write_marker

    def fail_before_commit(session, path, text):
        if stopped_at in path:
            raise InterruptedError
        write_marker(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_marker", fail_before_commit)
        store.merge(make_changes_df(spark, CHANGES))
    assert sorted_rows(store.values()) in (rows_before, EXPECTED_VALUES)

    store.merge(make_changes_df(spark, CHANGES))
    assert_rows(store.values(), EXPECTED_VALUES)
    assert store.quarantine().count() == 2


def test_refresh_series_reflects_multiple_merges_and_reload(spark, store):
    store.refresh_series()
    store.merge(make_changes_df(spark, CHANGES[:3]))
    store.merge(make_changes_df(spark, CHANGES[3:]))
    assert_rows(store.refresh_series(), EXPECTED_SERIES)

    store.load(make_lines_df(spark, [make_line(STATION_ID, ADDED, 70)]))
    assert_rows(store.refresh_series(), [(2025, 1, 7.0)])


def test_merge_rewrites_only_affected_partitions(spark, store):
    store.merge(make_changes_df(spark, CHANGES[:1]))
    assert [
        folder.rpartition("/")[2] for folder in store.table.superseded_folders()
    ] == ["year=1960"]
    assert_rows(
        store.table.read_changed(since=1, until=2).select("data_value"), [(21,)]
    )
    assert_rows(store.table.read(version=1).select("data_value"), [(10,), (20,), (30,)])


@pytest.mark.parametrize(
    ("broadcast_limit", "most_shuffled"), [("10m", 10), ("-1", 2 * 365 + 10)]
)
def test_pending_change_does_not_shuffle_unaffected_partitions(
    spark, tmp_path, broadcast_limit, most_shuffled
):
    daily_store = DailyStore(spark, str(tmp_path))
    daily_store.load(
        make_lines_df(spark, make_daily_lines(STATION_ID, KEPT, range(7_000)))
    )
    daily_store.defer(make_changes_df(spark, CHANGES[:1]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        values_df = daily_store.values()
        assert len(values_df.collect()) == 7_000
    assert 0 < count_shuffled_rows(values_df) <= most_shuffled


def test_single_row_merge_is_written_to_values_table(spark, tmp_path):
    daily_store = DailyStore(spark, str(tmp_path))
    daily_store.load(
        make_lines_df(spark, make_daily_lines(STATION_ID, REVISED, range(1_000)))
    )
    daily_store.merge(make_changes_df(spark, CHANGES[:1]))
    assert_rows(
        daily_store.table.read().filter("change_id IS NOT NULL").select("data_value"),
        [(21,)],
    )


def test_deferred_batches_are_visible_without_a_rewrite(spark, store):
    for batch in (CHANGES[4:], CHANGES[1:2], CHANGES):
        store.defer(make_changes_df(spark, batch))
    assert_rows(store.refresh_series(), EXPECTED_SERIES)
    assert store.table.version() == 1
    assert_rows(store.values(), EXPECTED_VALUES)

    store.fold_pending()
    store.defer(make_changes_df(spark, [CHANGES[0], CHANGES[3]]))
    assert_rows(store.refresh_series(), EXPECTED_SERIES)
    assert store.table.version() == 2
    assert_rows(store.values(), EXPECTED_VALUES)


def test_conflicting_merge_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "value INT, year INT", partition="year"
    )

    def simulate_concurrent_write(_, updates_df):
        table.replace(spark.sql("SELECT 1 AS value, 2000 AS year"))
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(
            spark.sql("SELECT 2 AS value, 2000 AS year"), simulate_concurrent_write
        )
    assert_rows(table.read(), [(1, 2000)])


def test_table_resolves_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    for version in range(7):
        assert (table.version(), table.read().count()) == (version, version)
        table.replace(spark.range(version + 1))
