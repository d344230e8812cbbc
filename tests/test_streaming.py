"""Test that streaming jobs match batch results across multiple input batches, restarts and a replayed batch."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from obsflow.operators.extremes import compute_monthly_record_highs
from obsflow.queries import inputs
from obsflow.queries.catalog import get_sql
from obsflow.sources.archive import stream_lines
from obsflow.sources.tables import SCHEMAS, stream_table
from obsflow.streaming import archive, feed
from obsflow.streaming.job import ROCKSDB_STATE_STORE_SETTINGS
from tests.awkward_archive import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_rows,
    timestamp_at,
    make_line,
    run_sql,
    station,
    write_files,
)

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def write_input_batch(folder, table: str, records: list[tuple]) -> None:
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(records, SCHEMAS[table]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def fail_before_commit(job):
    """Return a copy of the job that fails after writing a batch but before committing it."""

    def store_and_fail(batch):
        job.store_batch(batch)
        raise InterruptedError("stopped by the test")

    return replace(job, store_batch=store_and_fail)


JOBS = {
    "stream_yearly_mean": (archive.yearly_mean_job, ["year_lines"]),
    "stream_reconcile_layouts": (
        archive.layout_comparison_job,
        ["year_lines", "station_lines"],
    ),
    "stream_upsert_changes": (feed.upsert_job, ["line_changes"]),
    "stream_feed_health": (feed.feed_health_job, ["line_changes"]),
    "stream_station_sessions": (feed.station_sessions_job, ["line_changes"]),
    "stream_record_alerts": (feed.record_alerts_job, ["line_changes"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_processes_input_exactly_once_across_restarts(
    spark, tmp_path, awkward_data, name
):
    build_job, source_tables = JOBS[name]
    tables = make_edge_case_tables()
    static_inputs = (
        [compute_monthly_record_highs(inputs.load_tmax_months(spark, awkward_data))]
        if build_job is feed.record_alerts_job
        else []
    )

    def write_batch_and_build_job(batch_index: int):
        for table in source_tables:
            write_input_batch(tmp_path, table, tables[table][batch_index::3])
        return build_job(
            *(stream_table(spark, str(tmp_path), table) for table in source_tables),
            *static_inputs,
            f"{tmp_path}/job",
        )

    write_batch_and_build_job(0).catch_up()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        fail_before_commit(write_batch_and_build_job(1)).catch_up()

    expected = run_sql(awkward_data, get_sql(name))
    assert expected.num_rows
    assert_rows(write_batch_and_build_job(2).catch_up(), expected)


@pytest.mark.parametrize("name", ["stream_feed_health", "stream_station_sessions"])
@pytest.mark.parametrize("chosen", [None, HDFS_STATE_STORE_PROVIDER])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, tmp_path, awkward_data, name, chosen
):
    session = spark.newSession()
    assert not ROCKSDB_STATE_STORE_SETTINGS.keys() & session.conf.getAll.keys()
    if chosen:
        session.conf.set("spark.sql.streaming.stateStore.providerClass", chosen)
    original_conf = session.conf.getAll

    job = JOBS[name][0](
        stream_table(session, awkward_data, "line_changes"), str(tmp_path)
    )
    query = job.start()
    assert session.conf.getAll == original_conf
    query.awaitTermination()
    uses_rocksdb = {
        "rocksdbSstFileSize" in state.customMetrics
        for state in query.lastProgress.stateOperators
    }
    assert uses_rocksdb == {chosen is None}
    assert_rows(job.read(), run_sql(awkward_data, get_sql(name)))


def test_late_insert_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*hours: float):
        inserts = [
            (
                round(hour * 10),
                timestamp_at(hour),
                "insert",
                make_line(station(1), date(2025, 1, 1), 1),
            )
            for hour in hours
        ]
        write_input_batch(tmp_path, "line_changes", inserts)
        job = feed.station_sessions_job(
            stream_table(spark, str(tmp_path), "line_changes"), f"{tmp_path}/job"
        )
        return job.catch_up().drop("station_id")

    last_session = (timestamp_at(288.1), timestamp_at(288.1), 1)
    assert_rows(
        ingest_and_get_sessions(0, 72, 216, 288.1),
        [
            (timestamp_at(0), timestamp_at(72), 2),
            (timestamp_at(216), timestamp_at(216), 1),
            last_session,
        ],
    )
    assert_rows(
        ingest_and_get_sessions(144, 0),
        [(timestamp_at(0), timestamp_at(216), 4), last_session],
    )


@pytest.mark.parametrize(
    ("copies_within", "ids", "forgets"),
    [("1 day", (1, 2, 3, 1), False), ("0 days", (1, 2, 3), True)],
)
def test_deduplication_state_can_expire_without_dropping_late_changes(
    spark, tmp_path, copies_within, ids, forgets
):
    for change_id in ids:
        write_input_batch(
            tmp_path,
            "line_changes",
            [(change_id, timestamp_at(-10_000 * change_id), "insert", None)],
        )
        changes_df = stream_table(spark, str(tmp_path), "line_changes")
        job = feed.feed_health_job(
            changes_df, f"{tmp_path}/job", copies_within=copies_within
        )
        query = job.start()
        query.awaitTermination()
    assert_rows(job.read().select("changes"), [(1,)] * 3)
    (dedup_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if "dedupe" in state.operatorName
    )
    assert (dedup_state.numRowsTotal < 3) == forgets


def test_running_job_ingests_new_text_files_without_rereading_old_ones(spark, tmp_path):
    write_files(tmp_path, {"in/a.csv": "S,2000,TMAX,10"})
    job = archive.yearly_mean_job(
        stream_lines(spark, f"{tmp_path}/in/*.csv"), f"{tmp_path}/job"
    )
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(job.read(), [(2000, 1, 1.0)])
        write_files(
            tmp_path, {"in/a.csv": "S,2000,TMAX,99", "in/b.tmp": "S,2000,TMAX,30"}
        )
        (tmp_path / "in/b.tmp").rename(tmp_path / "in/b.csv")
        query.processAllAvailable()
        assert_rows(job.read(), [(2000, 2, 2.0)])
    finally:
        query.stop()
