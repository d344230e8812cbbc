"""Tests for per-file overhead when jobs read many small station files."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import SparkSession
from obsflow.plans import ingest
from tests.support import assert_rows, make_line, station, write_files

LINES = [make_line(station(number), date(1950, 1, 2), 100) for number in range(1_000)]
# With the default spark.sql.files.openCostInBytes, reading these files takes 32 tasks.
MAX_TASKS_PER_STAGE = 12


@pytest.fixture(scope="module")
def by_station(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("stations"),
        {f"{line[:11]}.csv": line for line in LINES},
    )


def check_rows_and_get_max_tasks(
    spark: SparkSession, job: Callable, expected: list[tuple]
) -> int:
    """Assert that the job produces the expected rows and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_rows(job(), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


@pytest.fixture(autouse=True)
def default_open_cost(spark):
    key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(key)
    spark.conf.unset(key)
    yield
    value_after_test = spark.conf.get(key, None)
    spark.conf.set(key, original_value)
    assert value_after_test is None


def test_compaction_reads_many_files_per_task(spark, tmp_path, by_station):
    def run_job():
        return ingest.run_compaction(spark, by_station, f"{tmp_path}/out")

    assert (
        check_rows_and_get_max_tasks(
            spark, run_job, [("1950", len(LINES), len(LINES), sum(map(len, LINES)))]
        )
        <= MAX_TASKS_PER_STAGE
    )
