"""Tests that every deterministic query matches its reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from obsflow.queries.catalog import get_all_queries, has_sql, get_sql
from tests.support import diff_tables, run_sql, settings

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_REQUIRING_READINGS = ("sink_csv_folder",)

# Results must not depend on session settings: ANSI mode, time zone, adaptive query execution or broadcast joins.
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SESSION_SENSITIVE_QUERIES = (
    "yearly_mean",
    "ingest_observations",
    "reconcile_stored_runs",
    "observation_history",
    "daily_values_as_of",
    "station_coverage",
    "neighbour_outliers",
    "stream_feed_health",
    "stream_station_sessions",
)


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield futures for the class's selected queries, run concurrently because they are mostly idle on small data."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(results, data_dir, name):
    assert not diff_tables(results[name].result(), run_sql(data_dir, get_sql(name)))


class TestAwkwardRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(awkward_data):
        return awkward_data

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_sql(self, results, data_dir, name):
        assert results[name].result().num_rows
        assert_matches_sql(results, data_dir, name)


class TestSampleArchive:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(sample_data):
        return str(sample_data / "sf0.01")

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_sql(self, results, data_dir, name):
        assert_matches_sql(results, data_dir, name)
