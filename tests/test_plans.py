"""Tests for the physical plan properties that determine whether queries scale."""

from __future__ import annotations

import re

import pytest

from obsflow.queries.catalog import get_all_queries
from tests.support import settings

# (expected raw line scans, maximum shuffles) per query when no table is small enough to broadcast.
PLAN_BUDGETS = {
    "yearly_mean": (1, 1),
    "daily_values": (1, 1),
    "station_days_wide": (1, 1),
    "duplicate_observations": (1, 1),
    "diff_layout_observations": (2, 1),
    "reconcile_station_years": (2, 1),
    "compare_yearly_series": (2, 2),
    "explain_yearly_gap": (2, 2),
    "archive_file_audit": (2, 2),
    "cleaning_rule_sensitivity": (1, 2),
    "reconcile_stored_runs": (0, 1),
    "tolerance_sweep": (0, 2),
    "station_normals": (1, 2),
    "station_trends": (1, 2),
    "station_break_points": (1, 2),
    "heat_waves": (1, 2),
    "suspect_daily_tmax": (1, 2),
    "fill_short_gaps": (1, 2),
    "fit_seasonal_cycles": (1, 2),
    "record_highs_per_year": (1, 3),
    "yearly_quantiles": (1, 3),
    "station_coverage": (1, 3),
    "gridded_yearly_anomaly": (1, 5),
}
PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def final_plan(spark, awkward_data, capsys):
    def get_final_plan(name: str) -> str:
        with settings(spark, PLAN_SETTINGS):
            result_df = get_all_queries()[name](spark, awkward_data)
            result_df.collect()
            result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_is_jvm_only_and_within_scan_and_shuffle_budget(final_plan, name):
    plan = final_plan(name)
    expected_scans, max_shuffles = PLAN_BUDGETS[name]
    assert (
        len(re.findall(r"FileScan parquet .*_lines\.parquet", plan)) == expected_scans
    )
    assert len(re.findall(r"- Exchange ", plan)) <= max_shuffles
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)


def test_yearly_mean_prunes_columns_pushes_down_filter_and_splits_once(final_plan):
    plan = final_plan("yearly_mean")
    assert "ReadSchema: struct<line:string>" in plan
    assert "StringContains(line,,TMAX)" in plan
    assert plan.count("split(") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")


def test_hottest_days_applies_window_group_limit_before_shuffle(final_plan):
    plan = final_plan("hottest_days_per_year")
    assert re.search(
        r"Exchange hashpartitioning\(year.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_listing_results_reads_no_file_content(final_plan):
    assert "ReadSchema: struct<object_key:string>" in final_plan("find_result_files")
