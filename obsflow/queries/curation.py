"""Build curated tables from the raw archive and update them from the change feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import changes, observations
from obsflow.operators.readings import (
    BY_STATION,
    BY_YEAR,
    TMAX,
    select_celsius,
    parse_layout_readings,
)
from obsflow.plans.daily_store import DailyStore
from obsflow.plans.ingest import run_compaction, run_ingest
from obsflow.queries import inputs
from obsflow.sources.tables import read_table, replace_table
from obsflow.workspace import make_temp_path

MID_2025 = datetime(2025, 7, 1, tzinfo=timezone.utc)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the temperature readings of both layouts using layout-specific rules, and write them to a table."""
    readings = select_celsius(
        parse_layout_readings(*inputs.read_both_layouts(spark, data_dir)), "layout"
    )
    return replace_table(readings, make_temp_path(spark, "clean-readings"))


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid observations of all elements into a typed, year-partitioned table. Other lines are quarantined."""
    with inputs.archive_files(spark, data_dir, BY_YEAR) as pattern:
        return run_ingest(
            spark, pattern, make_temp_path(spark, "ingest")
        ).observations.drop("year")


def daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by station, day and element, keeping the maximum unflagged value."""
    return observations.daily_values(inputs.read_layout_lines(spark, data_dir))


def station_days_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per station and day, with temperature, precipitation and snow columns."""
    return observations.station_days_wide(inputs.read_layout_lines(spark, data_dir))


def compact_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small per-station files into large per-year files, and return per-partition statistics."""
    with inputs.archive_files(spark, data_dir, BY_STATION) as pattern:
        return run_compaction(spark, pattern, make_temp_path(spark, "compacted"))


def merge_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily values after merging the change feed's inserts, updates and deletes."""
    store = DailyStore(spark, make_temp_path(spark, "daily-store"))
    store.load(inputs.read_layout_lines(spark, data_dir))
    store.merge(read_table(spark, data_dir, "line_changes"))
    return store.values()


def refresh_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly TMAX series before and after applying the change feed, without rereading the archive."""
    store = DailyStore(spark, make_temp_path(spark, "tmax-store"), elements=[TMAX])
    store.load(inputs.read_layout_lines(spark, data_dir))
    before_df = store.refresh_series().toDF("year", "days_before", "avg_before")
    store.defer(read_table(spark, data_dir, "line_changes"))
    after_df = store.refresh_series().toDF("year", "days_after", "avg_after")
    return before_df.join(after_df, "year", "full").fillna(
        0, ["days_before", "days_after"]
    )


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with every version of each revised observation and its validity period."""
    history = changes.observation_history(
        daily_values(spark, data_dir), read_table(spark, data_dir, "line_changes")
    )
    return replace_table(history, make_temp_path(spark, "history"))


def daily_values_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MID_2025
) -> DataFrame:
    """Return a point-in-time snapshot of the daily values as of ``moment``, to reproduce past results."""
    return changes.get_values_as_of(
        daily_values(spark, data_dir),
        read_table(spark, data_dir, "line_changes"),
        moment,
    )
