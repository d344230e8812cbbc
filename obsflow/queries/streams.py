"""Queries that run the streaming jobs on a data directory's tables until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators.extremes import compute_monthly_record_highs
from obsflow.queries import inputs
from obsflow.sources.tables import stream_table
from obsflow.streaming import archive, feed
from obsflow.workspace import make_temp_path


def _stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "line_changes")


def stream_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the yearly series incrementally as archive lines arrive."""
    lines = stream_table(spark, data_dir, "year_lines")
    return archive.yearly_mean_job(
        lines, make_temp_path(spark, "live-series")
    ).catch_up()


def stream_reconcile_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the per-year comparison of the layouts incrementally as lines arrive on both streams."""
    layout_streams = (
        stream_table(spark, data_dir, name) for name in ("year_lines", "station_lines")
    )
    return archive.layout_comparison_job(
        *layout_streams, make_temp_path(spark, "live-comparison")
    ).catch_up()


def stream_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed and return the latest state of each changed observation."""
    return feed.upsert_job(
        _stream_changes(spark, data_dir), make_temp_path(spark, "live-values")
    ).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's daily volume by message type, including invalid and late messages."""
    return feed.feed_health_job(
        _stream_changes(spark, data_dir), make_temp_path(spark, "feed-health")
    ).catch_up()


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's messages, starting a new session after a gap of more than 72 hours."""
    return feed.station_sessions_job(
        _stream_changes(spark, data_dir), make_temp_path(spark, "sessions")
    ).catch_up()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming TMAX above its station's archived record high for the calendar month."""
    record_highs = compute_monthly_record_highs(
        inputs.load_tmax_months(spark, data_dir)
    )
    return feed.record_alerts_job(
        _stream_changes(spark, data_dir),
        record_highs,
        make_temp_path(spark, "record-alerts"),
    ).catch_up()
