"""Shared query inputs loaded from a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from obsflow import workspace
from obsflow.operators import climatology, observations
from obsflow.operators.readings import BY_STATION, BY_YEAR, LAYOUT_RULES, parse_readings
from obsflow.operators.reports import year_sort_order
from obsflow.operators.series import yearly_mean
from obsflow.plans.full_run import SERIES_FOLDERS
from obsflow.sources import files
from obsflow.sources.archive import unpack_lines
from obsflow.sources.results import write_csv_folder
from obsflow.sources.tables import read_table

LINE_TABLES = {BY_YEAR: "year_lines", BY_STATION: "station_lines"}


def read_layout_lines(
    spark: SparkSession, data_dir: str, layout: str = BY_YEAR
) -> DataFrame:
    """Read the raw lines of one layout."""
    return read_table(spark, data_dir, LINE_TABLES[layout])


def read_both_layouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw lines of the by-year and by-station layouts, in that order."""
    return read_layout_lines(spark, data_dir, BY_YEAR), read_layout_lines(
        spark, data_dir, BY_STATION
    )


def load_readings(
    spark: SparkSession, data_dir: str, layout: str = BY_YEAR
) -> DataFrame:
    """Load the TMAX readings of one layout, applying that layout's quality rule."""
    return parse_readings(
        read_layout_lines(spark, data_dir, layout), LAYOUT_RULES[layout]
    )


def load_yearly_series(
    spark: SparkSession, data_dir: str, layout: str = BY_YEAR
) -> DataFrame:
    """Load the yearly mean TMAX series of one layout."""
    return yearly_mean(load_readings(spark, data_dir, layout))


def load_tmax_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily TMAX values, packed by station and month."""
    return observations.pack_tmax_months(read_layout_lines(spark, data_dir))


def load_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly mean TMAX for each station."""
    return climatology.compute_monthly_means(load_tmax_months(spark, data_dir))


def load_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station's monthly anomalies relative to its climate normals."""
    return climatology.compute_monthly_anomalies(load_monthly_means(spark, data_dir))


def load_cell_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly anomalies of grid cells that have observations."""
    return climatology.compute_cell_anomalies(
        load_monthly_anomalies(spark, data_dir), read_table(spark, data_dir, "stations")
    )


@contextmanager
def archive_files(spark: SparkSession, data_dir: str, layout: str) -> Iterator[str]:
    """Unpack one layout to temporary text files and yield their glob pattern. The files are deleted on exit."""
    with workspace.temporary_folder(spark, "archive") as folder:
        yield unpack_lines(
            read_layout_lines(spark, data_dir, layout), files.join(folder, layout)
        )


def write_layout_series(spark: SparkSession, data_dir: str, *layouts: str) -> str:
    """Write each layout's series to its ``SERIES_FOLDERS`` folder under a new temp path, and return that path."""
    root = workspace.make_temp_path(spark, "results")
    for layout in layouts:
        write_csv_folder(
            load_yearly_series(spark, data_dir, layout),
            files.join(root, SERIES_FOLDERS[layout]),
            year_sort_order(),
        )
    return root
