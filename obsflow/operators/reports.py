"""Format yearly series for reporting as spot-check tables and chart points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from obsflow.operators.union import stack

SPOT_CHECK_YEARS = (1950, 1975, 1990, 2000, 2020)
SPOT_CHECK_SCHEMA = "year INT, origin STRING, result DOUBLE"
CHART_SCHEMA = "series STRING, year INT, avg_temp DOUBLE"


def year_sort_order(*then_by: str) -> list[Column]:
    """Return the sort order for all reports: ascending by year and ``then_by``, nulls last."""
    return [asc_nulls_last(name) for name in ("year", *then_by)]


def filter_by_years(
    series: DataFrame, years: Sequence[int] = SPOT_CHECK_YEARS
) -> DataFrame:
    """Filter the series to ``years``. Missing years produce no rows."""
    return series.filter(col("year").isin(list(years)))


def tag_origin(series: DataFrame, origin: str) -> DataFrame:
    """Add an ``origin`` column identifying the source of the series."""
    return series.withColumn("origin", lit(origin))


def select_spot_check_columns(
    tagged_series: DataFrame, *leading_columns: str
) -> DataFrame:
    """Select ``leading_columns``, then ``year``, ``origin`` and the mean as ``result``."""
    return tagged_series.select(
        *leading_columns, "year", "origin", col("avg_temp").alias("result")
    )


def union_origins(series_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Union several series, tagging each with its origin."""
    return stack(
        tag_origin(series, origin) for origin, series in series_by_origin.items()
    )


def build_spot_check(
    series_by_origin: Mapping[str, DataFrame], years: Sequence[int] = SPOT_CHECK_YEARS
) -> DataFrame:
    """Union the selected years of every series for manual comparison."""
    return select_spot_check_columns(
        filter_by_years(union_origins(series_by_origin), years)
    )


def build_chart_points(series: DataFrame, label: str) -> DataFrame:
    """Return labelled line-chart points, without gap filling or smoothing."""
    return series.select(lit(label).alias("series"), "year", "avg_temp")
