"""Per-station trend estimation and break point detection on the output of ``compute_monthly_anomalies``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    min_by,
    regr_slope,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
)

from obsflow.functions.numeric import median_of_sorted
from obsflow.operators.climatology import compute_yearly_anomalies

YEARS_PER_DECADE = 10
SCORE_TIE_TOLERANCE = 1e-9


def _sorted_slopes(points: Column) -> Column:
    """Return the sorted pairwise slopes of a station's yearly points. With at most 400 points, they fit in one row."""

    def compute_slopes_to_preceding(point: Column, index: Column) -> Column:
        return transform(
            F.slice(points, 1, index),
            lambda other: (point["anomaly_c"] - other["anomaly_c"])
            / (point["year"] - other["year"]),
        )

    return sort_array(flatten(transform(points, compute_slopes_to_preceding)))


def station_trends(anomalies: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute each station's trend per decade using least squares and the outlier-resistant Theil-Sen estimator."""
    slopes = col("slopes")
    return (
        compute_yearly_anomalies(anomalies)
        .groupBy("station_id")
        .agg(
            count("*").cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (YEARS_PER_DECADE * regr_slope("anomaly_c", "year")).alias(
                "slope_per_decade"
            ),
            collect_list(struct("year", "anomaly_c")).alias("points"),
        )
        .filter(col("years") >= min_years)
        .withColumn("slopes", _sorted_slopes(col("points")))
        .withColumn(
            "robust_per_decade",
            YEARS_PER_DECADE * median_of_sorted(slopes, size(slopes)),
        )
        .drop("points", "slopes")
    )


def find_best_splits(
    monthly_df: DataFrame,
    value_col: str,
    min_segment: int,
    record: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Find the two-segment split of monthly ``value_col`` that explains the most variance for each ``record`` key.

    ``break_month`` starts the second segment, and ``shift_c`` is its mean minus that of the first. ``score`` is
    the explained sum of squares and ``total_squares`` the total sum of squares. Ties go to the earliest split.
    """
    series_window = Window.partitionBy(*record)
    preceding_window = series_window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_months = col("months")
    num_before = col("before")
    sum_before = col("sum_before")
    num_after = num_months - num_before
    splits = (
        monthly_df.select(
            *record,
            col("month_start").alias("break_month"),
            count("*").over(preceding_window).alias("before"),
            F.sum(value_col).over(preceding_window).alias("sum_before"),
            count("*").over(series_window).alias("months"),
            F.sum(value_col).over(series_window).alias("sum_all"),
            var_pop(value_col).over(series_window).alias("variance"),
        )
        .filter((num_before >= min_segment) & (num_after >= min_segment))
        .withColumn(
            "shift_c",
            (col("sum_all") - sum_before) / num_after - sum_before / num_before,
        )
        .withColumn("score", num_before * num_after / num_months * F.pow("shift_c", 2))
        .withColumn("top_score", F.max("score").over(series_window))
    )
    split_stats = struct(
        num_months.cast("int").alias("months"),
        "break_month",
        "shift_c",
        "score",
        (col("variance") * num_months).alias("total_squares"),
    )
    return (
        splits.filter(col("score") >= col("top_score") - SCORE_TIE_TOLERANCE)
        .groupBy(*record)
        .agg(min_by(split_stats, "break_month").alias("best"))
        .select(*record, "best.*")
    )


def station_break_points(
    anomalies: DataFrame, min_months: int = 10, min_segment: int = 3
) -> DataFrame:
    """Detect the most likely mean shift in each station's series, e.g. from a relocation or instrument change."""
    return (
        find_best_splits(anomalies, "anomaly_c", min_segment)
        .filter(col("months") >= min_months)
        .drop("total_squares")
    )
