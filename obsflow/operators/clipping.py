"""Iterative sigma clipping for a yearly mean that is robust to missing-value sentinels and gross errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    log2,
    sqrt,
    when,
    zeroifnull,
)

from obsflow.functions.numeric import clamp, is_finite, sum_if
from obsflow.functions.parsing import from_tenths
from obsflow.operators.union import stack
from obsflow.workspace import materialize


def _count_and_range_aggs(condition: Column) -> list[Column]:
    """Return aggregates for the reading count, minimum and maximum of histogram rows matching ``condition``."""
    value = when(condition, col("number"))
    return [
        sum_if(condition, col("copies")).alias("kept"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def _clip_once(
    histogram: DataFrame, yearly_stats: DataFrame, sigmas: float
) -> DataFrame:
    """Run one clipping iteration on ``yearly_stats``, which holds each year's ``_count_and_range_aggs``.

    Return each year's ``total``, ``squares`` and ``outliers``, and the count and range of the remaining readings.

    To avoid overflow, values are divided by a ``unit`` near the year's largest magnitude. The unit is a
    power of two and deviations are scaled by the count, so integers stay exact and a reading exactly on
    the threshold is retained. The per-year tables are broadcast, as there are at most 10,999 years.
    """
    frequency = col("copies")
    count = col("kept")
    squared_deviation = col("square")
    exponent = zeroifnull(floor(log2(greatest(F.abs("low"), F.abs("high")))))
    scale = F.pow(lit(2), clamp(exponent, -1022, 1023))
    ranges = yearly_stats.select(
        "year", "readings", "kept", "low", "high", scale.alias("unit")
    )
    retained = histogram.join(broadcast(ranges), "year").filter(
        col("number").between(col("low"), col("high"))
    )
    scaled_value = col("number") / col("unit")
    totals = retained.groupBy("year").agg(
        F.sum(frequency * scaled_value).alias("total")
    )
    deviations = retained.join(broadcast(totals), "year").withColumn(
        "square", F.pow(count * scaled_value - col("total"), 2)
    )
    sums_of_squares = deviations.groupBy("year").agg(
        F.sum(frequency * squared_deviation).alias("squares")
    )
    is_outlier = count * squared_deviation > sigmas**2 * col("squares")
    return (
        deviations.join(broadcast(sums_of_squares), "year")
        .groupBy("year", "readings", "unit", "total", "squares")
        .agg(
            sum_if(is_outlier, frequency).alias("outliers"),
            *_count_and_range_aggs(~is_outlier),
        )
    )


def compute_clipped_yearly_mean(readings: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Compute each year's mean, dropping readings beyond ``sigmas`` standard deviations until convergence.

    The readings are scanned once to build a histogram. A year's retained values always form a single
    range, so each iteration needs only the histogram and one row per unconverged year.
    """
    if sigmas <= 1:
        raise ValueError("sigmas must exceed 1, or a year could lose all its readings")
    histogram = (
        readings.filter(is_finite(col("number")))
        .groupBy("year", "number")
        .agg(F.count("*").alias("copies"))
    )
    histogram = materialize(histogram, "histogram")

    unconverged = histogram.groupBy("year").agg(
        F.sum("copies").alias("readings"), *_count_and_range_aggs(lit(True))
    )
    converged: list[DataFrame] = []
    while not converged or not unconverged.isEmpty():
        clipped = materialize(
            _clip_once(histogram, unconverged, sigmas), "clipped-years"
        )
        converged.append(
            clipped.filter(col("outliers") == 0).withColumn(
                "rounds", lit(len(converged))
            )
        )
        unconverged = clipped.filter(col("outliers") > 0)

    count, scale = col("kept"), col("unit")
    return stack(converged).select(
        "year",
        "kept",
        (col("readings") - count).alias("removed"),
        "rounds",
        from_tenths(col("total") / count * scale).alias("avg_temp"),
        from_tenths(sqrt(col("squares") / count) / count * scale).alias("std_dev"),
    )
