"""Approximate quantiles and distinct counts with known error, using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from obsflow.functions.dates import decade

TAIL_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# 2**15 registers give a standard error of about 0.6 percent in 16 KiB.
HLL_PRECISION = 15


def approx_yearly_quantiles(
    observations: DataFrame,
    quantiles: Mapping[str, float] = TAIL_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate unscaled quantiles per element and year.

    Each estimate is an observed value within ``rank_error`` of the target rank.
    """
    estimates = percentile_approx(
        "data_value", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return observations.groupBy("element", F.year("obs_date").alias("year")).agg(
        count("*").alias("observations"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def build_yearly_station_sketches(
    observations: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Count observations and build HyperLogLog sketches of stations and station-days for each year."""
    return observations.groupBy(F.year("obs_date").alias("year")).agg(
        count("*").alias("observations"),
        hll_sketch_agg("station_id", precision).alias("station_sketch"),
        hll_sketch_agg(xxhash64("station_id", "obs_date"), precision).alias(
            "station_day_sketch"
        ),
    )


def estimate_station_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-days per year, per decade and overall by merging yearly sketches."""
    year = col("year")
    start_years = {"year": year, "decade": decade(year), "all": lit(0)}
    periods = [
        struct(lit(level).alias("level"), start.alias("start_year"))
        for level, start in start_years.items()
    ]

    def estimate_distinct(sketch_column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_column))

    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("level", "start_year")
        .agg(
            F.sum("observations").alias("observations"),
            estimate_distinct("station_sketch").alias("stations"),
            estimate_distinct("station_day_sketch").alias("station_days"),
        )
    )
