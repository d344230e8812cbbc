"""Estimate temperature return levels from Gumbel distributions fitted to monthly maxima."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    exp,
    lit,
    log,
    month,
    sequence,
    sort_array,
    transform,
    when,
    year,
)

from obsflow.functions.parsing import from_tenths
from obsflow.operators.climatology import MIN_DAYS_PER_MONTH

_BISECTION_ITERATIONS = 48


def _mean_over_excesses(term_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        "excesses", lit(0.0), lambda acc, excess: acc + term_fn(excess)
    ) / col("years")


def _mle_scale() -> Column:
    """Find the maximum likelihood estimate of the Gumbel scale by bisection.

    Solves ``mean_excess = scale + weighted_mean_excess``, with weights ``exp(-excess / scale)``. The
    right-hand side increases with the scale, and the root lies between zero and the mean excess.
    """

    def bisect_step(low: Column, iteration: Column) -> Column:
        scale = low + col("mean_excess") / F.pow(lit(2), iteration)
        numerator = _mean_over_excesses(lambda excess: excess * exp(-excess / scale))
        denominator = _mean_over_excesses(lambda excess: exp(-excess / scale))
        return when(
            scale + numerator / denominator < col("mean_excess"), scale
        ).otherwise(low)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), bisect_step
    )


def return_levels(
    daily: DataFrame,
    periods: Sequence[int] = (20, 100),
    min_days: int = MIN_DAYS_PER_MONTH,
    min_years: int = 10,
) -> DataFrame:
    """Fit maxima per station and calendar month by maximum likelihood, and compute each period's return level.

    ``daily`` has one unscaled ``data_value`` per station and date. A monthly maximum requires ``min_days``
    values, and a fit requires ``min_years`` maxima that are not all equal. There are at most 400 maxima, so
    each fit runs within one row. It uses their excess over the smallest maximum to avoid overflow.
    """
    maxima = (
        daily.groupBy("station_id", year("obs_date"), month("obs_date").alias("month"))
        .agg(count("*").alias("days"), from_tenths(F.max("data_value")).alias("peak"))
        .filter(col("days") >= min_days)
        .groupBy("station_id", "month")
        .agg(
            count("*").cast("int").alias("years"),
            F.min("peak").alias("lowest"),
            sort_array(collect_list("peak")).alias("peaks"),
        )
        .filter((col("years") >= min_years) & (array_max("peaks") > col("lowest")))
    )
    scale = col("scale_c")
    location = col("lowest") - scale * log(
        _mean_over_excesses(lambda excess: exp(-excess / scale))
    )
    levels = {
        f"level_{years}_c": col("location_c")
        - scale * math.log(-math.log1p(-1 / years))
        for years in periods
    }
    return (
        maxima.withColumn(
            "excesses", transform("peaks", lambda peak: peak - col("lowest"))
        )
        .withColumn("mean_excess", _mean_over_excesses(lambda excess: excess))
        .withColumn("scale_c", _mle_scale())
        .select("station_id", "month", "years", location.alias("location_c"), scale)
        .withColumns(levels)
    )
