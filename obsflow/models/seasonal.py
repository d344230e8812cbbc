"""Fit an annual temperature cycle per station by harmonic regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    hypot,
    lit,
    month,
    sin,
    sqrt,
    try_divide,
)

from obsflow.functions.dates import season_angle
from obsflow.functions.numeric import bit_mask
from obsflow.functions.parsing import from_tenths
from obsflow.operators.observations import unpack_days


def fit_seasonal_cycles(
    packed_months: DataFrame, min_calendar_months: int = 9
) -> DataFrame:
    """Fit ``level_c + cos_c cos(x) + sin_c sin(x)`` to each station in ``pack_tmax_months`` output by least squares.

    The solution needs only the means and covariances of temperature (t), cosine (c) and sine (s). These
    support partial aggregation, so all stations are fitted in one pass without collecting their daily values.
    """
    angle = season_angle(col("obs_date"))
    covariance_pairs = ("cc", "cs", "ss", "ct", "st", "tt")
    cc, cs, ss, ct, st, tt = map(col, covariance_pairs)
    cos_c = col("cos_c")
    sin_c = col("sin_c")
    determinant = cc * ss - cs * cs
    return (
        unpack_days(
            packed_months.withColumn("month_bit", bit_mask(month("month_start")))
        )
        .withColumns(
            {"t": from_tenths(col("data_value")), "c": cos(angle), "s": sin(angle)}
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("days"),
            bit_count(bit_or("month_bit")).alias("calendar_months"),
            *(avg(name).alias(f"mean_{name}") for name in "tcs"),
            *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
        )
        .filter(col("calendar_months") >= min_calendar_months)
        .withColumn("cos_c", try_divide(ct * ss - st * cs, determinant))
        .withColumn("sin_c", try_divide(st * cc - ct * cs, determinant))
        .select(
            "station_id",
            "days",
            (col("mean_t") - cos_c * col("mean_c") - sin_c * col("mean_s")).alias(
                "level_c"
            ),
            cos_c,
            sin_c,
            hypot(cos_c, sin_c).alias("amplitude_c"),
            sqrt(greatest(tt - cos_c * ct - sin_c * st, lit(0.0))).alias("rmse_c"),
        )
    )
