"""Forecast a station's maximum temperature for the next day.

One linear model for all stations predicts the day-over-day change from the previous day's deviation
from recent and seasonal means. Every window ends before the forecast day, so there is no target leakage.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, lit, month, unix_date, zeroifnull

from obsflow.functions.daily import value_at_day_offset
from obsflow.functions.numeric import clamp
from obsflow.functions.parsing import from_tenths
from obsflow.models import learning
from obsflow.operators.observations import unpack_days_by_station, pack_tmax_months

EXAMPLE_COLUMNS = ("station_id", "obs_date", "actual_c", "previous_c")

_LOOKBACK_DAYS = (2, 7, 30)
# A larger deviation from the recent mean is more likely bad data than weather, and reverts to the mean faster.
_WEATHER_RANGE_C = 10


def _baselines() -> dict[str, Column]:
    by_station = Window.partitionBy("station_id").orderBy("day")
    same_month = (
        Window.partitionBy("station_id", "month")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rolling = {
        f"last_{days}": avg("actual_c").over(by_station.rangeBetween(-days, -2))
        for days in _LOOKBACK_DAYS
    }
    return rolling | {"season": avg("actual_c").over(same_month)}


def _features() -> dict[str, Column]:
    features = {}
    for baseline in _baselines():
        deviation = zeroifnull(col(baseline) - col("previous_c"))
        features[f"pull_{baseline}"] = deviation
        features[f"weather_pull_{baseline}"] = clamp(
            deviation, -_WEATHER_RANGE_C, _WEATHER_RANGE_C
        )
    return features


def forecast_examples(lines: DataFrame) -> DataFrame:
    """Build ``EXAMPLE_COLUMNS`` and features from raw lines, for each daily maximum that follows an observed day."""
    return (
        unpack_days_by_station(pack_tmax_months(lines))
        .withColumns(
            {
                "actual_c": from_tenths(col("data_value")),
                "day": unix_date("obs_date"),
                "month": month("obs_date"),
            }
        )
        .withColumns(
            {"previous_c": value_at_day_offset("actual_c", -1), **_baselines()}
        )
        .filter(col("previous_c").isNotNull())
        .select(
            *EXAMPLE_COLUMNS,
            *(feature.alias(name) for name, feature in _features().items()),
        )
    )


def train_forecast_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression that predicts the day-over-day temperature change."""
    labelled = examples.withColumn("change_c", col("actual_c") - col("previous_c"))
    return learning.fit(labelled, _features(), learning.ridge_regression("change_c"))


def forecast_days(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``EXAMPLE_COLUMNS`` and ``forecast_c``. Without a model, fall back to the previous day's value."""
    predicted = (
        examples.withColumn("prediction", lit(0.0))
        if model is None
        else model.transform(examples)
    )
    return predicted.select(
        *EXAMPLE_COLUMNS, (col("previous_c") + col("prediction")).alias("forecast_c")
    )
