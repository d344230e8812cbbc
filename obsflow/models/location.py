"""Estimate monthly maximum temperature from coordinates, elevation and season at locations without a station."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    lit,
    pmod,
    radians,
    signum,
    sin,
    when,
    zeroifnull,
)

from obsflow.functions.geo import UNKNOWN_ELEVATION, is_located
from obsflow.functions.numeric import is_finite
from obsflow.models import learning
from obsflow.operators.union import stack
from obsflow.workspace import materialize


def _features() -> dict[str, Column]:
    """Build the feature expressions.

    Temperature falls with absolute latitude and elevation. The seasonal cycle strengthens towards
    the poles and is reversed between hemispheres.
    """
    lat_scaled = col("latitude") / 90
    lon_radians = radians("longitude")
    elevation = col("elevation")
    valid_elevation = when(
        is_finite(elevation) & (elevation != UNKNOWN_ELEVATION), elevation
    )
    month_angle = 2 * math.pi * (col("month") - 0.5) / 12
    features = {
        "north": lat_scaled,
        "poleward": F.abs(lat_scaled),
        "poleward_squared": lat_scaled * lat_scaled,
        "height": zeroifnull(valid_elevation),
        "height_unknown": valid_elevation.isNull().cast("double"),
        "trend": col("year").cast("double"),
    }
    for name, trig_fn in (("cos", cos), ("sin", sin)):
        features[f"east_{name}"] = trig_fn(lon_radians)
        features[f"season_{name}"] = trig_fn(month_angle) * signum(lat_scaled)
        features[f"season_{name}_by_latitude"] = trig_fn(month_angle) * lat_scaled
    return features


def train_location_model(examples: DataFrame) -> PipelineModel | None:
    """Regress ``actual_c`` on features of ``latitude``, ``longitude``, ``elevation``, ``year`` and ``month``."""
    return learning.fit(
        examples.withColumns(_features()),
        _features(),
        learning.ridge_regression("actual_c", 0.01),
    )


def predict_at_locations(
    locations: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add ``predicted_c`` to rows with the five input columns. It is null if ``model`` is ``None``."""
    if model is None:
        return locations.withColumn("predicted_c", lit(None).cast("double"))
    predictions = model.transform(locations.withColumns(_features()))
    return predictions.select(
        *locations.columns, col("prediction").alias("predicted_c")
    )


def cross_validate_locations(
    means: DataFrame, stations: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Return out-of-fold predictions for ``compute_monthly_means`` output, with folds grouped by station."""
    located_stations = stations.filter(is_located(col("latitude"), col("longitude")))
    examples = means.join(located_stations, "station_id").select(
        "station_id",
        "year",
        "month",
        col("mean_c").alias("actual_c"),
        pmod(F.hash("station_id"), num_folds).alias("fold"),
        "latitude",
        "longitude",
        "elevation",
    )
    examples = materialize(examples, "location-examples")

    def predict_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        return predict_at_locations(
            examples.filter(in_fold), train_location_model(examples.filter(~in_fold))
        )

    return stack(map(predict_fold, range(num_folds))).drop(
        "latitude", "longitude", "elevation"
    )
