"""Predict the probability that a maximum temperature is flagged, using historical quality flags.

A *case* is a distinct station, date and value. Its features compare the value with the station's other
values, flagged or not. Flags are used only as labels, so unlabelled data is scored the same way.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    lit,
    size,
    sort_array,
    zeroifnull,
)

from obsflow.functions.daily import streak_position, in_streak_of, value_at_day_offset
from obsflow.functions.numeric import clamp, median_of_sorted
from obsflow.functions.parsing import from_tenths
from obsflow.functions.validation import OBSERVATION_KEY
from obsflow.models import learning
from obsflow.operators.observations import (
    TMIN,
    max_for_element,
    parse_valid_observations,
)
from obsflow.operators.readings import TMAX
from obsflow.operators.screening import PLAUSIBLE_RANGE_TENTHS
from obsflow.workspace import materialize

CASE_COLUMNS = ("station_id", "obs_date", "data_value", "flagged")

_SURROUNDING_DAYS = (-3, -2, -1, 1, 2, 3)
_DEVIATION_RAMPS_C = ((4, 8), (8, 12), (12, 16), (16, 24), (24, 60))
_RUN_LENGTHS = (2, 3, 5)


def _build_station_days(observations: DataFrame) -> DataFrame:
    """Return the values, repeated-value streaks and surrounding-day median for each station-day with a TMAX."""
    surrounding_tmax = array(
        *(value_at_day_offset("tmax", offset) for offset in _SURROUNDING_DAYS)
    )
    return (
        observations.groupBy("station_id", "obs_date")
        .agg(
            max_for_element(TMAX).alias("tmax"),
            max_for_element(TMIN).alias("tmin"),
            count_if(col("element") == TMAX).alias("tmax_values"),
        )
        .filter(col("tmax").isNotNull())
        .withColumns(
            {
                "around": surrounding_tmax,
                "unchanged": col("tmax") == value_at_day_offset("tmax", -1),
            }
        )
        .withColumn("around", sort_array(array_compact("around")))
        .withColumn("usual", median_of_sorted(col("around"), size("around")))
        .drop("around")
        .withColumn("equal_days", streak_position(col("unchanged")))
        .withColumns(
            {
                f"run_of_{days}": in_streak_of(days, "equal_days")
                for days in _RUN_LENGTHS
            }
        )
    )


def _features() -> dict[str, Column]:
    value = col("data_value")
    deviation = from_tenths(F.abs(value - col("usual")))
    features = {
        "below_tmin": value < col("tmin"),
        "implausible": ~value.between(*PLAUSIBLE_RANGE_TENTHS),
        "conflicting": col("tmax_values") > 1,
        **{f"run_of_{days}": col(f"run_of_{days}") for days in _RUN_LENGTHS},
        **{
            f"off_by_{low}": clamp((deviation - low) / (high - low), 0, 1)
            for low, high in _DEVIATION_RAMPS_C
        },
    }
    return {
        name: zeroifnull(feature.cast("double")) for name, feature in features.items()
    }


def flag_cases(lines: DataFrame) -> DataFrame:
    """Build ``CASE_COLUMNS`` and the features from raw lines. A case is ``flagged`` if any of its lines is."""
    observations = (
        parse_valid_observations(lines, (TMAX, TMIN))
        .groupBy(*OBSERVATION_KEY, "data_value")
        .agg(bool_or(col("q_flag").isNotNull()).alias("flagged"))
    )
    observations = materialize(observations, "distinct-reports")
    cases = observations.filter(col("element") == TMAX).join(
        _build_station_days(observations), ["station_id", "obs_date"]
    )
    return cases.select(
        *CASE_COLUMNS, *(feature.alias(name) for name, feature in _features().items())
    )


def train_flag_model(cases: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression. Unlike a tree model, it does no sampling that could depend on partitioning.

    The features have low cardinality, so identical cases are pre-aggregated. The optimizer then iterates
    over a weighted table of under 100,000 rows for any archive. Sorting it makes training deterministic.
    """
    case_counts = cases.groupBy(
        col("flagged").cast("double").alias("label"), *_features()
    ).count()
    sorted_counts = case_counts.repartition(1).sortWithinPartitions(
        *case_counts.columns
    )
    regression = LogisticRegression(family="binomial", weightCol="count", regParam=1e-4)
    return learning.fit(
        materialize(sorted_counts, "counted-cases"), _features(), regression
    )


def score_cases(cases: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``CASE_COLUMNS`` with the flag probability as ``score``, or 0.5 if ``model`` is ``None``."""
    if model is None:
        return cases.select(*CASE_COLUMNS, lit(0.5).alias("score"))
    return model.transform(cases).select(
        *CASE_COLUMNS, vector_to_array("probability")[1].alias("score")
    )
