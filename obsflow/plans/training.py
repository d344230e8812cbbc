"""Jobs for model training with a time-based train/test split, and for batch inference with a saved model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obsflow.models.forecast import (
    forecast_days,
    forecast_examples,
    train_forecast_model,
)
from obsflow.models.learning import SPLIT_YEAR, save
from obsflow.models.quality_flags import flag_cases, score_cases, train_flag_model
from obsflow.workspace import materialize


@dataclass(frozen=True)
class LearningTask:
    """The steps of an ML task: build examples from raw lines, fit a model, and score examples."""

    examples: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame], PipelineModel | None]
    apply: Callable[[DataFrame, PipelineModel | None], DataFrame]


QUALITY_FLAGS = LearningTask(flag_cases, train_flag_model, score_cases)
NEXT_DAY_FORECAST = LearningTask(forecast_examples, train_forecast_model, forecast_days)
TASKS = {"quality-flags": QUALITY_FLAGS, "next-day-forecast": NEXT_DAY_FORECAST}


def train_and_test(
    task: LearningTask, lines: DataFrame, model_path: str, split_year: int = SPLIT_YEAR
) -> DataFrame:
    """Train on the years before ``split_year``, save the model, and return predictions for the remaining years."""
    examples = materialize(task.examples(lines), "examples")
    is_train = col("obs_date") < date(split_year, 1, 1)
    model = task.train(examples.filter(is_train))
    save(model, model_path)
    return task.apply(examples.filter(~is_train), model)


def predict(task: LearningTask, lines: DataFrame, model_path: str) -> DataFrame:
    """Apply the model saved at ``model_path`` to all examples in ``lines``."""
    return task.apply(task.examples(lines), PipelineModel.load(model_path))
