"""Fit and save MLlib models over named feature columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

# Models are trained on earlier years and applied from this year onwards.
SPLIT_YEAR = 2010

log = logging.getLogger(__name__)


def ridge_regression(label_col: str, reg_param: float = 0.001) -> LinearRegression:
    """Create a ridge regression using the normal equations: single-pass, deterministic and independent of row order."""
    return LinearRegression(labelCol=label_col, regParam=reg_param, solver="normal")


def fit(
    training_data: DataFrame, feature_cols: Iterable[str], estimator: Estimator
) -> PipelineModel | None:
    """Fit an estimator on the feature columns. Return ``None`` if the training data is empty."""
    if training_data.isEmpty():
        return None
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    ).fit(training_data)


def save(model: PipelineModel | None, path: str) -> None:
    """Save a model for ``PipelineModel.load``. If ``model`` is ``None``, keep any existing model at ``path``."""
    if model is None:
        log.warning(
            "There was nothing to learn from, so no model was written to %s", path
        )
    else:
        model.write().overwrite().save(path)
