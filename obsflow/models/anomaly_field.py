"""Fill gaps in yearly anomaly maps, with uncertainty estimates, by kriging with a fitted covariance model.

A cell's anomaly is the sum of a global component, a regional component whose correlation decays with
distance, and a cell-specific nugget. The variance shares and the range are fitted by maximum likelihood
over all years' observed cells. The input comes from ``compute_cell_anomalies`` and is already aggregated
to the grid, so a year has at most 2,592 rows at five degrees. Years are solved in parallel tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count_if,
    greatest,
    lit,
    log,
    radians,
    sqrt,
    when,
)

from obsflow.functions.geo import EARTH_RADIUS_M
from obsflow.functions.numeric import percentage, weighted_mean
from obsflow.operators.climatology import CELL_DEGREES
from obsflow.workspace import materialize

FIELD_SCHEMA = (
    "year INT, latitude DOUBLE, longitude DOUBLE, observed BOOLEAN, anomaly_c DOUBLE, estimate_c DOUBLE, "
    "std_error_c DOUBLE"
)

# Covariance parameter grid: range, nugget share of the variance, and global share of the remainder.
RANGES_KM = (250.0, 500.0, 1000.0, 2000.0, 4000.0)
NUGGET_SHARES = (0.02, 0.1, 0.3, 0.6, 0.9)
GLOBAL_SHARES = (0.02, 0.15, 0.5)

_COVARIANCE_PARAMS = ["range_km", "own_share", "global_share"]
_Z_95 = 1.96


def _make_spatial_functions() -> (
    tuple[Callable[..., np.ndarray], Callable[..., np.ndarray]]
):
    """Return the distance and correlation functions as closures, so they are serialized with the task."""

    def chord_distances_km(cells: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
        lat, lon = (
            np.radians(cells[name].to_numpy())[:, None]
            for name in ("latitude", "longitude")
        )
        other_lat, other_lon = (
            np.radians(others[name].to_numpy()) for name in ("latitude", "longitude")
        )
        lon_term = np.cos(lat) * np.cos(other_lat) * np.sin((lon - other_lon) / 2) ** 2
        return (
            2
            * EARTH_RADIUS_M
            / 1000
            * np.sqrt(np.sin((lat - other_lat) / 2) ** 2 + lon_term)
        )

    def correlation(
        distances: np.ndarray, range_km: float, nugget_share: float, global_share: float
    ) -> np.ndarray:
        spatial_corr = global_share + (1 - global_share) * np.exp(-distances / range_km)
        return (1 - nugget_share) * spatial_corr + nugget_share * (distances == 0)

    return chord_distances_km, correlation


def _repartition_by_year(cells: DataFrame) -> DataFrame:
    """Repartition by year with an explicit partition count, because the data is small but compute-intensive."""
    return cells.repartition(cells.sparkSession.sparkContext.defaultParallelism, "year")


def fit_covariance_models(cells: DataFrame) -> DataFrame:
    """Return each parameter combination's fitted ``variance`` and ``deviance`` (lower is better) over all years."""
    chord_distances_km, correlation = _make_spatial_functions()
    param_grid = list(itertools.product(RANGES_KM, NUGGET_SHARES, GLOBAL_SHARES))

    def compute_likelihood_terms(year_cells: pd.DataFrame) -> pd.DataFrame:
        distances = chord_distances_km(year_cells, year_cells)
        values = year_cells["anomaly_c"].to_numpy()
        terms = []
        for params in param_grid:
            matrix = correlation(distances, *params)
            terms.append(
                (
                    *params,
                    len(values),
                    values @ np.linalg.solve(matrix, values),
                    np.linalg.slogdet(matrix)[1],
                )
            )
        return pd.DataFrame(terms)

    schema = ", ".join(
        f"{name} DOUBLE"
        for name in (*_COVARIANCE_PARAMS, "cells", "squares", "log_determinant")
    )
    variance = greatest(F.sum("squares") / F.sum("cells"), lit(1e-12))
    deviance = F.sum("cells") * log(variance) + F.sum("log_determinant")
    terms = (
        _repartition_by_year(cells)
        .groupBy("year")
        .applyInPandas(compute_likelihood_terms, schema)
    )
    return terms.groupBy(*_COVARIANCE_PARAMS).agg(
        variance.alias("variance"), deviance.alias("deviance")
    )


def reconstruct_field(cells: DataFrame, degrees: int = CELL_DEGREES) -> DataFrame:
    """Reconstruct the anomaly field by kriging, returning one row per grid cell for every year with data.

    ``estimate_c`` and ``std_error_c`` come from the year's *other* cells, so at an ``observed`` cell they give
    leave-one-out validation. ``anomaly_c`` is the observed value if there is one, else the estimate.
    """
    cells = materialize(cells, "cell-anomalies")
    best = (
        fit_covariance_models(cells)
        .orderBy(F.round("deviance", 6), *_COVARIANCE_PARAMS)
        .first()
    )
    chord_distances_km, correlation = _make_spatial_functions()

    def krige(year_cells: pd.DataFrame) -> pd.DataFrame:
        params = [best[name] for name in _COVARIANCE_PARAMS]
        values = year_cells["anomaly_c"].to_numpy()
        precision = np.linalg.inv(
            correlation(chord_distances_km(year_cells, year_cells), *params)
        )
        # The precision matrix diagonal gives leave-one-out estimates and variances without refitting.
        weights = precision @ values
        loo_var = 1 / precision.diagonal()
        observed = year_cells.assign(
            observed=True, estimate_c=values - weights * loo_var, unexplained=loo_var
        )

        axes = {
            "latitude": np.arange(-90, 90, degrees),
            "longitude": np.arange(-180, 180, degrees),
        }
        grid = pd.MultiIndex.from_product(
            [edges + degrees / 2 for edges in axes.values()], names=list(axes)
        )
        missing_cells = grid.difference(
            pd.MultiIndex.from_frame(year_cells[list(axes)])
        ).to_frame(index=False)
        cross_corr = correlation(chord_distances_km(missing_cells, year_cells), *params)
        filled = missing_cells.assign(
            year=year_cells["year"].iat[0],
            observed=False,
            anomaly_c=cross_corr @ weights,
            estimate_c=cross_corr @ weights,
            unexplained=1 - ((cross_corr @ precision) * cross_corr).sum(axis=1),
        )
        field = pd.concat([observed[filled.columns], filled])
        return field.assign(
            std_error_c=np.sqrt(best["variance"] * field["unexplained"])
        ).drop(columns="unexplained")

    return (
        _repartition_by_year(cells).groupBy("year").applyInPandas(krige, FIELD_SCHEMA)
    )


def field_summary(field: DataFrame) -> DataFrame:
    """Summarize ``reconstruct_field`` output by year: global means with and without filling, and holdout metrics."""
    observed = col("observed")
    anomaly = col("anomaly_c")
    area = cos(radians("latitude"))
    error = when(observed, anomaly - col("estimate_c"))
    within_band = F.abs(error) <= _Z_95 * col("std_error_c")
    return field.groupBy("year").agg(
        count_if(observed).alias("observed_cells"),
        weighted_mean(anomaly, when(observed, area)).alias("observed_mean_c"),
        weighted_mean(anomaly, area).alias("complete_mean_c"),
        sqrt(avg(when(observed, anomaly * anomaly))).alias("baseline_rmse_c"),
        sqrt(avg(error * error)).alias("held_out_rmse_c"),
        percentage(count_if(within_band), count_if(observed)).alias(
            "within_95_band_pct"
        ),
    )
