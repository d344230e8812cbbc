"""Estimate a yearly series corrected for changes in station and month coverage.

Each monthly mean is modelled as a year effect plus a fixed effect for its station and calendar month.
The station effects, whose number grows with the network, can be eliminated from the normal equations.
This leaves one equation per year, whose coefficients are sums over stations. Tasks compute these sums,
and the system, at most 400 by 400 for any archive, is solved directly instead of by repeated scans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from obsflow.functions.validation import FIRST_YEAR, LAST_YEAR

_NUM_YEARS = LAST_YEAR - FIRST_YEAR + 1
_SUM_COLUMNS = ("overlap", "count", "total", "departure")
_RESULT_SCHEMA = (
    "year INT, station_months BIGINT, raw_c DOUBLE, adjusted_c DOUBLE, linked_from INT"
)


def _build_normal_equations(means: DataFrame) -> DataFrame:
    """Compute ``overlap`` for each pair of years sharing a record, plus per-year sums where ``year == other``."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = np.zeros((_NUM_YEARS, _NUM_YEARS))
        year_sums = np.zeros((3, _NUM_YEARS))
        for batch in batches:
            sizes = batch["years"].value_lengths().to_numpy()
            record_index = np.repeat(np.arange(len(sizes)), sizes)
            year = batch["years"].flatten().to_numpy() - FIRST_YEAR
            values = batch["means"].flatten().to_numpy()
            indicator = np.zeros((len(sizes), _NUM_YEARS))
            indicator[record_index, year] = 1
            overlap += indicator.T @ (indicator / sizes[:, None])
            departure = (
                values - (np.bincount(record_index, values) / sizes)[record_index]
            )
            year_sums += [
                np.bincount(year, weights, _NUM_YEARS)
                for weights in (None, values, departure)
            ]
        year, other = overlap.nonzero()
        columns = [
            year + FIRST_YEAR,
            other + FIRST_YEAR,
            overlap[year, other],
            *(year_sums[:, year] * (year == other)),
        ]
        yield pa.record_batch(columns, names=["year", "other", *_SUM_COLUMNS])

    records = means.groupBy("station_id", "month").agg(
        collect_list(struct("year", "mean_c")).alias("record")
    )
    return (
        records.select(
            col("record.year").alias("years"), col("record.mean_c").alias("means")
        )
        .mapInArrow(
            accumulate,
            "year BIGINT, other BIGINT, "
            + ", ".join(f"{name} DOUBLE" for name in _SUM_COLUMNS),
        )
        .groupBy("year", "other")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )


def compute_station_adjusted_series(means: DataFrame) -> DataFrame:
    """Compute the raw and station-adjusted mean for each year in ``compute_monthly_means`` output.

    Only years connected by shared records are comparable. Within each connected component, the adjusted
    means are constrained to have the same average as the raw means; ``linked_from`` is its first year.
    """

    def solve(equations: pd.DataFrame) -> pd.DataFrame:
        overlap = (
            equations.pivot(index="year", columns="other", values="overlap")
            .fillna(0)
            .to_numpy()
        )
        diagonal = equations[equations["year"] == equations["other"]].sort_values(
            "year"
        )
        years, count, total, departure = (
            diagonal[name].to_numpy()
            for name in ("year", "count", "total", "departure")
        )

        connected = overlap > 0
        while ((expanded := connected @ connected) != connected).any():
            connected = expanded
        # The equations determine only differences within a component; constraining its mean makes the solution unique.
        component_avg = connected / connected.sum(axis=1, keepdims=True)
        raw_means = total / count
        year_effects = np.linalg.solve(
            np.diag(count) - overlap + component_avg,
            departure + component_avg @ raw_means,
        )
        return pd.DataFrame(
            {
                "year": years,
                "station_months": count.astype("int64"),
                "raw_c": raw_means,
                "adjusted_c": year_effects,
                "linked_from": years[connected.argmax(axis=1)],
            }
        )

    return _build_normal_equations(means).groupBy().applyInPandas(solve, _RESULT_SCHEMA)
