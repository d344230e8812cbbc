"""Empirical orthogonal functions (EOFs): the spatial patterns that explain most variance in monthly anomalies.

Spark aggregates the observations to one row of grid cells per month and computes the Gram matrix of the
cells. The patterns are its eigenvectors, so only that matrix is collected to the driver. At five-degree
resolution it has at most 2,592 rows and columns, regardless of the number of stations and months.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import Vectors
from pyspark.mllib.linalg.distributed import IndexedRowMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    monotonically_increasing_id,
    radians,
    sqrt,
    struct,
)

from obsflow.operators.climatology import CELL_DEGREES, assign_grid_cells
from obsflow.workspace import materialize

PATTERN_SCHEMA = (
    "pattern INT, south INT, west INT, loading DOUBLE, variance_share DOUBLE"
)

# Singular values below this fraction of the largest, or below this many degrees Celsius, are rounding error.
_NEGLIGIBLE_SHARE, _NEGLIGIBLE_C = 1e-6, 1e-9


def _gram_matrix(entries: DataFrame, cells: list[tuple[int, int]]) -> np.ndarray:
    """Compute the Gram matrix: for each pair of ``cells``, the dot product of their monthly entries."""
    cell_to_index = {cell: index for index, cell in enumerate(cells)}
    months = entries.groupBy("month_start").agg(
        collect_list(struct("south", "west", "entry")).alias("entries")
    )
    rows = months.select(monotonically_increasing_id(), "entries").rdd.mapValues(
        lambda row: Vectors.sparse(
            len(cell_to_index),
            {cell_to_index[south, west]: entry for south, west, entry in row},
        )
    )
    return IndexedRowMatrix(rows, numCols=len(cells)).computeGramianMatrix().toArray()


def anomaly_patterns(
    anomalies: DataFrame,
    stations: DataFrame,
    max_patterns: int = 5,
    cell_degrees: int = CELL_DEGREES,
) -> DataFrame:
    """Return the leading EOFs of ``compute_monthly_anomalies`` output, with ``loading`` and ``variance_share``.

    Cells are identified by their southern and western edges and weighted by the square root of their area.
    Missing months count as zero anomaly. Each pattern has unit norm, and its largest-magnitude loading is positive.
    """
    edges = {"south": "latitude", "west": "longitude"}
    corner_cols = [
        (col(centre) - cell_degrees / 2).cast("int").alias(edge)
        for edge, centre in edges.items()
    ]
    entries = (
        anomalies.join(assign_grid_cells(stations, cell_degrees), "station_id")
        .groupBy("month_start", "latitude", "longitude")
        .agg((avg("anomaly_c") * sqrt(cos(radians("latitude")))).alias("entry"))
        .select("month_start", *corner_cols, "entry")
    )
    entries = materialize(entries.fillna({"entry": 0.0}), "cell-months")
    cells = sorted(map(tuple, entries.select("south", "west").distinct().collect()))
    if not cells:
        return anomalies.sparkSession.createDataFrame([], PATTERN_SCHEMA)

    gram = _gram_matrix(entries, cells)
    eigenvalues, vectors = np.linalg.eigh(gram)
    singular_values = np.sqrt(eigenvalues[::-1].clip(0))
    vectors = vectors.T[::-1]
    k = min(
        max_patterns,
        np.count_nonzero(
            singular_values > max(_NEGLIGIBLE_SHARE * singular_values[0], _NEGLIGIBLE_C)
        ),
    )
    signs = np.sign(vectors[np.arange(k), np.abs(vectors[:k]).argmax(axis=1)])
    pattern, cell = np.indices((k, len(cells))).reshape(2, -1)
    south, west = np.array(cells)[cell].T
    loading = signs[pattern] * vectors[pattern, cell]
    share = singular_values[pattern] ** 2 / gram.trace()
    columns = {
        "pattern": pattern + 1,
        "south": south,
        "west": west,
        "loading": loading,
        "variance_share": share,
    }
    return anomalies.sparkSession.createDataFrame(pa.table(columns), PATTERN_SCHEMA)
