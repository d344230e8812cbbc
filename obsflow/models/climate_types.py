"""Cluster stations into climate types by their annual cycle of maximum temperature."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, when

from obsflow.functions.geo import norm
from obsflow.functions.parsing import from_tenths
from obsflow.models import learning
from obsflow.operators.observations import unpack_days
from obsflow.workspace import materialize

PROFILE_COLUMNS = {f"month_{month}": month for month in range(1, 13)}


def station_profiles(months: DataFrame) -> DataFrame:
    """Average ``pack_tmax_months`` output by station and calendar month, dropping stations without all twelve."""
    means = (
        from_tenths(avg(when(col("month") == month, col("data_value")))).alias(name)
        for name, month in PROFILE_COLUMNS.items()
    )
    return (
        unpack_days(months.withColumn("month", F.month("month_start")))
        .groupBy("station_id")
        .agg(*means)
        .dropna()
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each station's ``mean_c``, k-means ``cluster`` and ``distance`` to the cluster centroid."""
    profiles = materialize(profiles, "station-profiles")
    # K-means fails if k exceeds the number of distinct points.
    num_clusters = (
        profiles.select(*PROFILE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters > 1:
        # Every iteration lowers the cost, so k-means always converges and needs no iteration limit.
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=2**31 - 1, predictionCol="cluster"
        )
        assigned = learning.fit(profiles, PROFILE_COLUMNS, k_means).transform(profiles)
    else:
        assigned = profiles.withColumn("cluster", lit(0))
    # Small enough to broadcast: one row per cluster.
    centres = broadcast(
        assigned.groupBy("cluster").agg(
            *(avg(name).alias(f"centre_{name}") for name in PROFILE_COLUMNS)
        )
    )
    return assigned.join(centres, "cluster").select(
        "station_id",
        (sum(map(col, PROFILE_COLUMNS)) / len(PROFILE_COLUMNS)).alias("mean_c"),
        "cluster",
        norm(*(col(name) - col(f"centre_{name}") for name in PROFILE_COLUMNS)).alias(
            "distance"
        ),
    )
