"""Random samples and bootstrap intervals of the yearly mean.

All randomness is derived from the seed and the row keys, so results are deterministic regardless of
input order, partitioning and task retries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    lit,
    percentile,
    pmod,
    stddev_samp,
    xxhash64,
)

from obsflow.functions.parsing import from_tenths
from obsflow.operators.observations import unpack_days
from obsflow.operators.skew import get_top_k_per_group
from obsflow.workspace import materialize

STATIONS_PER_BLOCK = 4_000


def sample_days(months: DataFrame, per_year: int = 500, seed: int = 0) -> DataFrame:
    """Sample station-days from each year of ``pack_tmax_months`` output, uniformly and without replacement.

    Each row includes its year's population size as ``days``, from which its sampling weight can be derived.
    """
    days = unpack_days(months).withColumn("year", F.year("month_start"))
    sort_keys = [
        xxhash64(lit(seed), "station_id", "obs_date"),
        "station_id",
        "obs_date",
    ]
    population_sizes = days.groupBy("year").agg(F.count("*").alias("days"))
    return (
        get_top_k_per_group(days, ["year"], sort_keys, per_year)
        .join(population_sizes, "year")
        .select(
            "year",
            "days",
            "station_id",
            "obs_date",
            from_tenths(col("data_value")).alias("temp_c"),
        )
    )


def compute_sample_means(sample: DataFrame) -> DataFrame:
    """Compute the sample size and mean temperature per year from ``sample_days`` output."""
    return sample.groupBy("year", "days").agg(
        F.count("*").alias("sampled"), avg("temp_c").alias("avg_temp")
    )


def _compute_replicate_means(
    station_blocks: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Compute the ``mean`` for each year and bootstrap replicate.

    Resampling a year's n stations takes two stages: allocate the n draws to blocks of stations, then
    sample stations within each block. Both stages are multinomial, so the resampling is exact,
    yet no task holds more than a block, and the shuffle does not grow with the replicates.
    """

    def allocate_draws(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        sizes = blocks["count"].to_numpy()
        rng = np.random.default_rng([seed, blocks["year"].iat[0], 0])
        draws = rng.multinomial(sizes.sum(), sizes / sizes.sum(), replicates)
        return blocks[["year", "block"]].assign(draws=list(draws.T))

    def resample_block(
        key: tuple, stations: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        year, block = key
        totals = stations.sort_values("station_id")[["days", "tenths"]].to_numpy()
        rng = np.random.default_rng([seed, year, block + 1])
        sums = [
            totals[rng.integers(len(totals), size=count)].sum(axis=0)
            for count in allocation["draws"].iat[0]
        ]
        return pd.DataFrame(sums, columns=["days", "tenths"]).assign(
            year=year, replicate=range(replicates)
        )

    sizes = station_blocks.groupBy("year", "block").count()
    allocation = sizes.groupBy("year").applyInPandas(
        allocate_draws, "year INT, block BIGINT, draws ARRAY<BIGINT>"
    )
    return (
        station_blocks.groupBy("year", "block")
        .cogroup(allocation.groupBy("year", "block"))
        .applyInPandas(
            resample_block, "year INT, replicate INT, days BIGINT, tenths BIGINT"
        )
        .groupBy("year", "replicate")
        .agg(from_tenths(F.sum("tenths") / F.sum("days")).alias("mean"))
    )


def bootstrap_yearly_interval(
    station_years: DataFrame,
    replicates: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
    stations_per_block: int = STATIONS_PER_BLOCK,
) -> DataFrame:
    """Compute each year's mean, standard error and percentile interval from ``compute_station_year_totals`` output.

    Whole stations are resampled (a cluster bootstrap), because a station's days are strongly correlated.
    """
    station_years = materialize(station_years, "station-years")
    yearly_stats = station_years.groupBy("year").agg(
        F.count("*").alias("stations"),
        from_tenths(F.sum("tenths") / F.sum("days")).alias("avg_temp"),
    )
    # Valid dates span 400 years, which bounds the broadcast size.
    block_counts = broadcast(
        yearly_stats.select(
            "year", ceil(col("stations") / stations_per_block).alias("blocks")
        )
    )
    station_blocks = station_years.join(block_counts, "year").withColumn(
        "block", pmod(xxhash64("station_id"), "blocks")
    )

    tail_probability = (1 - confidence) / 2
    intervals = (
        _compute_replicate_means(station_blocks, replicates, seed)
        .groupBy("year")
        .agg(
            # Round off floating-point differences caused by the merge order of partial aggregates.
            F.round(stddev_samp("mean"), 10).alias("std_error"),
            percentile("mean", tail_probability).alias("low_c"),
            percentile("mean", 1 - tail_probability).alias("high_c"),
        )
    )
    return yearly_stats.join(intervals, "year")
