"""Skew-resistant joins, top-k ranking and row numbering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from obsflow.workspace import materialize

ROWS_PER_SALT = 10_000
MAX_SALTS_PER_KEY = 50_000
MAX_SALTED_KEYS = 10_000
TOP_K_SLICES = 256
ROWS_PER_TASK = 1_000_000
KEY_BUCKETS = 4_096


def estimate_key_skew(df: DataFrame, key: Column | str) -> tuple[int, Column]:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, and a predicate for potential hot keys.

    Intended for shuffles on a high-cardinality key, where pre-aggregation only benefits hot keys.
    ``df`` is scanned eagerly and counted in a fixed number of hash buckets. All keys in a bucket are
    treated as hot if it exceeds both twice the average bucket size and a tenth of ``ROWS_PER_TASK``.
    """
    bucket = pmod(xxhash64(key), KEY_BUCKETS)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    hot_threshold = max(2 * total_rows / KEY_BUCKETS, ROWS_PER_TASK / 10)
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_buckets = sorted(
        bucket_id for bucket_id, count in bucket_counts.items() if count > hot_threshold
    )
    return max(math.ceil(total_rows / ROWS_PER_TASK), min_partitions), bucket.isin(
        hot_buckets
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join a potentially skewed ``df`` to a ``lookup_df`` with few rows per key.

    Keys with more than ``rows_per_salt`` rows are salted into buckets of about that size by hashing
    ``salt_cols``, and their lookup rows are replicated for each salt. Other keys are joined as usual.
    Only the ``MAX_SALTED_KEYS`` most frequent keys are salted, which bounds the broadcast size. No rows
    are lost: any remaining key is joined unsalted and accounts for less than 0.01% of the data.

    ``df`` is scanned twice, so it should be a stored table or directly follow a shuffle.
    """
    hot_key_counts = (
        df.groupBy(*join_keys)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_SALTED_KEYS)
    )
    required_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS_PER_KEY))
    hot_keys_df = broadcast(
        hot_key_counts.select(*join_keys, required_salts.alias("_shares"))
    )
    num_salts = coalesce("_shares", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys_df, list(join_keys), "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    salted_df = add_salt(df, pmod(xxhash64(*salt_cols), num_salts))
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in the ``place`` column.

    For ``k`` up to the window group limit threshold, Spark keeps only ``k`` rows per group and task before
    the shuffle. Above it, a partial top-k over hash buckets of each group achieves the same effect.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(df, *keys, pmod(xxhash64(*df.columns), TOP_K_SLICES))
    return select_top_k(df, *keys)


def with_row_number_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based row number per group) and ``following`` (lead of the first ``order_by`` column).

    Equivalent to ``row_number`` and ``lead``, but scales to groups of any size. Rows are evenly
    range-partitioned regardless of group boundaries, and each partition is numbered independently.
    The few groups that span partitions are then corrected using one summary row per partition.
    """
    range_cols = [*keys, *order_by]
    repartitioned_df = (
        df.repartitionByRange(*range_cols)
        if num_partitions is None
        else df.repartitionByRange(num_partitions, *range_cols)
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries_df = (
        materialized_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min(order_by[0]).alias("_first"))
        .select(
            *keys,
            "_slice",
            (F.sum("_rows").over(group_window) - col("_rows")).alias("_before"),
            lead("_first").over(group_window).alias("_after"),
        )
        .filter((col("_before") > 0) | col("_after").isNotNull())
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return materialized_df.join(boundaries_df, [*keys, "_slice"], "left").select(
        *df.columns,
        (F.row_number().over(partition_window) + zeroifnull("_before")).alias(
            "position"
        ),
        coalesce(lead(order_by[0]).over(partition_window), "_after").alias("following"),
    )
