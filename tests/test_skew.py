"""Tests that skew-handling operators match their standard equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, spark_partition_id, when

from obsflow.operators import skew
from obsflow.operators.skew import (
    salted_join,
    with_row_number_and_lead,
    get_top_k_per_group,
)
from tests.support import assert_rows, sorted_rows, settings

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 20, col("id") % 40)
    return spark.range(4_000).select(
        "id", key.alias("key"), (col("id") * 7919 % 50).alias("time")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_salted_keys", [2, 100])
def test_salted_join_matches_unsalted_join(
    spark, skewed, monkeypatch, how, max_salted_keys
):
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", max_salted_keys)
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS found")
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = salted_join(
            skewed, lookup_df, ["key"], ["id"], how, rows_per_salt=25
        )
        assert_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = salted_join(
            skewed, spark.range(1).toDF("key"), ["key"], ["id"], rows_per_salt=25
        )
        rows_per_partition = [
            count
            for _, count in sorted_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(rows_per_partition) == 2_000
    assert max(rows_per_partition) < 1_000


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_per_group_matches_window_function(skewed, k):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    expected_df = skewed.withColumn("place", row_number).filter(col("place") <= k)
    assert_rows(get_top_k_per_group(skewed, ["key"], ["time", "id"], k), expected_df)


@pytest.mark.parametrize("slices", [None, 23])
def test_row_number_and_lead_match_window_functions(skewed, slices):
    non_null_df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = non_null_df.select(
        "*", F.row_number().over(window), lead("time").over(window)
    )
    assert_rows(
        with_row_number_and_lead(non_null_df, ["key"], ["time", "id"], slices),
        expected_df,
    )
