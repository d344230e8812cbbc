"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from obsflow.llm import queries
from obsflow.llm.mixing import (
    apply_mix,
    cyclic_weights,
    compute_document_stats,
    mix_sources,
)
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import NAN, assert_rows, sorted_rows

SIZED_DOC_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT, quality DOUBLE"
WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = make_df(
        spark,
        [(name,) for name in ("b", None, "𝔸", "B", "\uffff", "", "b")],
        "source STRING",
    )
    expected = [
        ("", 1.0),
        ("B", 2.0),
        ("b", 3.0),
        ("\uffff", 1.0),
        ("𝔸", 2.0),
        (None, 3.0),
    ]
    assert_rows(cyclic_weights(sources, (1, 2, 3)), expected)


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    """With a budget of 1000, source a is capped at 30, then b at 270. The remaining 700 is split 1:3."""
    counts = {"a": 1, "b": 9, "c": 50, None: 39, "unweighted": 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_df(
        spark,
        [(doc_id, source, 10, 1.0) for doc_id, source in enumerate(sources)],
        SIZED_DOC_SCHEMA,
    )
    mix = mix_sources(
        docs,
        make_df(
            spark,
            [("a", 4.0), ("b", 2.0), ("c", 1.0), (None, 3.0), ("absent", 9.0)],
            WEIGHT_SCHEMA,
        ),
    )
    summary = mix.groupBy("source", "target").agg(
        F.sum("copies"), F.min("copies"), F.max("copies")
    )
    expected = [
        ("a", 30.0, 3, 3, 3),
        ("b", 270.0, 27, 3, 3),
        ("c", 175.0, 17, 0, 1),
        (None, 525.0, 52, 1, 2),
    ]
    assert_rows(summary, [*expected, ("unweighted", 0.0, 0, 0, 0)])


def test_weighted_sampling_matches_sorted_scan_and_favours_high_quality(spark):
    docs = make_df(
        spark,
        [(doc_id, "hot", doc_id % 97, 1 + doc_id % 2 * 3) for doc_id in range(20_000)],
        SIZED_DOC_SCHEMA,
    )
    weights = make_df(spark, [("hot", 1.0)], WEIGHT_SCHEMA)
    budget = 50_000
    hashed_rows = sorted_rows(
        docs.select("doc_id", "size", "quality", xxhash64("doc_id", lit(0)))
    )
    keyed_rows = [
        (-math.log(id_hash % 2**64 / 2**64) / quality, doc_id, size)
        for doc_id, size, quality, id_hash in hashed_rows
    ]
    expected, cumulative_size = [], 0
    for _, doc_id, size in sorted(keyed_rows):
        expected += [(doc_id,)] if cumulative_size + size / 2 < budget else []
        cumulative_size += size

    for input_df in (docs, docs.repartition(7)):
        assert_rows(
            mix_sources(input_df, weights, budget).where("copies = 1").select("doc_id"),
            expected,
        )
    assert sum(doc_id % 2 for (doc_id,) in expected) / len(expected) == pytest.approx(
        0.8, abs=0.04
    )


def test_handles_invalid_sizes_qualities_and_ids(spark):
    records = [
        (1, "a", None, 1.0),
        (2, "a", -5, NAN),
        (3, "a", 4, None),
        (3, "a", 4, None),
        (4, "a", 6, -1.0),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*records, (None, "a", 50, 1.0), (5, "blank", 0, 1.0)],
            SIZED_DOC_SCHEMA,
        )
    )
    mix = mix_sources(
        docs,
        make_df(spark, [("a", 1.0), ("a", None), ("blank", 1.0)], WEIGHT_SCHEMA),
        budget=20,
    )
    expected = [
        (doc_id, "a", size, 10, 20.0, 2) for doc_id, size in enumerate((0, 0, 4, 6), 1)
    ]
    assert_rows(mix, [*expected, (5, "blank", 0, 0, 0.0, 0)])
    mixed_df = apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df.select("doc_id"), [(1,), (2,), (3,), (4,)] * 2)


def test_document_stats_cover_full_text(spark):
    records = [
        (1, None, None),
        (2, " \t", "s"),
        (3, "one\xa0word two.\nthree###", "s"),
        (4, "w " * 10**6, "s"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, records * 2, "doc_id BIGINT, text STRING, source STRING")
    )
    expected = [
        (1, None, 0, 0.5),
        (2, "s", 0, 0.5),
        (3, "s", 3, 0.6),
        (4, "s", 10**6, 1 - 1e-6),
    ]
    assert_rows(compute_document_stats(docs), expected)


def test_empty_input(spark):
    stats_df = compute_document_stats(
        make_df(spark, [], "doc_id BIGINT, text STRING, source STRING")
    )
    assert mix_sources(stats_df, cyclic_weights(stats_df, (1, 2))).isEmpty()


def test_each_source_is_within_half_a_document_of_target_on_sample_data(
    spark, sample_data
):
    mix = queries.source_mix(spark, str(sample_data / "sf0.01")).toPandas()
    sources = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["largest"] / 2
    ).all()
    assert (mix["taken"] <= 3 * mix["size"]).all()
