"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from obsflow.llm import queries
from obsflow.llm.segment_search import (
    METRICS,
    VectorBlock,
    BlockSearch,
    search_top_k,
    segment_statistics,
)
from tests.llm.corpus import assert_query_matches_sql, make_df, with_conflicting_columns
from tests.support import INF, NAN, assert_rows


def brute_force_knn(
    vectors: dict[int, list], query_ids: list[int], k: int, metric: str
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {}
        for vec_id in vectors.keys() - {query_id}:
            pairs = itertools.zip_longest(
                vectors[query_id], vectors[vec_id], fillvalue=0
            )
            scores[vec_id] = sum(
                a * b if metric == "inner_product" else (a - b) ** 2 for a, b in pairs
            )
        sign = -1 if metric == "inner_product" else 1
        top_k = sorted((sign * score, vec_id) for vec_id, score in scores.items())[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, (_, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("component", ["INT", "DOUBLE"])
def test_search_matches_brute_force_with_multiple_blocks_and_invalid_rows(
    spark, metric, component
):
    rng = np.random.default_rng(1)
    samples = (
        rng.integers(-3, 4, (300, 21))
        * rng.integers(1, 4, (300, 1))
        * (1 if component == "INT" else 0.25)
    )
    vectors = dict(
        enumerate(
            [
                *samples.tolist(),
                *[samples[0].tolist()] * 150,
                [0] * 21,
                [],
                [1, 2],
                [9] * 30,
            ],
            -10,
        )
    )
    invalid_rows = [(1_000, None), (1_001, [1, None]), (None, [9] * 21)]
    invalid_rows += (
        [(1_002, [NAN]), (1_003, [1, -INF])] if component == "DOUBLE" else []
    )
    records = [*vectors.items(), *list(vectors.items())[:20], *invalid_rows]
    df = with_conflicting_columns(
        make_df(spark, records, f"vec_id BIGINT, embedding ARRAY<{component}>")
    )
    result_df = search_top_k(
        df.filter("vec_id % 10 = 0 OR vec_id > 440"),
        df,
        4,
        metric,
        block_rows=(20, 100),
    )
    assert_rows(
        result_df,
        brute_force_knn(
            vectors, [i for i in vectors if i % 10 == 0 or i > 440], 4, metric
        ),
    )


def test_lower_bounds_tighten_with_more_segments_and_never_exceed_distance():
    left, right = np.random.default_rng(2).normal(size=(2, 500, 64))
    bounds = [
        np.square(segment_statistics(left, n) - segment_statistics(right, n)).sum(
            axis=1
        )
        for n in (1, 4, 16, 64)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert np.allclose(bounds[-1], np.square(left - right).sum(axis=1))


@pytest.mark.parametrize("by_distance", [False, True])
def test_prunes_most_pairs_of_clustered_vectors(by_distance):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 64))[rng.integers(40, size=8_000)] + rng.normal(
        0, 0.05, (8_000, 64)
    )
    blocks = [
        VectorBlock.of(np.arange(count), vectors[:count], (64, 16, 4))
        for count in (50, 8_000)
    ]
    search = BlockSearch(*blocks, by_distance, exclude_self=False)
    _, ids, _ = search.best(3)
    scores = vectors[:50] @ vectors.T - by_distance * np.square(vectors).sum(axis=1) / 2
    assert ids.tolist() == np.argsort(-scores)[:, :3].ravel().tolist()
    assert search.scored_pairs < 0.15 * 50 * 8_000


def test_large_components_give_exact_scores_clamped_to_int64(spark, tmp_path):
    records = [
        (0, [2.0**30, 0.0]),
        (1, [1.0, 5.0]),
        (2, [2.0**30, 0.0]),
        (3, [-3e38, 0.0]),
        (4, [NAN, 1.0]),
    ]
    make_df(spark, records, "vec_id BIGINT, embedding ARRAY<FLOAT>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**46), (0, 3, 3, 1 - 2**63)]
    assert_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "records", [[], [(1, [1])]], ids=["no vectors", "only the query"]
)
def test_returns_no_rows_without_candidates(spark, records):
    df = make_df(spark, records, "vec_id BIGINT, embedding ARRAY<INT>")
    assert not search_top_k(df, df, 5).collect()


def test_query_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, sample_data / "sf0.1", "nearest_embeddings")
