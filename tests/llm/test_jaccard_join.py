"""Tests for the PartEnum similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm.arrays import mix64
from obsflow.llm.jaccard_join import (
    _build_signature_buckets,
    _verify_pairs,
    _multi_component_buckets,
    _build_shingle_sets,
    drop_near_duplicates,
    jaccard_join,
)
from obsflow.llm.partenum import PartEnum
from obsflow.llm.tables import scratch_tables
from tests.llm.corpus import (
    assert_query_matches_sql,
    documents,
    apply_random_edits,
    random_words,
    split_words,
    make_dirty_documents,
)
from tests.support import assert_rows, sorted_rows, count_shuffled_rows
from tests.support import settings as sql_settings


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(
    texts: dict[int, str | None], threshold_pct: int, width: int
) -> tuple[list[tuple], dict]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    components, links = {doc_id: doc_id for doc_id in texts}, {}
    for a, b in itertools.combinations(sorted(texts), 2):
        intersection_size = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            links[a, b] = intersection_size / union_size
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in texts
    ], links


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    boilerplate = random_words(rng, 120)
    long_doc = random_words(rng, 40_000)
    word_lists = [long_doc, apply_random_edits(rng, long_doc, 300)]
    for size in (8, 30, 100, 200):
        base_words = random_words(rng, size)
        word_lists += [
            apply_random_edits(rng, base_words, rng.randint(1, 1 + size // 25))
            for _ in range(40)
        ]
    word_lists += itertools.accumulate(
        range(40),
        lambda prev, _: apply_random_edits(rng, prev, 3),
        initial=random_words(rng, 150),
    )
    word_lists += [
        boilerplate + random_words(rng, rng.randrange(5, 60)) for _ in range(40)
    ]
    # With 4-word shingles, the first two documents below have a Jaccard similarity of exactly 17/20.
    numbered_words = [f"n{i}" for i in range(23)]
    word_lists += [numbered_words, numbered_words[:20], numbered_words[:17]]
    rng.shuffle(word_lists)
    edge_cases = [
        None,
        "",
        " \n",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "É x",
        "é x",
        "la " * 50,
        "la " * 9,
        "la la",
        "a b",
    ]
    return dict(enumerate([*edge_cases, *map(" ".join, word_lists)], -20))


@pytest.mark.parametrize(
    ("percent", "width", "every_link"),
    [(85, 4, False), (80, 5, True), (50, 1, False), (100, 2, False)],
)
def test_components_and_links_match_brute_force(
    spark, texts, percent, width, every_link
):
    members, links = brute_force_jaccard_join(texts, percent, width)
    result = jaccard_join(
        make_dirty_documents(spark, texts), percent / 100, width, every_link=every_link
    )
    assert_rows(result.members.drop("copy_of", "n_links"), members)
    assert all(
        links[a, b] == pytest.approx(similarity)
        for a, b, similarity in sorted_rows(result.links)
    )
    if every_link:
        canonical_ids = {
            text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
        }.values()
        assert_rows(
            result.links.select("a", "b"),
            [(a, b) for a, b in links if a in canonical_ids and b in canonical_ids],
        )


@given(
    threshold=st.sampled_from(
        [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
    ),
    shape=st.sampled_from([(1, 0, 1.0), (3, 1, 1.0), (3, 1, 1.5), (5, 2, 1.0)]),
    common=st.integers(1, 400),
    lopsided=st.floats(0, 1),
    seed=st.integers(0, 2**32),
)
@settings(deadline=None, max_examples=300)
def test_sets_at_similarity_threshold_share_enough_signatures(
    threshold, shape, common, lopsided, seed
):
    union_size = int(common / threshold)
    elements = mix64(seed + np.arange(union_size))
    n_left_only = round(lopsided * (union_size - common))
    scheme = PartEnum(threshold, *shape)
    sets = [elements[: n_left_only + common], elements[n_left_only:]]
    signatures = [
        scheme.signatures(members, np.array([len(members)])).ravel() for members in sets
    ]
    for members, own_signatures, other_signatures in zip(
        sets, signatures, reversed(signatures)
    ):
        shared = np.flatnonzero(np.isin(own_signatures, other_signatures))
        assert len(shared) and scheme.may_have_partner(
            np.array([len(members)]), 0 * shared, shared
        )
        assert not scheme.may_have_partner(
            np.array([len(members)]), shared[:0], shared[:0]
        )


def test_large_near_duplicate_cluster_is_connected_with_few_links(spark):
    shared_text = " ".join(random_words(random.Random(5), 100))
    docs = documents(
        spark, {doc_id: f"{shared_text} page{doc_id}" for doc_id in range(3_000)}
    )
    result = jaccard_join(docs, every_link=False)
    assert_rows(result.members.groupBy("component_id").count(), [(0, 3_000)])
    assert result.links.count() < 5 * 3_000


def test_signature_ranking_does_not_shuffle_one_row_per_signature(spark):
    words = random_words(random.Random(7), 3_000)
    shingles_df = _build_shingle_sets(
        documents(spark, {1: " ".join(words), 2: " ".join(words[1:]), 3: "other"}), 5
    )
    with scratch_tables(spark, "buckets") as materialize:
        buckets = _build_signature_buckets(
            materialize(shingles_df), PartEnum(Fraction(4, 5)), materialize
        )
        assert {row.doc_id for row in buckets.collect()} == {1, 2}
        assert count_shuffled_rows(buckets) < 100


def test_deduplicates_identical_buckets_but_keeps_buckets_sharing_one_document(spark):
    cluster_rows = [
        (signature, doc_id) for signature in range(40) for doc_id in range(10)
    ]
    star_rows = [
        (signature, doc_id)
        for signature in range(100, 120)
        for doc_id in (signature, 999)
    ]
    buckets = spark.createDataFrame(
        cluster_rows + star_rows, "signature BIGINT, doc_id BIGINT"
    )
    components = spark.createDataFrame(
        [(0, 0), (1, 0)], "node BIGINT, component BIGINT"
    )
    with scratch_tables(spark, "buckets") as materialize:
        members = _multi_component_buckets(buckets, components, materialize).select(
            "signature", "doc_id", "outside"
        )
        assert_rows(
            members,
            [
                (*row, row[1] not in (0, 1, 999))
                for row in cluster_rows[:10] + star_rows
            ],
        )


def test_verify_pairs_does_not_shuffle_one_shingle_set_per_pair(spark):
    words = random_words(random.Random(8), 300)
    pairs = list(itertools.combinations(range(200), 2))
    docs = documents(
        spark, {doc_id: " ".join([*words, f"page{doc_id}"]) for doc_id in range(200)}
    )
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    with scratch_tables(spark, "pairs") as materialize, sql_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        pairs_df = materialize(spark.createDataFrame(pairs, "a BIGINT, b BIGINT"))
        shingles_df = materialize(_build_shingle_sets(docs, 5))
        bytes_before = get_shuffle_bytes()
        assert_rows(
            _verify_pairs(pairs_df, shingles_df, Fraction(4, 5)),
            [(a, b, 296 / 298) for a, b in pairs],
        )
        assert 0 < get_shuffle_bytes() - bytes_before < len(pairs) * 8 * len(words) / 5


def test_returns_and_counts_all_links_by_default(spark):
    shared_text = " ".join(random_words(random.Random(5), 100))
    cluster = {doc_id: f"{shared_text} page{doc_id % 40}" for doc_id in range(43)}
    singletons = {50: "", 51: None, 52: "other"}
    result = jaccard_join(
        documents(spark, cluster | singletons | {60: "twin", 61: "twin"})
    )
    assert result.links.count() == 40 * 39 // 2
    assert_rows(result.links.select("a", "b"), itertools.combinations(range(40), 2))
    expected_counts = (
        dict.fromkeys(cluster, 42) | dict.fromkeys(singletons, 0) | {60: 1, 61: 1}
    )
    assert_rows(result.members.select("doc_id", "n_links"), expected_counts.items())


def test_drop_near_duplicates_keeps_smallest_id_and_preserves_columns(spark):
    words = random_words(random.Random(6), 200)
    docs = make_dirty_documents(
        spark, {5: " ".join(words), 3: " ".join(words[1:]), 4: "other", 1: None, 2: ""}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id"), [(1,), (2,), (3,), (4,)])


def test_empty_input(spark):
    result = jaccard_join(documents(spark, {}))
    assert result.members.isEmpty() and result.links.isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, sample_data / "sf0.01", "similar_documents")
