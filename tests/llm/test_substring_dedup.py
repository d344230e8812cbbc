"""Tests for substring deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm.arrays import TokenizedTexts
from obsflow.llm.substring_dedup import (
    find_deepest_nodes,
    maximal_repeats,
    build_prefix_partitioner,
    remove_repeats,
    minimizer_keys,
)
from tests import support
from tests.llm.corpus import (
    assert_query_matches_sql,
    documents,
    apply_random_edits,
    make_df,
    random_words,
    split_words,
    make_dirty_documents,
)
from tests.support import assert_rows


def brute_force_substring_dedup(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    seen, result = set(), []
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed.update(range(start, start + width) if window in seen else ())
            seen.add(window)
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped_text.decode()))
    return result


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    passage = random_words(rng, 55)
    base_words = random_words(rng, 300)
    long_doc = random_words(rng, 60_000)
    word_lists = [
        random_words(rng, rng.randrange(40)) + passage + random_words(rng, 9)
        for _ in range(60)
    ]
    word_lists += [
        apply_random_edits(rng, base_words, rng.randrange(8)) for _ in range(120)
    ]
    word_lists += [random_words(rng, 400, vocabulary=2) for _ in range(10)]
    word_lists += [
        passage[:19],
        passage[:20],
        passage[:10],
        passage[10:25],
        ["la"] * 900,
        long_doc + long_doc[30_000:30_025],
    ]
    rng.shuffle(word_lists)
    joined_texts = [
        rng.choice([" ", "\n", " \t\r\n"]).join(words) for words in word_lists
    ]
    return dict(
        enumerate(
            [
                *joined_texts,
                None,
                "",
                " \n",
                "\xa0".join(passage),
                " ".join(passage).upper(),
            ],
            -50,
        )
    )


@pytest.mark.parametrize(
    ("width", "group_bytes"), [(20, 10**7), (20, 12_000), (3, 15_000), (1, 10**7)]
)
def test_remove_repeats_matches_brute_force(spark, texts, width, group_bytes):
    deduped_df = remove_repeats(
        make_dirty_documents(spark, texts), width, group_bytes=group_bytes
    )
    assert_rows(deduped_df, brute_force_substring_dedup(texts, width))


def test_repeat_extends_while_it_matches_earliest_occurrence(spark):
    texts = {
        1: "a b c d e f g",
        2: "x b c d e f y c d e",
        3: "a b z a b",
        4: "n n n n n",
    }
    expected = [(2, 1, 5, 1, 1), (2, 7, 3, 1, 2), (4, 1, 3, 4, 0), (4, 2, 3, 4, 0)]
    assert_rows(maximal_repeats(documents(spark, texts), 3), expected)


def test_repeat_spans_and_sources_for_duplicates_and_borderline_lengths(spark):
    rng = random.Random(4)
    passage, prefix, suffix = (random_words(rng, 40) for _ in range(3))
    word_lists = [
        passage,
        prefix + passage + suffix,
        prefix + passage + suffix,
        ["x", *prefix[:19], "y", *suffix[:20], "z"],
    ]
    texts = dict(enumerate([*map(" ".join, word_lists), None, "", None]))
    expected = [(1, 40, 40, 0, 0), (2, 0, 120, 1, 0), (3, 21, 20, 1, 80)]
    assert_rows(maximal_repeats(make_dirty_documents(spark, texts)), expected)


@pytest.mark.parametrize(("copies", "most_per_byte"), [(0, 1.8), (100, 3.0)])
def test_shuffle_volume_is_bounded_for_unique_and_duplicate_texts(
    spark, copies, most_per_byte
):
    jvm_context = spark.sparkContext._jsc.sc()
    rng = random.Random(5)

    def get_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    unique_texts = [" ".join(random_words(rng, 500)) for _ in range(500)]
    texts = dict(enumerate(unique_texts + unique_texts[:copies]))
    bytes_before = get_shuffle_bytes()
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            remove_repeats(documents(spark, texts)),
            brute_force_substring_dedup(texts, 20),
        )
    assert (
        0
        < get_shuffle_bytes() - bytes_before
        < most_per_byte * sum(map(len, texts.values()))
    )


@given(
    st.lists(st.lists(st.sampled_from([b"a", b"b"]), max_size=40), max_size=4),
    st.integers(1, 9),
    st.integers(0, 9),
)
@settings(deadline=None)
def test_equal_suffixes_have_equal_minimizer_keys_at_distinct_indices(
    word_lists, key_words, extra_words
):
    depth = key_words + extra_words
    keys, counts, key_indices = minimizer_keys(
        TokenizedTexts.split([b" ".join(words) for words in word_lists]),
        depth,
        key_words,
    )
    windows = [
        tuple(words[start : start + depth])
        for words in word_lists
        for start in range(len(words) - depth + 1)
    ]
    assert len(counts) == len(word_lists) and counts.sum() == len(keys)
    assert len(set(zip(windows, keys[key_indices], strict=True))) == len(set(windows))
    assert len(set(zip(windows, key_indices))) == len(windows)


def test_deepest_nodes_group_identical_paths():
    leaves, nodes = find_deepest_nodes(
        np.array(
            [
                [2, 0, 1],
                [1, 5, 5],
                [2, 0, 2],
                [1, 5, 5],
                [2, 0, 1],
                [0, 0, 1],
                [1, 5, 5],
            ]
        )
    )
    assert [leaves[nodes == node].tolist() for node in np.unique(nodes)] == [
        [1, 3, 6],
        [0, 4],
    ]


def test_partitioner_splits_skewed_first_word_by_longer_prefixes(spark):
    text = (
        " ".join(
            f"the {word}" for word in random_words(random.Random(3), 5_000)
        ).encode()
        + b" "
    )
    partitioner = build_prefix_partitioner(
        make_df(spark, [(10_000, text)], "length INT, text BINARY"),
        20,
        group_bytes=70_000,
    )
    groups = partitioner.groups(TokenizedTexts.split([text]), np.arange(10_000 - 19))
    assert groups.min() >= 0 and np.bincount(groups).max() <= 400
    assert (groups[::2] >= partitioner.buckets).all() and (
        groups[1::2] < partitioner.buckets
    ).any()


@pytest.mark.parametrize(
    "few",
    [{}, {1: None, 2: "nothing repeats here"}],
    ids=["no documents", "no repeats"],
)
def test_removes_nothing_without_repeats(spark, few):
    assert_rows(
        remove_repeats(documents(spark, few)), brute_force_substring_dedup(few, 20)
    )


def test_query_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, sample_data / "sf0.01", "repeated_passages")
