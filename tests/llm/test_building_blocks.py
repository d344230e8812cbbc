"""Tests for helpers shared by the corpus operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm import parcels
from obsflow.llm.arrays import TokenizedTexts, rolling_hashes, text_chunks
from obsflow.llm.components import connected_components
from obsflow.llm.sieve import find_candidate_positions
from obsflow.llm.tables import deduplicate_by_id, scratch_tables, materialize_table
from tests.llm.corpus import documents, make_df, random_words
from tests.support import assert_rows, sorted_rows

TEXTS = st.lists(
    st.text("ab\0é \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=60).map(str.encode), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    texts += [
        b"x" * 40 + b"a " + b"x" * 40 + b"b",
        b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa",
    ]
    words = TokenizedTexts.split(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=80), st.integers(1, 21))
@settings(deadline=None)
def test_rolling_hashes_match_only_for_equal_windows(words, width):
    hashes = rolling_hashes(TokenizedTexts.split(words).hashes(), width)
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_text_chunks_contain_each_text_once_without_splitting():
    texts = ["x" * 500, None, "", "é" * 30, "short"] * 5
    chunks = [
        chunk for _, chunk in text_chunks(pa.array(texts), max_bytes=100, max_rows=4)
    ]
    assert [text for chunk in chunks for text in chunk] == [
        (text or "").encode() for text in texts
    ]
    assert max(map(len, chunks)) <= 4


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 70_000]), st.integers(-(2**63), 2**63 - 1)),
        min_size=1,
    )
)
@settings(deadline=None)
def test_pack_and_unpack_records_round_trip(records):
    groups, values = np.array(records, np.int64).T
    packed = pa.table(
        parcels.pack_records(groups, values=values, dots=pa.repeat(b".", len(values)))
    )
    assert packed.schema.types == [
        pa.int64(),
        pa.list_(pa.int64()),
        pa.list_(pa.binary()),
    ]
    assert packed["group"].to_pylist() == sorted(set(groups))
    for index, group in enumerate(packed["group"].to_pylist()):
        unpacked, dots = parcels.unpack_records(
            packed.slice(index, 1), "values", "dots"
        )
        assert unpacked.tolist() == values[groups == group].tolist() and len(
            dots
        ) == len(unpacked)


@pytest.mark.parametrize("expected_keys", [10**3, 10**9, 10**13])
def test_candidate_positions_include_all_repeated_keys_with_few_false_positives(
    spark, expected_keys
):
    rng = random.Random(1)
    texts = {
        doc_id: ["everywhere", *random_words(rng, 25, 2_000)]
        for doc_id in range(-20, 20)
    }
    counts = dict(zip(*np.unique(list(texts.values()), return_counts=True)))
    repeated = {
        (doc_id, pos)
        for doc_id, text in texts.items()
        for pos, word in enumerate(text)
        if counts[word] > 1
    }

    def get_word_keys(chunk):
        return TokenizedTexts.split(chunk).hashes(), TokenizedTexts.split(chunk).counts

    docs = documents(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    ).repartition(5)
    rows = sorted_rows(find_candidate_positions(docs, get_word_keys, expected_keys))
    candidates = [(doc_id, pos) for doc_id, positions in rows for pos in positions]
    assert repeated <= set(candidates) and len(candidates) <= len(repeated) + 2


def test_candidate_positions_shuffle_once_by_key_and_once_by_document_at_scale(spark):
    df = find_candidate_positions(
        documents(spark, {1: "a", 2: "a"}), lambda chunk: (), expected_keys=10**13
    )
    assert (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 2
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    records = [(1, "a"), (1, "b"), (2, None), (2, None), (None, "c"), (3, "d")]
    assert_rows(
        deduplicate_by_id(make_df(spark, records, "row BIGINT, id STRING"), "row"),
        [(1, "b"), (2, None), (3, "d")],
    )


def test_materialize_table_leaves_session_config_unchanged(spark):
    conf_before = spark.conf.getAll
    df = materialize_table(spark.range(10).repartition(2), "numbers")
    assert spark.conf.getAll == conf_before
    assert df.count() == 10 and all(
        conf_before["spark.checkpoint.dir"] in path for path in df.inputFiles()
    )


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(leaf, 20_000) for leaf in range(1_000, 13_000)]
    edges = make_df(
        spark,
        [*chain, *star, (500, 500), (501, None), (503, 502), (502, 503)],
        "a BIGINT, b BIGINT",
    )
    expected = dict.fromkeys(range(301), 0) | dict.fromkeys(
        [*range(1_000, 13_000), 20_000], 1_000
    )
    expected |= {502: 502, 503: 502}
    with scratch_tables(spark, "test") as materialize:
        assert_rows(connected_components(edges, materialize), expected.items())
