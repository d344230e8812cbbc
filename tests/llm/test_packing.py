"""Tests for tokenization, the cutting-stock solver and the round trip between documents and packed sequences."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from obsflow.llm import queries
from obsflow.llm.cutting_stock import (
    solve_cutting_stock,
    knapsack_values,
    solve_lp_relaxation,
)
from obsflow.llm.packing import assemble_sequences, pack_documents
from obsflow.llm.tokens import Vocabulary
from tests.llm.corpus import documents, make_df, random_words, with_conflicting_columns
from tests.support import assert_rows, sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.default_tokenizer_file()


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    return Vocabulary.from_file(tokenizer_file).encoder()


@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [" ", "  ", "\n\n", "'s", "'RE", "12", "\x1c", "\x85", "<|endoftext|>"]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(encode, plain_ids, parts):
    assert encode("".join(parts)).tolist() == plain_ids("".join(parts))


def test_token_ids_match_reference_across_unicode_scripts(encode, plain_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 10_000):
        text = "".join(
            f"{character}'s " for character in characters[start : start + 10_000]
        )
        assert encode(text).tolist() == plain_ids(text)


def test_other_tokenizer_types_are_used_unmodified(tokenizer_file):
    path = str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
    text = "Lower  case, and word ends."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Vocabulary.from_file(path).encoder()(text).tolist() == expected


@given(st.dictionaries(st.integers(3, 12), st.floats(-0.2, 1), min_size=1, max_size=5))
@settings(deadline=None)
def test_knapsack_finds_optimal_value_for_every_capacity(price_by_length):
    lengths, prices = map(np.array, zip(*sorted(price_by_length.items())))
    patterns = [
        pattern
        for count in range(5)
        for pattern in itertools.combinations_with_replacement(price_by_length, count)
    ]
    expected = [
        max(
            sum(map(price_by_length.get, pattern))
            for pattern in patterns
            if sum(pattern) <= capacity
        )
        for capacity in range(13)
    ]
    assert np.allclose(knapsack_values(lengths, prices, 12), expected)


@pytest.mark.parametrize("median", [55, 330, 700])
def test_patterns_cover_most_tokens_across_document_lengths(median):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 0.9, 50_000).astype(int)
        % 1024
        + 1
    )
    plan = solve_cutting_stock(Counter(lengths.tolist()), 1024, max_padding=0.02)
    assert (
        sum(count * sum(pattern) for pattern, count in plan.items())
        > 0.85 * lengths.sum()
    )


def test_column_generation_reaches_textbook_optimum():
    """Chvátal's example (roll width 100) has an LP optimum of 452.25 rolls; the total-width lower bound is 415.24."""
    demand = {45: 9_700, 36: 61_000, 31: 39_500, 14: 21_100}
    assert sum(
        solve_lp_relaxation(demand, 100, max_padding=0.9, gap=0).values()
    ) == pytest.approx(45_225, abs=2)


@given(
    st.dictionaries(st.integers(1, 64), st.integers(0, 10**9)),
    st.sampled_from([0.02, 0.3]),
)
@settings(deadline=None, max_examples=40)
def test_rounded_plan_respects_piece_counts_and_max_padding(histogram, max_padding):
    used = Counter()
    for pattern, count in solve_cutting_stock(histogram, 64, max_padding).items():
        assert count > 0 and 64 * (1 - max_padding) <= sum(pattern) <= 64
        used.update({length: count * pattern.count(length) for length in pattern})
    assert used <= Counter(histogram)


def test_sequences_contain_every_input_token_exactly_once(
    spark, tokenizer_file, plain_ids
):
    rng = random.Random(7)
    texts = [" ".join(random_words(rng, rng.randrange(60))) for _ in range(400)]
    texts += [
        None,
        "",
        "héllo <|endoftext|> 𝔸",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "long text " * 30_000,
    ]
    records = [*enumerate(texts), (None, texts[0]), (3, texts[3]), (3, texts[3])]
    docs = with_conflicting_columns(
        make_df(spark, records, "doc_id BIGINT, text STRING")
    )
    pieces = pack_documents(docs, tokenizer_file, capacity=64, max_padding=0.05)
    sequences = {
        seq_id: (ids, lengths)
        for seq_id, ids, lengths in sorted_rows(
            assemble_sequences(pieces, 64, pad_id=7)
        )
    }

    packed_tokens = Counter()
    for doc_id, start, length, doc_tokens, sequence_id, offset, _ in sorted_rows(
        pieces
    ):
        ids = np.frombuffer(sequences[sequence_id][0], "<u4")[
            offset : offset + length
        ].tolist()
        packed_tokens.update(
            (doc_id, doc_tokens, *token) for token in enumerate(ids, start)
        )
    tokenized = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in records]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )

    assert sorted(sequences) == list(range(len(sequences)))
    for seq_id, (ids, lengths) in sequences.items():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            64 - sum(lengths)
        )
        assert sum(lengths) >= 61 or seq_id == len(sequences) - 1
    assert pieces.count() < 1.05 * sum(-(-len(ids) // 64) for _, ids in tokenized)
    assert_rows(
        pack_documents(
            docs.repartition(5), tokenizer_file, capacity=64, max_padding=0.05
        ),
        pieces,
    )


def test_documents_that_fit_no_pattern_are_split_instead_of_padded(
    spark, tokenizer_file
):
    pieces = pack_documents(
        documents(spark, dict.fromkeys(range(80), " a" * 39)),
        tokenizer_file,
        capacity=64,
    )
    assert_rows(
        pieces.groupBy("sequence_id").sum("length"),
        [(sequence_id, 64) for sequence_id in range(50)],
    )


def test_empty_input(spark, tokenizer_file):
    assert not assemble_sequences(
        pack_documents(documents(spark, {}), tokenizer_file)
    ).collect()


def test_query_returns_checksum_of_each_piece(spark, sample_data, plain_ids):
    texts = dict(
        sorted_rows(
            pq.read_table(
                sample_data / "sf0.001/documents.parquet", columns=["doc_id", "text"]
            )
        )
    )
    tokenized = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, str(sample_data / "sf0.001")).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(tokenized[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    total_tokens = sum(map(len, tokenized.values()))
    assert (
        sum(row.length for row in pieces)
        == total_tokens
        > 0.98 * 1024 * len({row.sequence_id for row in pieces})
    )
