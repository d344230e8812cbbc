"""Tests for hyperdimensional language identification: encoding, accuracy and edge cases."""

from __future__ import annotations

import random
import string
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from obsflow.llm import queries
from obsflow.llm.language import (
    NgramEncoder,
    fit_languages,
    identify_languages,
    keep_languages,
)
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_rows, sorted_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic training sentences.
TRAINING_DOCS = [
    (
        1,
        "the weather is nice and the children are playing in the garden with their friends",
        "en",
    ),
    (
        2,
        "das wetter ist schön und die kinder spielen mit ihren freunden in dem garten",
        "de",
    ),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (4, "a text without a label teaches nothing", None),
    (5, None, "null"),
    (6, "12 34", "digits"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_languages(
        with_conflicting_columns(make_df(spark, TRAINING_DOCS, SCHEMA))
    )


def test_profile_is_sum_of_bound_and_rotated_letter_vectors():
    encoder = NgramEncoder(dimensions=256)
    normalized = "\0abab\0äbababab\0"

    def encode_letter(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            1 - 2 * encoder.letter_vectors(np.array([ord(letter)]))[0].astype(int),
            shift,
        )

    counts = Counter(zip(normalized, normalized[1:], normalized[2:]))
    expected = sum(
        round(n**0.5) * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), n in counts.items()
    )
    profiles = encoder.profiles(
        [b"before", "Abab, 12 \1Äbababab!".encode(), b"", b"after"]
    )
    assert (profiles[1] == expected).all() and not profiles[2].any()


def test_batched_profiles_match_individual_profiles_for_large_alphabet():
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FA0, (300, 200))
    encoder = NgramEncoder(dimensions=64)
    texts = ["".join(map(chr, row)).encode() for row in code_points]
    individual_profiles = np.vstack([encoder.profiles([text]) for text in texts])
    assert (encoder.profiles(texts) == individual_profiles).all()
    assert (
        encoder.profiles(texts, np.ones((1, 300), np.float32))
        == individual_profiles.sum(axis=0)
    ).all()


def test_labels_every_row_with_language_or_undetermined(spark, profiles):
    records = [
        (1, "The friends are in the garden.", "en"),
        (1, "The friends are in the garden.", "en"),
        (None, "DIE KINDER UND IHRE FREUNDE", "de"),
        (3, "42 " * 700_000 + "дети играют", "ru"),
        (4, None, "und"),
        (5, "", "und"),
        (6, "12 + ½ = …", "und"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(make_df(spark, records, SCHEMA)), profiles
    )
    assert profiles.languages == ("de", "en", "ru")
    assert_rows(
        predictions.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in records],
    )
    assert all(
        score == 0 if lang == "und" else 0.3 < score <= 1
        for lang, score in sorted_rows(predictions.select("lang", "score"))
    )


def test_keep_languages_drops_texts_outside_target_languages(spark, profiles):
    records = [
        (1, "the children", None),
        (2, "die kinder", "en"),
        (3, "ο καιρός είναι καλός", "en"),
        (4, None, "en"),
    ]
    docs = with_conflicting_columns(make_df(spark, records, SCHEMA))
    assert_rows(keep_languages(docs, profiles), docs.where("doc_id < 3"))
    assert_rows(keep_languages(docs, profiles, ["de"]).select("doc_id"), [(2,)])


def test_drops_long_gibberish_and_keeps_short_clean_texts(spark, sample_data):
    # Synthetic random-letter and single-word texts. The gibberish has a language label, as it would in crawled data.
    rng = random.Random(3)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(20_000)
    ]
    noise_rows = [
        (-count, " ".join(words[:count]), "en") for count in (50, 300, 1_000, 20_000)
    ] + [(-1, "Да.", None)]
    short_rows = [(-2, "Von.", None), (-3, "Avec.", None), (-4, "A.", None)]
    sample_df = spark.read.parquet(
        str(sample_data / "sf0.01/documents.parquet")
    ).select("doc_id", "text", "lang")
    clean_df = sample_df.where(sample_df["text"].rlike(r"\p{L}")).union(
        make_df(spark, short_rows, SCHEMA)
    )
    docs = clean_df.union(make_df(spark, noise_rows, SCHEMA))
    assert_rows(
        keep_languages(docs, fit_languages(docs)).select("doc_id"),
        clean_df.select("doc_id"),
    )


def test_fit_is_independent_of_partitioning(spark, profiles):
    assert (
        fit_languages(make_df(spark, TRAINING_DOCS, SCHEMA).repartition(4)).prototypes
        == profiles.prototypes
    ).all()


@pytest.mark.parametrize(
    ("lessons", "verdict"),
    [([], ("und", 0.0)), ([(1, "xy", "b"), (2, "xy", "a")], ("a", 1.0))],
)
def test_empty_training_set_and_tied_scores(spark, lessons, verdict):
    model = fit_languages(make_df(spark, lessons, SCHEMA))
    docs = make_df(spark, [(1, "xy", None)], SCHEMA)
    assert_rows(identify_languages(docs, model).select("lang_pred", "score"), [verdict])
    assert keep_languages(docs, model).count() == bool(lessons)
    assert identify_languages(make_df(spark, [], SCHEMA), model).isEmpty()


def test_held_out_accuracy(spark, sample_data):
    predictions = queries.language_predictions(
        spark, str(sample_data / "sf0.01")
    ).toPandas()
    held_out = predictions[predictions["held_out"]].merge(
        pd.read_parquet(sample_data / "sf0.01/documents.parquet")
    )
    assert (
        len(held_out) > 200
        and (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98
    )
    assert predictions["score"].between(0, 1).all()
