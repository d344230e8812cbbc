"""Tests for toxicity feature extraction, training and scoring. The toxic words are invented."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from obsflow.llm import queries
from obsflow.llm.toxic_features import FEATURES, Lexicon, WordIndex, dense_features
from obsflow.llm.toxic_lexicon import FOLDS, learn_lexicon
from obsflow.llm.toxicity import fit_toxicity
from tests.llm.corpus import documents, make_df, make_dirty_documents
from tests.support import assert_rows, sorted_rows

TOXIC_WORDS = ("zorbit", "quaxel", "blivet")
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_text(rng: random.Random, num_toxic_words: int = 0) -> str:
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 4)))
        for _ in range(rng.randint(20, 80))
    ]
    words += rng.choices(TOXIC_WORDS, k=num_toxic_words)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(8)
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(400)}
    return {
        doc_id: generate_text(rng, label * rng.randint(2, 4))
        for doc_id, label in labels.items()
    }, labels


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(WordIndex.of([b"zorbit"]).terms[:, -1], np.array([[0.6]]))
    texts = ["YOU silly z0rb!t, “Zorbit”!!".encode(), b"", b"zorbit"]
    example, empty, no_second_person = (
        dict(zip(FEATURES, row))
        for row in dense_features(texts, lexicon, np.zeros(3, int))
    )
    assert example == pytest.approx(
        {
            **{
                "density_mild": 2 / 4,
                "hits_mild": 2,
                "density_strong": 2 / 4,
                "hits_strong": 2,
            },
            **{
                "density_certain": 0,
                "hits_certain": 0,
                "strength_density": 2 * 0.36 / 4,
            },
            **{
                "second_person_rate": 1 / 4,
                "second_person_proximity": 0.6 / 2 + 0.6 / 3,
            },
            **{
                "capital_rate": 4 / 18,
                "punctuation_rate": 4 / 4,
                "exclamation_rate": 3 / 4,
            },
            **{"obfuscation_rate": 1 / 4, "obfuscated_hits": 0.6},
        }
    )
    assert not any(empty.values()) and no_second_person["second_person_proximity"] == 0


def test_detects_obfuscated_toxic_words_and_scores_dirty_rows(spark, lessons):
    texts, labels = lessons
    dirty_labels = [*labels.items(), (0, 1), (1, None), (None, 1), (9_999, 1), (2, 7)]
    model = fit_toxicity(
        make_dirty_documents(spark, texts),
        make_df(spark, dirty_labels, LABEL_SCHEMA),
        trees=5,
    )

    rng = random.Random(9)
    toxic_texts = [
        generate_text(rng, 3),
        generate_text(rng) + " Z0RB1T!!! qu@xel",
        generate_text(rng) + " zorbits blivetish",
    ]
    toxic_texts.append("calm " * 500_000 + "zorbit " * 50_000)
    clean_texts = [
        generate_text(rng),
        generate_text(rng).upper() + "!!",
        None,
        "",
        "calm " * 500_000,
    ]
    docs_df = make_dirty_documents(spark, dict(enumerate(toxic_texts + clean_texts)))
    scored_df = model.score(docs_df)
    assert scored_df.columns == docs_df.columns
    scores = sorted_rows(scored_df.select("text", "score"))
    assert len(scores) == docs_df.count()
    for text, score in scores:
        assert 0.9 < score <= 1 if text in toxic_texts else 0 <= score < 0.1, (
            text and text[-40:],
            score,
        )


@pytest.mark.parametrize(
    ("uses", "tier"), [(3, "mild"), (8, "strong"), (20, "certain")]
)
def test_lexicon_learns_toxic_word_that_only_cooccurs_with_more_frequent_ones(
    spark, uses, tier
):
    records = [
        (" ".join(["well", *TOXIC_WORDS] + ["fribble"] * (i < uses)), 1, i % FOLDS)
        for i in range(30)
    ]
    records += [("well done", 0, i % FOLDS) for i in range(90)]
    lexicon = learn_lexicon(
        make_df(spark, records, "text STRING, label INT, fold INT"), max_terms=1_000
    )
    features = dense_features(
        [b"you fribble", b"well done you"], lexicon, np.full(2, FOLDS)
    )
    toxic, clean = (dict(zip(FEATURES, row)) for row in features)
    assert (
        toxic[f"hits_{tier}"] == 1
        and toxic[f"density_{tier}"] == 0.5
        and toxic["second_person_proximity"] > 0
    )
    assert clean["hits_mild"] == 0


def test_held_out_labels_do_not_leak_into_scores(spark, lessons, tmp_path):
    texts, labels = lessons
    flipped_labels = {
        doc_id: label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, label in labels.items()
    }
    for num_partitions, (name, doc_labels) in enumerate(
        {"true": labels, "flipped": flipped_labels}.items(), 1
    ):
        documents(spark, texts).repartition(num_partitions).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        make_df(spark, doc_labels.items(), LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
    assert_rows(
        *(
            queries.toxicity_scores(spark, f"{tmp_path}/{name}")
            for name in ("true", "flipped")
        )
    )


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([], (0.0, 0.0)),
        ([0, 0], (0.0, 0.0)),
        ([1, 1], (2 / 3, 2 / 3)),
        ([1, 0], (1.0, 0.0)),
    ],
    ids=["no labels", "all clean", "all toxic", "one of each"],
)
def test_handles_minimal_training_data(spark, labels, scores):
    docs_df = documents(spark, {1: "ZORBIT!", 2: None})
    model = fit_toxicity(
        docs_df, make_df(spark, enumerate(labels, 1), LABEL_SCHEMA), trees=2
    )
    assert_rows(model.score(docs_df).select("doc_id", "score"), enumerate(scores, 1))
    assert model.score(documents(spark, {})).isEmpty()


def test_texts_with_identical_features_score_the_toxic_base_rate(spark):
    docs_df = documents(spark, dict(enumerate(["aa", "bb", "cc", "dd"])))
    model = fit_toxicity(
        docs_df, make_df(spark, enumerate([1, 0, 0, 0]), LABEL_SCHEMA), trees=2
    )
    assert_rows(model.score(docs_df).select("score").distinct(), [(0.25,)])


def test_held_out_accuracy_and_calibration(spark, sample_data):
    scored_pdf = queries.toxicity_scores(spark, str(sample_data / "sf0.1")).toPandas()
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].merge(
        pd.read_parquet(sample_data / "sf0.1/labels.parquet")
    )
    positive_rate_by_label = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
    assert held_out_pdf["score"].mean() == pytest.approx(
        held_out_pdf["toxic"].mean(), abs=0.02
    )
    assert scored_pdf["score"].between(0, 1).all()
