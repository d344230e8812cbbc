"""Tests for the pipeline stages from raw documents to packed sequences, using a synthetic corpus."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from obsflow.llm.tables import materialize_table
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_rows, sorted_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
CLEAN_DOC_IDS = range(40)
COPY, NEAR_COPY, UNLABELLED = 100, 101, 102


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(["the", "an", "ing", "er", "st", "ou", "ly"], k=3))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(10)
    texts = [
        generate_text(rng, 30_000 if doc_id == 39 else 150) for doc_id in CLEAN_DOC_IDS
    ]
    records = [
        (doc_id, text, "en", "rare" if doc_id < 4 else "common", len(text))
        for doc_id, text in enumerate(texts)
    ]
    records += [
        (COPY, texts[5], "en", "rare", 1),
        (NEAR_COPY, texts[6] + " again", "en", "common", None),
    ]
    records += [
        (UNLABELLED, generate_text(rng, 150), None, None, None),
        (None, generate_text(rng, 150), "en", "rare", 1),
        records[7],
    ]
    records += [
        (200 + i, text, "en", "rare", 0) for i, text in enumerate([None, "", "1 2 3"])
    ]
    records.append((203, "ο καιρός είναι καλός", None, "rare", 20))
    return with_conflicting_columns(make_df(spark, records, SCHEMA))


def test_each_stage_consumes_previous_stage_output(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize_table(stage(spark, outputs[-1], str(tmp_path)), name)
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    lang_filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in output.collect()) for output in outputs[1:-1]
    )
    assert lang_filtered == Counter(
        [*CLEAN_DOC_IDS, 7, COPY, NEAR_COPY, UNLABELLED, None]
    )
    assert exact_deduped == Counter([*CLEAN_DOC_IDS, NEAR_COPY, UNLABELLED])
    assert near_deduped == Counter([*CLEAN_DOC_IDS, UNLABELLED])
    assert {doc_id for doc_id, copies in mixed.items() if copies == 3} == {
        0,
        1,
        2,
        3,
        UNLABELLED,
    }
    assert (
        dict(sorted_rows(outputs[-1].filter("start = 0").groupBy("doc_id").count()))
        == mixed
    )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), outputs[-1])


def test_empty_input(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
