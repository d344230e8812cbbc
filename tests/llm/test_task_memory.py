"""Tests for the off-heap executor memory usage of the corpus operators. All texts are synthetic."""

from __future__ import annotations

from fractions import Fraction

from obsflow.llm import language
from obsflow.llm.arrays import document_chunks
from obsflow.llm.jaccard_join import _count_shingles, _find_candidate_docs
from obsflow.llm.partenum import PartEnum
from obsflow.llm.tables import materialize_table
from tests.llm.corpus import documents


def test_candidate_search_uses_one_python_worker_per_task_even_for_small_corpus(spark):
    words = " ".join(f"word{i}" for i in range(100))
    texts_df = documents(spark, {1: words, 2: f"{words} more", 3: "other"}).select(
        "doc_id", "text"
    )
    candidates_df = _find_candidate_docs(
        texts_df,
        materialize_table(_count_shingles(texts_df, 5), "sizes"),
        5,
        PartEnum(Fraction(4, 5)),
    )
    assert sorted(candidates_df.collect()) == [(1,), (2,)]
    plan = candidates_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert max(stage.count("InArrow") for stage in plan.split("Exchange")) == 1


def test_fit_languages_limits_arrow_batch_size(spark, monkeypatch):
    def chunk_with_size_check(batches, *limits):
        for batch in batches:
            if batch.nbytes > 7 * 2**20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from document_chunks([batch], *limits)

    monkeypatch.setattr(language, "document_chunks", chunk_with_size_check)
    docs_df = spark.range(0, 1_000, 1, 1).selectExpr(
        "concat(id, repeat(' some text', 900)) AS text", "'en' AS lang"
    )
    assert language.fit_languages(docs_df).standards["en"].letters == set("sometx")
