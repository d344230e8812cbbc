"""Tests for exact deduplication, including under frequent hash collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length

from obsflow.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import assert_query_matches_sql, documents, make_dirty_documents
from tests.support import assert_rows

LONG_TEXT = "word " * 500_000
TEXTS_BY_DOC_ID = {
    -3: "a",
    1: "a",
    2: "A",
    3: "a ",
    4: None,
    5: "",
    6: LONG_TEXT + "x",
    7: LONG_TEXT + "y",
    8: LONG_TEXT + "x",
    9: "a",
}
EXPECTED_GROUPS = [(-3, 1, 9), (2,), (3,), (4, 5), (6, 8), (7,)]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize(
    "content_hash",
    [md5_bytes, lambda content: length(content) % 2],
    ids=["md5", "colliding"],
)
def test_groups_only_byte_identical_texts(spark, keep, choose, content_hash):
    expected = [
        (doc_id, choose(group), len(group), doc_id == choose(group))
        for group in EXPECTED_GROUPS
        for doc_id in group
    ]
    assert_rows(
        mark_exact_duplicates(
            make_dirty_documents(spark, TEXTS_BY_DOC_ID),
            keep=keep,
            content_hash=content_hash,
        ),
        expected,
    )


def test_drop_exact_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_dirty_documents(spark, TEXTS_BY_DOC_ID).withColumnsRenamed(
        {"doc_id": "number", "text": "body"}
    )
    deduped_df = drop_exact_duplicates(docs, "number", "body")
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("number", "body"),
        [(group[0], TEXTS_BY_DOC_ID[group[0]]) for group in EXPECTED_GROUPS],
    )


def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(45_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id)) AS text"
    )
    sizes = (
        mark_exact_duplicates(docs)
        .groupBy("group_size")
        .agg(count("*"), count_if("kept"), F.min("keep_id"))
    )
    assert_rows(sizes, [(1, 30_000, 30_000, 0), (15_000, 15_000, 1, 1)])


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, {})).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, sample_data / "sf0.01", "equal_documents")
