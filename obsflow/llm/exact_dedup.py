"""Exact deduplication by a 128-bit content hash, verified byte for byte. Uses only DataFrame functions.

Only ids and hashes are shuffled to find candidate groups. Texts are fetched only for documents with a
duplicate hash and compared within each group, so a hash collision can never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, unhex

from obsflow.llm.tables import (
    deduplicate_by_id,
    prepare_texts,
    scratch_tables,
    materialize_table,
)
from obsflow.operators.skew import salted_join

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest, the default content hash. The byte comparison guards against crafted collisions."""
    return unhex(md5(content))


def find_duplicate_groups(
    texts: DataFrame,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for each ``prepare_texts`` row that has an exact duplicate."""
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}"
        )
    contents = texts.select("doc_id", col("text").cast("binary").alias("content"))
    hashed = contents.withColumn("hash", content_hash(col("content")))
    with scratch_tables(texts.sparkSession, "exact-dedup") as store:
        hashes = store(hashed.drop("content"))
        duplicate_hashes = (
            hashes.groupBy("hash").count().filter(col("count") > 1).select("hash")
        )
        candidate_ids = store(
            salted_join(hashes, duplicate_hashes, ["hash"], ["doc_id"]).select("doc_id")
        )
        candidates = store(hashed.join(candidate_ids, "doc_id", "left_semi"))
        duplicate_groups = (
            candidates.groupBy("hash", col("content").alias("group_content"))
            .agg(
                _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
                count("*").alias("group_size"),
            )
            .filter(col("group_size") > 1)
        )
        members = salted_join(candidates, duplicate_groups, ["hash"], ["doc_id"])
        members = members.filter(col("content") == col("group_content"))
        return materialize_table(
            members.select("doc_id", "keep_id", "group_size"), "copy-groups"
        )


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return one row per document: ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, and ``kept``.

    Each group keeps the document with the ``"smallest"`` or ``"largest"`` id. Texts are compared in full,
    without normalization; null is treated as empty. Rows with a null id are dropped, rows that share
    an id count as one document, and empty input produces an empty result.
    """
    texts = prepare_texts(docs, id_col, text_col)
    keep_id = coalesce("keep_id", "doc_id")
    return (
        texts.select("doc_id")
        .join(find_duplicate_groups(texts, keep, content_hash), "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
) -> DataFrame:
    """Return the documents that ``mark_exact_duplicates`` flags as ``kept``, with all their columns."""
    docs = deduplicate_by_id(docs, id_col)
    duplicates = find_duplicate_groups(
        prepare_texts(docs, id_col, text_col), keep
    ).filter(col("doc_id") != col("keep_id"))
    return docs.join(duplicates, docs[id_col] == duplicates["doc_id"], "left_anti")
