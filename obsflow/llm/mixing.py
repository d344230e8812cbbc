"""Mixing of sources to target weights, by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source first contributes as many full epochs as fit in its target. For the remainder, each document
gets an exponential sampling key divided by its quality weight, and documents are selected in key order
until their cumulative size reaches the target. Higher-quality documents are thus more likely to be sampled.

Keys are derived from id hashes, so reruns and task retries are deterministic. Neither documents nor
sources are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from obsflow.llm.arrays import TokenizedTexts, document_chunks, counts_to_offsets
from obsflow.llm.tables import deduplicate_by_id, prepare_texts, materialize_table
from obsflow.operators.skew import with_row_number_and_lead

MIN_QUALITY, MAX_QUALITY = 1e-6, 1e6

_CHUNK_BYTES = 2**20
_PROSE_ENDINGS = np.array(
    [byte > 127 or chr(byte).isalpha() or chr(byte) in ".," for byte in range(256)]
)


def compute_document_stats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, and a heuristic ``quality`` for corpora without a better score.

    Words are split on ASCII whitespace; a null text has none. Quality is the smoothed fraction of words
    ending in a letter, full stop or comma. Rows go through ``deduplicate_by_id`` first.
    """

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in document_chunks(batches, _CHUNK_BYTES):
            words = TokenizedTexts.split(chunk)
            prose_counts = np.diff(
                counts_to_offsets(_PROSE_ENDINGS[words.data[words.ends - 1]])[
                    words.first
                ]
            )
            stats = {
                "size": words.counts,
                "quality": (prose_counts + 1) / (words.counts + 2),
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "source": rows["source"]} | stats
            )

    texts = prepare_texts(docs, id_col, text_col, source=col(source_col).cast("string"))
    return materialize_table(
        texts.mapInArrow(
            compute_stats, "doc_id BIGINT, source STRING, size BIGINT, quality DOUBLE"
        ),
        "sizes",
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select(col(source_col).alias("source"))
        .distinct()
        .withColumn("unnamed", col("source").isNull())
    )
    cycle_idx = ((col("position") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), cycle_idx)
    return with_row_number_and_lead(sources, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def _source_join_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("name")).alias("source")


def _double_or_zero(column: str) -> Column:
    return coalesce(nanvl(col(column).cast("double"), lit(0.0)), lit(0.0))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget, redistributing any excess from capped sources."""
    cap = col("source_size") * float(max_epochs)
    per_weight, prev_num_capped = 0.0, None
    while True:
        capped = cap <= per_weight * col("weight")
        totals = [
            count_if(capped),
            F.sum(when(capped, cap).otherwise(0)),
            F.sum(when(~capped, col("weight"))),
        ]
        num_capped, allocated, uncapped_weight = sources.agg(*totals).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, per_weight * col("weight")))
        per_weight = max(per_weight, (budget - allocated) / uncapped_weight)
        prev_num_capped = num_capped


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    quality_col: str | None = "quality",
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and ``copies``.
    ``weights`` has a ``weight`` per ``source``; missing, null or negative weights count as 0, and
    duplicates are summed. ``budget`` (default: the corpus size) is split across sources, each capped at
    ``max_epochs`` times its size. Documents are never split, so a source may miss its target by up to
    half a document.

    Null is treated as a regular source. A null or negative size counts as 0. Quality is clamped to
    ``MIN_QUALITY .. MAX_QUALITY``, with null as the minimum, and is uniform if ``quality_col`` is None.
    Sampling key ties are broken by id. Rows with a null id are dropped and the rest are deduplicated
    by id. Empty input returns an empty result.
    """
    quality = _double_or_zero(quality_col) if quality_col else lit(1.0)
    doc_stats = docs.select(
        col(id_col).alias("doc_id"),
        _source_join_key(source_col),
        greatest(col(size_col).cast("long"), lit(0)).alias("size"),
        least(greatest(quality, lit(MIN_QUALITY)), lit(MAX_QUALITY)).alias("quality"),
    )
    doc_stats = deduplicate_by_id(doc_stats, "doc_id")
    weights = weights.groupBy(_source_join_key("source")).agg(
        F.sum(greatest(_double_or_zero("weight"), lit(0))).alias("weight")
    )
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = materialize_table(
        sources.join(weights, "source", "left").fillna({"weight": 0.0}), "sources"
    )
    total_size, num_docs = sources.agg(
        *(zeroifnull(F.sum(name)) for name in ("source_size", "documents"))
    ).first()
    targets = _allocate_budget(
        sources, total_size if budget is None else budget, max_epochs
    )

    # The density of log(key) is at most 1/e regardless of quality. Bucketing on it therefore gives slices of
    # at most about sqrt(num_docs) rows, and about that many slices per source.
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    keyed = doc_stats.withColumn("key", -log(uniform) / col("quality"))
    sliced = keyed.withColumn(
        "slice", floor(log("key") * (math.isqrt(num_docs) // 8 + 1))
    )
    slice_offset = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("slice_size")
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    slices = slices.withColumn("before", slice_offset).join(targets, "source")

    slice_window = Window.partitionBy("source", "slice").orderBy("key", "doc_id")
    midpoint = col("before") + F.sum("size").over(slice_window) - col("size") / 2
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    is_sampled = midpoint < col("target") - epochs * col("source_size")
    return sliced.join(slices, ["source", "slice"]).select(
        "doc_id",
        col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        (epochs + is_sampled.cast("long")).alias("copies"),
    )


def apply_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Deduplicate documents by id and repeat each by its ``copies`` from ``mix_sources``. Columns are unchanged."""
    docs = deduplicate_by_id(docs, id_col)
    copy_counts = mix.filter(col("copies") > 0).select(
        col("doc_id").alias("id"), "copies"
    )
    sampled_docs = docs.select(col(id_col).alias("id"), struct("*").alias("row")).join(
        copy_counts, "id"
    )
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
