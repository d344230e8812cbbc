"""Learn a lexicon of abusive terms from labelled texts, in any language.

A term's strength is a lower confidence bound on the fraction of toxic texts among those that contain it.
Terms are scored independently, so an insult counts even if it always co-occurs with more common ones.
Rare harmless words reach some strength by chance; the features count matches by tier, which lets the
model learn how much weight to give weak terms.

Scoring texts with a lexicon learned from them would leak their labels and inflate their toxicity. There
is therefore one out-of-fold variant per fold, plus a final variant learned from all folds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, desc, greatest, lit, sqrt

from obsflow.llm.arrays import document_chunks, run_starts
from obsflow.llm.toxic_features import TIERS, Lexicon, WordIndex

FOLDS = 5

_CHUNK_BYTES = 2**21
_CONFIDENCE_Z = 1.96


def _term_occurrences(
    chunk: list[bytes], vocab: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's distinct terms, and the text and term indices of each distinct (text, term) pair.

    If ``vocab`` is given, only pairs whose term is in it are returned.
    """
    word_index = WordIndex.of(chunk)
    terms, index = np.unique(word_index.terms, return_inverse=True)
    words = np.sort(word_index.owner << 32 | word_index.kind)
    words = words[run_starts(words)]
    index = index[words.astype(np.uint32)]
    pairs = (words >> 32 << 32)[:, None] | index
    pairs = np.sort(
        pairs.ravel()
        if vocab is None
        else pairs[np.isin(terms, vocab, assume_unique=True)[index]]
    )
    pairs = pairs[run_starts(pairs)]
    return terms, pairs >> 32, pairs.astype(np.uint32)


def _count_terms(examples: DataFrame, vocab: np.ndarray | None = None) -> DataFrame:
    """Compute each ``term``'s document frequency by fold and class: ``clean0``, ``toxic0``, ``clean1``, ..."""
    names = [f"{label}{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in document_chunks(batches, _CHUNK_BYTES):
            terms, text_idx, term_idx = _term_occurrences(chunk, vocab)
            column_idx = (2 * rows["fold"].to_numpy() + rows["label"].to_numpy())[
                text_idx
            ].astype(np.int64)
            counts = np.bincount(
                column_idx * len(terms) + term_idx, minlength=len(names) * len(terms)
            )
            counts = counts.reshape(len(names), len(terms))
            yield pa.record_batch([terms, *counts], ["term", *names]).filter(
                counts.any(axis=0)
            )

    partial_counts = examples.mapInArrow(
        count_partition, ", ".join(f"{name} BIGINT" for name in ["term", *names])
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in names)
    )


def _wilson_lower_bound(variant: int) -> Column:
    """Return the Wilson score lower bound for the fraction of toxic texts, over all folds except ``variant``."""
    train_folds = [fold for fold in range(FOLDS) if fold != variant]
    toxic, clean = (
        sum(col(f"{label}{fold}") for fold in train_folds)
        for label in ("toxic", "clean")
    )
    total = greatest(toxic + clean, lit(1))
    z = _CONFIDENCE_Z
    return (toxic + z**2 / 2 - z * sqrt(toxic * clean / total + z**2 / 4)) / (
        total + z**2
    )


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn a lexicon from the ``text``, ``label`` (0 or 1) and ``fold`` columns.

    Only the ``max_terms`` terms that occur in the most toxic-labelled texts are considered.
    """
    toxic = examples.filter(col("label") == 1)
    doc_freq = _count_terms(toxic).select(
        "term", sum(col(f"toxic{fold}") for fold in range(FOLDS)).alias("texts")
    )
    top_terms = (
        doc_freq.filter(col("texts") > 1)
        .orderBy(desc("texts"), "term")
        .limit(max_terms)
    )

    strengths = array(*map(_wilson_lower_bound, range(FOLDS + 1))).alias("strengths")
    scored = _count_terms(examples, top_terms.toArrow()["term"].to_numpy()).select(
        "term", strengths
    )
    scored = scored.filter(array_max("strengths") >= TIERS[0]).toArrow().sort_by("term")
    matrix = (
        scored["strengths"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS + 1)
    )
    return Lexicon(scored["term"].to_numpy(), np.where(matrix >= TIERS[0], matrix, 0.0))
