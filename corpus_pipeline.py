"""Pipeline that transforms raw documents into packed training sequences.

Each stage in ``STAGES`` takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. See the individual operators for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.llm import exact_dedup, jaccard_join, language, mixing, packing
from obsflow.llm.queries import (
    SOURCE_WEIGHTS,
    default_tokenizer_file,
    read_corpus_table,
)
from obsflow.llm.tables import scratch_tables, materialize_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts with no letters or no matching language.

    Filtering uses the prediction rather than the document's own label, so unlabelled documents can pass.
    If no document is labelled, there are no languages to match.
    """
    return language.keep_languages(docs, language.fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Also drops null ids and collapses duplicate rows."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 at the same total size. Each document appears 0 to 3 times."""
    doc_stats = mixing.compute_document_stats(docs)
    mix = mixing.mix_sources(
        doc_stats, mixing.cyclic_weights(doc_stats, SOURCE_WEIGHTS), max_epochs=3
    )
    return mixing.apply_mix(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1024-token sequences. Returns one row per chunk with its token ids."""
    return packing.pack_documents(docs, default_tokenizer_file(), capacity=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Each intermediate table is roughly the size of the corpus. They are deleted once the final result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_tables(spark, "pipeline") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_table(last_stage(spark, docs, sf_dir), last_name)
