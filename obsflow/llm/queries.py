"""Queries that run the corpus operators on full tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    floor,
    inline,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from obsflow.errors import ConfigurationError
from obsflow.functions.numeric import is_finite
from obsflow.llm import language, mixing, packing, toxicity, url_filter
from obsflow.llm.exact_dedup import mark_exact_duplicates
from obsflow.llm.jaccard_join import jaccard_join
from obsflow.llm.segment_search import search_top_k
from obsflow.llm.substring_dedup import remove_repeats
from obsflow.llm.tables import prepare_texts
from obsflow.sources.tables import table_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_file() -> str:
    """Return the path to ``TOKENIZER_NAME`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB statement for a query expressible in SQL. It is written for clarity, not speed."""
    return (resources.files("obsflow.llm") / "sql" / f"{name}.sql").read_text()


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every fiftieth one, quantized in steps of 1/256."""

    def quantize(component: Column) -> Column:
        return when(is_finite(component), floor(component.cast("double") * 256))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return search_top_k(quantized.filter(col("vec_id") % 50 == 0), quantized, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    doc_stats = mixing.compute_document_stats(
        read_corpus_table(spark, data_dir, "documents")
    )
    mix = mixing.mix_sources(
        doc_stats, mixing.cyclic_weights(doc_stats, SOURCE_WEIGHTS), max_epochs=3
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through its aliases."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    return url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        rules.toDF("verdict", "host", "path"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = language.identify_languages(
        docs, language.fit_prototypes(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages. Return each document's word counts and cleaned-text digest."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, threshold=0.85, shingle_words=4, every_link=False).members


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, marking the document with the largest id in each group as the one to keep."""
    texts = prepare_texts(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    digests = texts.select("doc_id", sha2("text", 256).alias("text_sha256"))
    return mark_exact_duplicates(texts, keep="largest").join(digests, "doc_id")
