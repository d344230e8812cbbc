"""Helpers for id deduplication and intermediate tables, shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from obsflow import workspace
from obsflow.session import default_settings
from obsflow.sources import files

Store = Callable[[DataFrame], DataFrame]

_SMALL_BUFFER_CONF = {
    # Tasks process a few megabytes of text at a time. Larger batches would only be buffered twice off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 * 2**20),
    # Each row is a whole document, so the default batch size of 4,096 wastes heap memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Every thread that performs a vectored read retains an off-heap buffer the size of a column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_WRITE_CONF = {
    # Upstream shuffle files are never read again once a table is written, so reclaim their disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per non-null id, keeping the row whose JSON representation sorts last.

    The id column is checked first, so the other columns are shuffled only if there are duplicates.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(col(id_col).alias("id")).count().filter(col("count") > 1).isEmpty():
        return df
    keyed_rows = df.select(col(id_col).alias("id"), struct("*").alias("row"))
    return (
        keyed_rows.groupBy("id")
        .agg(max_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def prepare_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, apply ``deduplicate_by_id``, and fill null texts with ``""``."""
    columns = {
        "doc_id": col(id_col).cast("long"),
        "text": col(text_col).cast("string"),
    } | extra_cols
    texts = docs.select(*(column.alias(name) for name, column in columns.items()))
    return deduplicate_by_id(texts, "doc_id").withColumn(
        "text", coalesce("text", lit(""))
    )


def small_buffers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits task buffers to a few megabytes of text, unless configured otherwise."""
    return default_settings(spark, _SMALL_BUFFER_CONF)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with small_buffers(spark), default_settings(spark, _WRITE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a table on shared storage, retained for as long as downstream results may read it."""
    return _write_and_reload(df, workspace.make_temp_path(df.sparkSession, name))


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function like ``materialize_table`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with workspace.temporary_folder(spark, name) as temp_dir:
        yield lambda df: _write_and_reload(
            df, files.join(temp_dir, str(next(table_ids)))
        )


def group_count(spark: SparkSession, total: int, per_group: int) -> int:
    """Return the number of hash groups for ``total`` items at ``per_group`` each, at least the shuffle partition count."""
    return max(
        -(-total // per_group), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
