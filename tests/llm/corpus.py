"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obsflow.llm import queries
from tests.support import diff_tables

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "id row count key slice rank size group hash content component_id keep_id kept start length score features "
    "label fold prediction lang_pred found positions spans copies target weight host path rule verdict node _salt"
)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES.split() if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, lit("in the way")))


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return make_df(spark, texts.items(), "doc_id BIGINT, text STRING")


def make_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with added duplicate rows, null ids and conflicting column names."""
    rows = list(texts.items())
    rows += rows[::7] + [(None, text) for _, text in rows[::9]]
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING")
    ).repartition(3)


def random_words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def assert_query_matches_sql(
    spark: SparkSession, data_dir: Path, query_name: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(
            queries.get_reference_sql(query_name)
        ).to_arrow_table()
    assert expected.num_rows
    assert not diff_tables(
        getattr(queries, query_name)(spark, str(data_dir)).toArrow(), expected
    )
