"""Schemas and readers for the Parquet tables in a data folder, and writers for plain Parquet output."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from obsflow.sources import files

LINE_SCHEMA = "file_name STRING, line STRING"
CHANGE_SCHEMA = "change_id BIGINT, issued_at TIMESTAMP, change_type STRING, line STRING"
SCHEMAS = {
    "year_lines": LINE_SCHEMA,
    "station_lines": LINE_SCHEMA,
    "line_changes": CHANGE_SCHEMA,
    "result_objects": "object_key STRING, modified_at TIMESTAMP, file_text STRING",
    "stations": (
        "station_id STRING, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, province STRING, station_name STRING"
    ),
    "countries": "country_code STRING, country_name STRING",
    "element_units": "element_code STRING, meaning STRING, unit_name STRING, divisor INT",
    "partner_stations": "partner_id BIGINT, latitude DOUBLE, longitude DOUBLE",
    "partner_months": "partner_id BIGINT, obs_year INT, obs_month INT, mean_tmax INT, day_count INT",
}

# Approximate micro-batch size when a stream processes a backlog. Limits reprocessing after a failure.
BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a data folder: ``NAME.parquet``, either a file or a folder of files."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read existing and newly arriving Parquet files as a stream."""
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so use a glob that matches just this file.
        folder, file_name = posixpath.split(files.escape_glob(path))
        path = files.join(folder, "{" + file_name + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    reader = spark.read.schema(schema)
    return reader.parquet(path) if files.exists(spark, path) else reader.parquet()


def append_new_rows(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` is not already in the table. ``key`` must be unique in ``df``.

    The append is idempotent, and a retry after a partial write adds only the missing rows.
    Only existing keys within the incoming key range are read, which is cheap when keys increase over time.
    """
    if files.exists(df.sparkSession, path):
        in_range = col(key).between(*df.agg(F.min(key), F.max(key)).first())
        existing = df.sparkSession.read.schema(df.schema).parquet(path)
        df = df.join(existing.filter(in_range), key, "left_anti")
    df.write.mode("append").parquet(path)
