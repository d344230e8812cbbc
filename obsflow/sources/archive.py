"""Read and write the raw archive: CSV text files, one per year or one per station.

Files are read as text because the CSV reader would unquote fields and cannot distinguish an empty
field from a missing one. Spark splits large files and packs small ones into partitions by size.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from obsflow.session import default_settings
from obsflow.sources import files
from obsflow.sources.tables import BATCH_BYTES

_SHARDS = 64
_FILE_NAME_PARTITION_PREFIX = "file_name="
# The partition value that Spark writes for a null or empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's file listing skips folders ending in ._COPYING_, so such names are escaped with an extra underscore.
_COPYING_SUFFIX_PATTERN = r"(\._COPYING_+)"
# With any lower byte limit, Spark checks the batch size after every row, which costs more than copying the row.
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(2**15),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


def _percent_decode(text: Column, times: int) -> Column:
    """Percent-decode ``text`` the given number of times. This runs per row, so values without escapes skip decoding."""
    decoded = text
    for _ in range(times):
        decoded = url_decode(replace(decoded, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def _with_file_name(text: DataFrame) -> DataFrame:
    """Return each line with the name of its archive file.

    Unpacked files store that name in their file or parent folder name, percent-encoded once more than a normal path.
    """

    def parse_partition_value(segment: Column) -> Column:
        return when(
            segment.startswith(_FILE_NAME_PARTITION_PREFIX),
            _percent_decode(substring_index(segment, "=", -1), times=2),
        )

    basename = col("_metadata.file_name")
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    folder = when(
        folder.endswith("_"),
        regexp_replace(folder, rf"{_COPYING_SUFFIX_PATTERN}_\z", "$1"),
    ).otherwise(folder)
    file_name = coalesce(
        parse_partition_value(basename),
        parse_partition_value(folder),
        _percent_decode(basename, times=1),
    )
    return text.select(file_name.alias("file_name"), col("value").alias("line"))


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack up to about 1,000 small files per task, unless the caller has set the file open cost.

    By default Spark assigns at most 32 files to a task, so task startup costs more than reading them.
    """
    return default_settings(spark, {"spark.sql.files.openCostInBytes": "128k"})


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line`` from a file, a folder or a glob pattern such as ``by_year/*.csv``.

    For large numbers of files, pass the folder: it is listed once, whereas each glob match needs its own lookup.
    """
    return _with_file_name(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from files that arrive in a folder or match a glob pattern."""
    reader = spark.readStream.schema("value STRING").option(
        "maxBytesPerTrigger", batch_bytes
    )
    return _with_file_name(reader.text(path, recursiveFileLookup=True))


def _grouped_writer(lines: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a partitioned writer. Rebalancing controls file size by coalescing small groups and splitting large ones."""
    return (
        lines.select("line", *partition_cols)
        .hint("rebalance", partition_cols[-1])
        .write.partitionBy(*partition_cols)
    )


def replace_text_files(lines: DataFrame, folder: str, group: str) -> DataFrame:
    """Overwrite ``folder`` with text files partitioned by ``group``, and read back ``line`` and the partition column."""
    spark = lines.sparkSession
    projected = lines.select("line", group)
    _grouped_writer(lines, group).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).text(folder)
    return (
        spark.read.schema(projected.schema).text(folder)
        if files.list_folders(spark, folder)
        else projected.limit(0)
    )


def _concat_lines_by_file(lines: DataFrame) -> DataFrame:
    """Concatenate each Arrow batch's lines into one ``text`` per ``file_name`` to reduce the rows shuffled."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_names = batch["file_name"].fill_null("").dictionary_encode()
            file_indices = file_names.indices.to_numpy()
            sorted_lines = (
                batch["line"]
                .cast(pa.binary())
                .fill_null(b"")
                .take(np.argsort(file_indices, kind="stable"))
            )
            offsets = np.append(0, np.bincount(file_indices).cumsum()).astype(np.int32)
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, sorted_lines), b"\n"
            )
            yield pa.record_batch({"file_name": file_names.dictionary, "text": texts})

    file_name = (
        when(col("file_name") != "", col("file_name"))
        .otherwise(_HIVE_DEFAULT_PARTITION)
        .alias("file_name")
    )
    concatenated = lines.select("file_name", "line").mapInArrow(
        concat_lines, "file_name STRING, text BINARY"
    )
    return concatenated.select(file_name, concat("text", lit(b"\n")).alias("text"))


def _write_mounted(passages: DataFrame, folder: str) -> None:
    """Write ``_concat_lines_by_file`` output to a mounted folder. Each task stages all its files before committing."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_name = f"_attempt-{uuid.uuid4().hex}"
        staging_dirs = {}
        for batch in batches:
            for shard, file_name, text in zip(
                *(
                    batch[column].to_pylist()
                    for column in ("shard", "file_name", "text")
                )
            ):
                if shard not in staging_dirs:
                    staging_dirs[shard] = os.path.join(
                        folder, f"shard={shard}", attempt_name
                    )
                    os.makedirs(staging_dirs[shard])
                # Escape dots so that readers do not infer a compression codec from an extension such as .gz.
                encoded_name = (
                    quote(file_name, safe="")
                    .replace(".", "%2E")
                    .replace("%2Ecsv", ".csv")
                )
                with open(
                    os.path.join(
                        staging_dirs[shard], _FILE_NAME_PARTITION_PREFIX + encoded_name
                    ),
                    "ab",
                ) as file:
                    file.write(text)
        for staging_dir in staging_dirs.values():
            part_dir = os.path.join(
                os.path.dirname(staging_dir), f"part-{TaskContext.get().partitionId()}"
            )
            try:
                os.rename(staging_dir, part_dir)
            except OSError:
                shutil.rmtree(staging_dir)
                # If the part directory exists, another attempt of this task has already committed the same lines.
                if not os.path.isdir(part_dir):
                    raise
        yield from ()

    passages.hint("rebalance", "file_name").mapInArrow(
        write_partition, "shard INT"
    ).write.format("noop").mode("append").save()


def unpack_lines(lines: DataFrame, folder: str) -> str:
    """Unpack a line table to text files in a new folder, and return their glob pattern.

    Each archive file is stored as ``file_name=NAME`` under ``shard=N``, in several parts if it is large.
    Sharding lets Spark list the files with one task per shard instead of one per file.

    Spark's writer creates a folder for each file. On a mounted file system it also spawns three ``chmod``
    processes for each unless Hadoop's native library is installed, so tasks write plain files there instead.
    """
    spark = lines.sparkSession
    shard = pmod(F.hash("file_name"), _SHARDS)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    if mounted_path := files.mounted_path(spark, folder):
        with default_settings(spark, _ARROW_BATCH_SETTINGS):
            _write_mounted(
                _concat_lines_by_file(lines).withColumn("shard", shard), mounted_path
            )
        files.write_marker(spark, files.join(folder, "_SUCCESS"), "")
    else:
        escaped_name = regexp_replace(
            "file_name", rf"{_COPYING_SUFFIX_PATTERN}\z", "$1_"
        )
        _grouped_writer(
            lines.withColumns({"shard": shard, "file_name": escaped_name}),
            "shard",
            "file_name",
        ).text(folder)
    return get_unpacked_glob(folder)


def get_unpacked_glob(folder: str) -> str:
    """Return the glob pattern for the files that ``unpack_lines`` wrote to ``folder``."""
    return files.join(files.escape_glob(folder), "*")
