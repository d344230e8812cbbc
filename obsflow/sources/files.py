"""File listing, rename and marker file utilities for any Hadoop-compatible filesystem configured in Spark.

This module handles metadata only. Data is always read and written by Spark tasks.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from obsflow.errors import ConfigurationError


def join(folder: str, *names: str) -> str:
    """Append path components to a path or URI."""
    return posixpath.join(folder, *names)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file, as opposed to a folder, a glob pattern or a missing path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local filesystem path, or None if the path is on another filesystem."""
    uri = _resolve_path(spark, path)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _get_path_components(spark: SparkSession, path: str) -> list[str]:
    """Return the URI scheme, authority and path components, with local symlinks resolved."""
    uri = _resolve_path(spark, path)[1].toUri()
    resolved_path = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return [
        uri.getScheme(),
        uri.getAuthority() or "",
        *filter(None, resolved_path.split("/")),
    ]


def require_no_path_overlap(
    spark: SparkSession, input_path: str, output_folder: str
) -> None:
    """Raise ``ConfigurationError`` if the output folder could contain input files or is inside the input path.

    In the first case an overwrite would destroy raw files; in the second a rerun would read its own output.
    The input may be a glob pattern. It is matched per component, so folders that do not exist yet are covered.
    """
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    output_parts = _get_path_components(spark, output_folder)
    for pattern in hadoop_fs.GlobExpander.expand(input_path):
        part_pairs = zip(_get_path_components(spark, pattern), output_parts)
        if all(
            glob == part or hadoop_fs.GlobPattern(glob).matches(part)
            for glob, part in part_pairs
        ):
            raise ConfigurationError(
                f"The output folder {output_folder} overlaps the input {input_path}"
            )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders of ``folder``."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    return [
        status.getPath().getName()
        for status in filesystem.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def list_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of a folder's files. Yield nothing if the folder does not exist.

    Names starting with an underscore or a dot are skipped: they mark in-progress or auxiliary files,
    which Spark does not read. Empty files are included.
    """
    filesystem, root = _resolve_path(spark, folder)
    pending = [("", root)] if filesystem.isDirectory(root) else []
    while pending:
        prefix, hadoop_path = pending.pop()
        for status in filesystem.listStatus(hadoop_path):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending.append((f"{prefix}{name}/", status.getPath()))
            else:
                yield prefix + name


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    folder = join(parent, f"{name}-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def move_file(spark: SparkSession, source: str, target: str, *, replace: bool) -> None:
    """Rename a file to ``target``. Raise ``FileExistsError`` if the target exists and ``replace`` is false."""
    filesystem, destination = _resolve_path(spark, target)
    if filesystem.isDirectory(destination):
        raise IsADirectoryError(target)
    if not replace and filesystem.exists(destination):
        raise FileExistsError(target)
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = (
        hadoop_fs.Options.Rename.OVERWRITE if replace else hadoop_fs.Options.Rename.NONE
    )
    hadoop_fs.FileUtil.rename(
        filesystem, _resolve_path(spark, source)[1], destination, options
    )


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    with temporary_folder(spark, posixpath.dirname(path), "_staging") as staging_folder:
        staging_path = join(staging_folder, "marker")
        filesystem, hadoop_path = _resolve_path(spark, staging_path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        move_file(spark, staging_path, path, replace=False)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_marker``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
