"""Versioned Parquet tables with atomic commits.

An in-place overwrite loses the table if the job fails midway. Instead, each update writes only the
changed partitions to a new folder, then commits a small manifest that maps every partition to its
current folder. Until the commit, readers and reruns see the previous version. If two writers commit
concurrently, the second fails with ``FileExistsError`` and can be retried.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsflow.session import default_settings
from obsflow.sources import files

_PREPARTITIONED_WRITE_SETTINGS = {
    # Each task writes few partitions. Keeping a writer open for each avoids a sort, which would spill.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Rows take a few bytes each on disk, so Spark's default split holds more than a task can group in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
}


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``. ``partition`` names a low-cardinality integer column, such as the year.

    Rows are shuffled by that column before writing, unless ``arranged`` marks the input as pre-partitioned.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str | None = None
    arranged: bool = False

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none.

        Versions are consecutive, so an exponential search needs few lookups even for a long history.
        """
        low, high = 0, 1
        while files.exists(self.spark, self._manifest_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        return self._read_folders(
            self._folders(self.version() if version is None else version).values()
        )

    def read_changed(self, since: int, until: int) -> DataFrame:
        """Read the partitions of version ``until`` that were written after version ``since``."""
        return self._read_folders(
            set(self._folders(until).values()) - set(self._folders(since).values())
        )

    def unchanged_partitions(self, since: int, until: int) -> list[int]:
        """Return the partition values of version ``until`` that ``read_changed`` excludes."""
        unchanged = self._folders(since).items() & self._folders(until).items()
        return sorted(int(name.partition("=")[2]) for name, _ in unchanged)

    def replace(self, df: DataFrame) -> None:
        """Commit a new version that replaces the table's contents with ``df``."""
        self._publish(df, self.version() + 1, kept={})

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to an unpartitioned table."""
        if self.partition:
            raise ValueError(
                "A partitioned table is updated by merging, not by appending"
            )
        version = self.version()
        self._publish(df, version + 1, self._folders(version))

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``updates`` with the result of ``merge_fn(existing, updates)``.

        ``updates`` is evaluated more than once, so it should be materialized or persisted.
        """
        version = self.version()
        folders = self._folders(version)
        affected = {
            f"{self.partition}={row[0]}"
            for row in updates.select(self.partition).distinct().collect()
        }
        if affected:
            existing = self._read_folders(
                folders[name] for name in affected & folders.keys()
            )
            unchanged_folders = {
                name: folders[name] for name in folders.keys() - affected
            }
            self._publish(merge_fn(existing, updates), version + 1, unchanged_folders)

    def drain(self, consume: Callable[[DataFrame], None]) -> None:
        """Pass all rows to ``consume``, then commit an empty version. Do nothing if no data is stored."""
        version = self.version()
        if folders := self._folders(version):
            consume(self._read_folders(folders.values()))
            self._write_manifest(version + 1, {})

    def superseded_folders(self) -> list[str]:
        """List folders used only by older versions. A retention job may delete them; this class never does."""
        latest = self.version()
        old_folders = {
            folder
            for version in range(1, latest)
            for folder in self._folders(version).values()
        }
        return sorted(
            files.join(self.path, folder)
            for folder in old_folders - set(self._folders(latest).values())
        )

    def _manifest_path(self, version: int) -> str:
        return files.join(self.path, "_versions", f"{version:010d}.json")

    def _folders(self, version: int) -> dict[str, str]:
        return (
            json.loads(files.read_marker(self.spark, self._manifest_path(version)))
            if version
            else {}
        )

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = sorted(files.join(self.path, folder) for folder in folders)
        reader = self.spark.read.schema(self.schema)
        if not paths:
            # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(*paths).drop("load")

    def _publish(self, df: DataFrame, version: int, kept: dict[str, str]) -> None:
        load_folder = f"load=v{version}-{uuid.uuid4().hex}"
        target = files.join(self.path, load_folder)
        if self.partition:
            df = df if self.arranged else df.hint("rebalance", self.partition)
            with default_settings(
                df.sparkSession, _PREPARTITIONED_WRITE_SETTINGS if self.arranged else {}
            ):
                df.write.partitionBy(self.partition).parquet(target)
            names = [
                name
                for name in files.list_folders(self.spark, target)
                if name.startswith(f"{self.partition}=")
            ]
            new_folders = {name: files.join(load_folder, name) for name in names}
        else:
            df.write.parquet(target)
            new_folders = {load_folder: load_folder}
        self._write_manifest(version, kept | new_folders)

    def _write_manifest(self, version: int, folders: dict[str, str]) -> None:
        files.write_marker(
            self.spark,
            self._manifest_path(version),
            json.dumps(folders, sort_keys=True),
        )
