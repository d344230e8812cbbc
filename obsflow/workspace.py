"""Work folders on shared storage, for intermediate tables that must survive executor loss.

Each application has one folder under ``spark.checkpoint.dir``. DataFrames returned by the library may
still read from these folders, so they are only deleted when the caller uses a ``disposable`` block.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from obsflow.errors import ConfigurationError
from obsflow.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# One lazy folder getter per active ``disposable`` block, innermost last.
_temp_folder_stack: list[Callable[[], str]] = []


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@cache
def _get_local_folder() -> str:
    """Return the fallback temporary folder used in local mode when no shared storage is configured."""
    return tempfile.mkdtemp(prefix="obsflow-")


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base_folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base_folder:
        if not runs_locally(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_folder = _get_local_folder()
    return files.join(base_folder, f"obsflow-{sc.applicationId}")


def _get_work_folder(spark: SparkSession) -> str:
    return (
        _temp_folder_stack[-1]()
        if _temp_folder_stack
        else _get_application_folder(spark)
    )


@contextmanager
def disposable(spark: SparkSession) -> Iterator[None]:
    """Store a job's intermediate tables, from any thread, in a temporary folder that is deleted on exit.

    Results must be written or collected inside the block. The folder is created lazily on first use.
    """
    with ExitStack() as cleanup:

        @cache
        def get_job_folder() -> str:
            return cleanup.enter_context(
                files.temporary_folder(spark, _get_application_folder(spark), "job")
            )

        _temp_folder_stack.append(get_job_folder)
        cleanup.callback(_temp_folder_stack.remove, get_job_folder)
        yield


def make_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage; ``name`` is only a human-readable prefix."""
    return files.join(_get_work_folder(spark), f"{name}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    with files.temporary_folder(spark, _get_work_folder(spark), name) as folder:
        yield folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss, and lets the optimizer choose join
    strategies based on the table's actual size.
    """
    spark = df.sparkSession
    path = make_temp_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
