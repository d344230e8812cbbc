"""SparkSession defaults for the CLI. Library functions accept any session and leave its configuration unchanged."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {"spark.sql.session.timeZone": "UTC"}


def build_session(app_name: str = "obsflow") -> SparkSession:
    """Return the session configured by ``spark-submit``, applying ``DEFAULTS`` for any unset keys."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submit_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session sized for development and tests."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("obsflow")
    return builder.config(map=DEFAULTS | local_conf | (settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for config keys that the caller has not set, and unset them on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
