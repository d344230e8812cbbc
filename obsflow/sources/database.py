"""Read and write yearly series as JDBC tables."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from obsflow import workspace
from obsflow.errors import ConfigurationError, DatabaseTimeoutError
from obsflow.functions.numeric import is_finite

SETTING_PREFIX = "spark.obsflow.jdbc."
TABLE_COLUMNS = "year INT, avg_temp FLOAT"
CONNECT_TIMEOUT_S = 10

_IN_MEMORY_URL_PREFIX = "jdbc:derby:memory:"
# Connection timeout options of common JDBC drivers, each with its conversion factor from seconds.
_TIMEOUT_OPTIONS = {
    "mysql": {"connectTimeout": 1000},
    "mariadb": {"connectTimeout": 1000},
    "postgresql": {"connectTimeout": 1, "loginTimeout": 1},
    "sqlserver": {"loginTimeout": 1},
    "oracle": {"oracle.net.CONNECT_TIMEOUT": 1000},
}

log = logging.getLogger(__name__)


def to_database_types(series: DataFrame) -> DataFrame:
    """Cast a series to the ``TABLE_COLUMNS`` types. NaN and infinity become null because databases reject them."""
    avg_temp = col("avg_temp").cast("float")
    return series.select(
        col("year").cast("int"), when(is_finite(avg_temp), avg_temp).alias("avg_temp")
    )


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds Spark JDBC options, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connect_timeout_s: int = CONNECT_TIMEOUT_S

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.obsflow.jdbc.url``, using other settings with that prefix as options."""
        settings = spark.conf.getAll.items()
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in settings
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            raise ConfigurationError(
                f"Set {SETTING_PREFIX}url to the database that receives the series"
            )
        return cls(options.pop("url"), options)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new in-memory Derby database for test runs. It is process-local, so loads fail on a cluster."""
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # Use a longer timeout: the first connection creates the database, which can be slow on a busy machine.
        return cls(
            f"{_IN_MEMORY_URL_PREFIX}obsflow{uuid.uuid4().hex};create=true",
            connect_timeout_s=30 * CONNECT_TIMEOUT_S,
        )

    @classmethod
    def from_session_or_embedded(cls, spark: SparkSession) -> Database:
        """Return the database configured in the session, falling back to an embedded one."""
        return (
            cls.from_session(spark)
            if spark.conf.get(f"{SETTING_PREFIX}url", None)
            else cls.embedded(spark)
        )

    @property
    def properties(self) -> dict[str, str]:
        """JDBC properties: ``options`` plus driver-specific connection timeouts not already set there or in the URL."""
        timeout_options = _TIMEOUT_OPTIONS.get(
            self.url.removeprefix("jdbc:").partition(":")[0], {}
        )
        defaults = {
            name: str(self.connect_timeout_s * factor)
            for name, factor in timeout_options.items()
            if name not in self.url
        }
        return defaults | dict(self.options)

    def _await_answer(self, spark: SparkSession, table: str) -> None:
        """Probe ``table`` and wait for any response, enforcing the connection timeout regardless of JDBC driver."""

        def probe() -> None:
            # The table may not exist yet. Any other error is raised again, with its cause, during the load.
            with suppress(PySparkException, Py4JError):
                spark.read.jdbc(self.url, table, properties=self.properties)

        probe_thread = threading.Thread(target=probe, daemon=True)
        probe_thread.start()
        probe_thread.join(self.connect_timeout_s)
        if probe_thread.is_alive():
            raise DatabaseTimeoutError(
                f"The database did not answer within {self.connect_timeout_s} s"
            )

    def read_series(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a published series."""
        return to_database_types(
            spark.read.jdbc(self.url, table, properties=self.properties)
        )

    def replace_series(self, series: DataFrame, table: str) -> int:
        """Drop, recreate and load a table, and return its resulting row count.

        A series has only one row per year, so it is written over a single connection in one transaction.
        """
        if self.url.startswith(_IN_MEMORY_URL_PREFIX) and not workspace.runs_locally(
            series.sparkSession
        ):
            raise ConfigurationError(
                f"Executors cannot reach an in-memory database; set {SETTING_PREFIX}url"
            )
        self._await_answer(series.sparkSession, table)
        writer = (
            to_database_types(series)
            .repartition(1)
            .write.option("createTableColumnTypes", TABLE_COLUMNS)
        )
        writer.jdbc(self.url, table, mode="overwrite", properties=self.properties)
        row_count = self.read_series(series.sparkSession, table).count()
        log.info("Loaded %d rows into table %s", row_count, table)
        return row_count
