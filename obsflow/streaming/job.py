"""Common structure for streaming jobs: an output folder, a checkpoint inside it, and an idempotent sink.

On restart, Spark replays the in-progress micro-batch. Every sink produces the same table when a batch
is written twice, which gives exactly-once results. No job sets an event-time watermark: the archive
corrects observations that are decades old, and nothing may be dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from obsflow.session import default_settings
from obsflow.sources import files
from obsflow.sources.versioned import VersionedTable

# The feed jobs keep every change id in state, which grows too large for the executor heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and to ``read`` the current output."""

    stream: DataFrame
    folder: str
    output_mode: str
    store_batch: Callable[[DataFrame], None]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every`` (e.g. ``5 minutes``), or ``availableNow`` if unset.

        State is stored in RocksDB unless the session configures another provider. The query copies the
        settings at startup, so the caller's session is left unchanged.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with default_settings(self.stream.sparkSession, ROCKSDB_STATE_STORE_SETTINGS):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", files.join(self.folder, "checkpoint"))
                .foreachBatch(lambda batch, _: self.store_batch(batch))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored result."""
        self.start().awaitTermination()
        return self.read()


def build_summary_job(summary: DataFrame, folder: str) -> StreamJob:
    """Build a job that rewrites a small streaming aggregate (one row per year or day) in full after each batch."""
    table = VersionedTable(
        summary.sparkSession, files.join(folder, "summary"), summary.schema
    )
    return StreamJob(
        summary,
        folder,
        "complete",
        lambda batch: table.replace(batch.repartition(1)),
        table.read,
    )
