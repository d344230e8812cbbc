"""Streaming jobs that consume the change feed, which delivers duplicate and out-of-order messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    floor,
    lag,
    month,
    unix_micros,
    when,
)

from obsflow.functions.dates import utc_date
from obsflow.functions.parsing import from_tenths
from obsflow.functions.validation import observation_columns
from obsflow.operators.changes import (
    CHANGE_TYPES,
    INSERT,
    is_valid_change,
    parse_valid_changes,
)
from obsflow.operators.readings import TMAX
from obsflow.operators.skew import salted_join
from obsflow.plans.daily_store import DailyStore
from obsflow.sources import files
from obsflow.sources.tables import append_new_rows, read_or_empty
from obsflow.sources.versioned import VersionedTable
from obsflow.streaming.job import StreamJob, build_summary_job
from obsflow.workspace import materialize

LATE_AFTER_DAYS = 7
SESSION_GAP_HOURS = 72
ALERT_SCHEMA = (
    "change_id BIGINT, station_id STRING, obs_date DATE, temp_c DOUBLE, record_c DOUBLE"
)

_MICROS_PER_HOUR = 3_600_000_000
_SLOTS_PER_PARTITION = 10


def deduplicate_changes(
    changes: DataFrame, copies_within: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``change_id``.

    By default duplicates may arrive at any time, so every id is kept in state. If the provider only redelivers
    within a known interval, such as ``90 days``, set ``copies_within`` to evict ids after it. The watermark
    uses arrival time rather than issue time, so even then no change is dropped as late.

    Streaming deduplication has no partial aggregation, so a burst of duplicates would all go to one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["change_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    pre_deduped = changes.mapInArrow(deduplicate_batches, changes.schema)
    if copies_within is None:
        return pre_deduped.dropDuplicates(["change_id"])
    watermarked = pre_deduped.withColumn(
        "arrived_at", current_timestamp()
    ).withWatermark("arrived_at", copies_within)
    return watermarked.dropDuplicatesWithinWatermark(["change_id"]).drop("arrived_at")


def upsert_job(changes: DataFrame, folder: str) -> StreamJob:
    """Upsert each micro-batch into the ``DailyStore`` at ``folder``, which may be empty or already populated.

    The store resolves which change is the latest, so the stream itself is stateless. Batches are
    appended as pending changes until ``DailyStore.fold_pending`` merges them.
    """
    store = DailyStore(changes.sparkSession, folder)

    def read_state() -> DataFrame:
        state = store.state().withColumn("removed", col("data_value").isNull())
        return state.select(
            "station_id",
            "obs_date",
            "element",
            "change_id",
            "issued_at",
            "data_value",
            "removed",
        )

    return StreamJob(changes, folder, "append", store.defer, read_state)


def feed_health_job(
    changes: DataFrame,
    folder: str,
    late_after_days: int = LATE_AFTER_DAYS,
    copies_within: str | None = None,
) -> StreamJob:
    """Count distinct changes per UTC day by change type, along with invalid changes and late inserts."""
    kind = col("kind")
    issue_date = utc_date(col("issued_at"))
    delay_days = datediff(issue_date, observation_columns(col("line"))["obs_date"])
    classified = changes.select(
        "change_id",
        issue_date.alias("issue_date"),
        when(is_valid_change(), col("change_type")).alias("kind"),
        (delay_days > late_after_days).alias("late"),
    )
    health_metrics = (
        deduplicate_changes(classified, copies_within)
        .groupBy("issue_date")
        .agg(
            count("*").alias("changes"),
            *(
                count_if(kind == change_type).alias(f"{change_type}s")
                for change_type in CHANGE_TYPES
            ),
            count_if(kind.isNull()).alias("unusable"),
            count_if((kind == INSERT) & col("late")).alias("late_inserts"),
        )
    )
    return build_summary_job(health_metrics, folder)


def _merge_spans_into_sessions(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each station's consecutive spans into a session when they are at most ``gap_micros`` apart."""
    station_window = Window.partitionBy("station_id").orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(station_window)
    )
    return (
        spans.withColumn("after_outage", idle_micros > gap_micros)
        .withColumn("session", count_if("after_outage").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("inserts").alias("inserts"),
        )
        .drop("session")
    )


def station_sessions_job(
    changes: DataFrame,
    folder: str,
    gap_hours: int = SESSION_GAP_HOURS,
    copies_within: str | None = None,
) -> StreamJob:
    """Sessionize each station's inserts, starting a new session after more than ``gap_hours`` of inactivity.

    Time is bucketed into slots as long as the gap, so a station's inserts in one slot share a session and
    are aggregated into one span. Unlike a session window, which without a watermark must emit every session
    in every batch, this emits only the spans that changed. A late insert that bridges two sessions needs
    no retraction, because spans are merged into sessions on read.
    """
    gap_micros = gap_hours * _MICROS_PER_HOUR
    inserts = parse_valid_changes(changes).filter(col("change_type") == INSERT)
    spans = (
        deduplicate_changes(
            inserts.select("change_id", "station_id", "issued_at"), copies_within
        )
        .groupBy(
            "station_id", floor(unix_micros("issued_at") / gap_micros).alias("slot")
        )
        .agg(
            F.min("issued_at").alias("first_at"),
            F.max("issued_at").alias("last_at"),
            count("*").alias("inserts"),
        )
        .withColumn("period", floor(col("slot") / _SLOTS_PER_PARTITION))
    )
    table = VersionedTable(
        changes.sparkSession,
        files.join(folder, "spans"),
        spans.schema,
        partition="period",
    )

    def upsert_spans(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, ["station_id", "slot"], "left_anti").unionByName(
            updates
        )

    def write_spans(batch: DataFrame) -> None:
        try:
            table.merge(batch.persist(), upsert_spans)
        finally:
            batch.unpersist()

    return StreamJob(
        spans,
        folder,
        "update",
        write_spans,
        lambda: _merge_spans_into_sessions(table.read(), gap_micros),
    )


def record_alerts_job(changes: DataFrame, records: DataFrame, folder: str) -> StreamJob:
    """Append an alert for each incoming TMAX above its station's record from ``compute_monthly_record_highs``.

    An alert is appended only if its ``change_id`` is not already in the table, which handles both
    redelivered changes and replayed batches without streaming state.
    """
    spark = changes.sparkSession
    alerts_path = files.join(folder, "alerts")
    records = materialize(records, "monthly-records")
    value = col("data_value")
    tmax_df = (
        parse_valid_changes(changes)
        .filter((col("element") == TMAX) & value.isNotNull())
        .select(
            "change_id",
            "station_id",
            "obs_date",
            month("obs_date").alias("month"),
            value,
        )
    )

    def write_alerts(batch: DataFrame) -> None:
        joined = salted_join(
            batch.distinct(), records, ["station_id", "month"], ["change_id"]
        )
        alerts = joined.filter(value > col("record")).select(
            "change_id",
            "station_id",
            "obs_date",
            from_tenths(value).alias("temp_c"),
            from_tenths(col("record")).alias("record_c"),
        )
        append_new_rows(alerts, alerts_path, key="change_id")

    return StreamJob(
        tmax_df,
        folder,
        "append",
        write_alerts,
        lambda: read_or_empty(spark, alerts_path, ALERT_SCHEMA),
    )
