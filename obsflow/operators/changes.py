"""Change data capture (CDC) for observations: inserts, updates and deletes.

The feed contains duplicate and out-of-order messages. For each key, the change with the latest
``issued_at``, then ``change_id``, wins. A delete is stored as a tombstone with a null value, so an older
change cannot restore the key. Applying changes is therefore idempotent and independent of order and batching.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    dayofmonth,
    getbit,
    lit,
    posexplode,
    struct,
    trunc,
    when,
    year,
)

from obsflow.functions.validation import (
    OBSERVATION_KEY,
    is_observation,
    is_unflagged_observation,
    observation_columns,
    rejection_reason,
)
from obsflow.operators.observations import aggregate_per_day, rebalance_by_year
from obsflow.operators.skew import with_row_number_and_lead
from obsflow.workspace import materialize

INSERT, UPDATE, DELETE = CHANGE_TYPES = ("insert", "update", "delete")
STATE_SCHEMA = "station_id STRING, obs_date DATE, element STRING, issued_at TIMESTAMP, change_id BIGINT, data_value INT, year INT"

_REVISION_COLUMNS = ["issued_at", "change_id", "data_value"]


def _has_known_type() -> Column:
    return coalesce(col("change_type").isin(*CHANGE_TYPES), lit(False))


def is_valid_change() -> Column:
    """Check that a change has a known type and a valid observation line. The result is never null."""
    return _has_known_type() & coalesce(is_observation(col("line")), lit(False))


def parse_valid_changes(changes: DataFrame) -> DataFrame:
    """Parse valid changes, keeping duplicates. ``data_value`` is null for deletes and flagged lines."""
    line = col("line")
    columns = observation_columns(line)
    sets_value = (col("change_type") != DELETE) & is_unflagged_observation(line)
    columns["data_value"] = when(sets_value, columns["data_value"])
    return (
        changes.filter(is_valid_change())
        .withColumns(columns)
        .select(*OBSERVATION_KEY, *_REVISION_COLUMNS, "change_type")
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated, unparsed invalid changes with their rejection ``reason``."""
    reason = when(~_has_known_type(), "bad_change_type").otherwise(
        rejection_reason(col("line"))
    )
    return changes.filter(~is_valid_change()).distinct().withColumn("reason", reason)


def _to_state_schema(df: DataFrame) -> DataFrame:
    return df.select(
        *OBSERVATION_KEY, *_REVISION_COLUMNS, year("obs_date").alias("year")
    )


def build_initial_state(daily_values: DataFrame) -> DataFrame:
    """Convert daily values to ``STATE_SCHEMA`` with null change metadata, so any change supersedes them."""
    null_metadata = {
        "issued_at": lit(None).cast("timestamp"),
        "change_id": lit(None).cast("long"),
    }
    return _to_state_schema(daily_values.withColumns(null_metadata))


def get_latest_changes(valid_changes: DataFrame) -> DataFrame:
    """Return the latest change for each key, in ``STATE_SCHEMA``."""
    latest = valid_changes.groupBy(*OBSERVATION_KEY).agg(
        F.max(struct(*_REVISION_COLUMNS)).alias("winner")
    )
    return _to_state_schema(latest.select(*OBSERVATION_KEY, "winner.*"))


def _has_change_metadata() -> Column:
    return col("issued_at").isNotNull() | col("change_id").isNotNull()


def _resolve_revisions(
    state: DataFrame, revisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows for the revised keys, and each key's latest revision, existing or incoming."""
    matched_state = _to_state_schema(
        state.join(revisions, OBSERVATION_KEY, "left_semi")
    )
    return matched_state, get_latest_changes(
        matched_state.unionByName(_to_state_schema(revisions))
    )


def apply_changes(state: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_changes`` into a table in ``STATE_SCHEMA``.

    Both inputs are read more than once, so they should be materialized.

    The state is only filtered by the revised keys. If there are few keys, Spark broadcasts them and
    shuffles only the matching state rows. If there are many, archived values are shuffled once: any
    revision with change metadata supersedes them, so they can skip conflict resolution.
    """
    candidates = (
        state.filter(_has_change_metadata())
        if revisions.filter(~_has_change_metadata()).isEmpty()
        else state
    )
    return _to_state_schema(
        state.join(revisions, OBSERVATION_KEY, "left_anti")
    ).unionByName(_resolve_revisions(candidates, revisions)[1])


def _get_unrevised_state_by_year(df: DataFrame) -> DataFrame:
    """Return the state of the keys that have no change metadata in any row of ``df``.

    Each month is shuffled as one row: an array of daily values and a bitmask of its ``unrevised`` days.
    """
    days = df.withColumns(
        {"month_start": trunc("obs_date", "month"), "day": dayofmonth("obs_date")}
    )
    day_bit = call_function("shiftleft", lit(1), col("day") - 1)
    unrevised_mask = bit_or(day_bit) - bit_or(
        when(_has_change_metadata(), day_bit).otherwise(0)
    )
    packed_months = days.groupBy("station_id", "element", "month_start").agg(
        aggregate_per_day(F.max).alias("day_values"), unrevised_mask.alias("unrevised")
    )
    return build_initial_state(
        rebalance_by_year(packed_months.filter(col("unrevised") != 0), "month_start")
        .select("*", posexplode("day_values").alias("slot", "data_value"))
        .filter(getbit("unrevised", "slot") == 1)
        .withColumn("obs_date", date_add("month_start", col("slot")))
    )


def apply_changes_by_year(state: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the same rows as ``apply_changes``, partitioned by year and ready to write.

    Nearly all rows are archived values. These are packed by month for the merge and the repartitioning,
    regardless of the number of revisions. Only rows with change metadata are shuffled individually.
    """
    revised = apply_changes(
        state.filter(_has_change_metadata()), revisions.filter(_has_change_metadata())
    )
    unrevised = _get_unrevised_state_by_year(
        _to_state_schema(state).unionByName(_to_state_schema(revisions))
    )
    return unrevised.unionByName(rebalance_by_year(revised, "obs_date"))


def get_current_values(state: DataFrame) -> DataFrame:
    """Return the non-null values in the state, each with the ``change_id`` that set it, if any."""
    return state.filter(col("data_value").isNotNull()).select(
        *OBSERVATION_KEY, "data_value", "change_id"
    )


def yearly_sums(state: DataFrame) -> DataFrame:
    """Return the count (``days``) and sum (``total``) of the state's non-null values per year."""
    return state.groupBy("year").agg(
        count("data_value").alias("days"), F.sum("data_value").alias("total")
    )


def compute_yearly_deltas(state: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return signed deltas that sum to the net effect of ``apply_changes`` on ``yearly_sums``."""
    removed, added = map(yearly_sums, _resolve_revisions(state, revisions))
    return added.unionByName(
        removed.withColumns({"days": -col("days"), "total": -col("total")})
    )


def observation_history(daily_values: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each changed key. A version is valid from its issue time until the next one's.

    The archived value, if there is one, is version 0 and has a null ``valid_from``.
    """
    revisions = materialize(
        parse_valid_changes(changes).drop("change_type").distinct(), "revisions"
    )
    revised_versions = with_row_number_and_lead(
        revisions, OBSERVATION_KEY, ["issued_at", "change_id"]
    ).select(
        *OBSERVATION_KEY,
        col("position").cast("int").alias("version"),
        "data_value",
        col("issued_at").alias("valid_from"),
        col("following").alias("valid_to"),
    )
    first_change = revisions.groupBy(*OBSERVATION_KEY).agg(
        F.min("issued_at").alias("valid_to")
    )
    archived_versions = daily_values.join(first_change, OBSERVATION_KEY).select(
        *OBSERVATION_KEY, lit(0).alias("version"), "data_value", "valid_to"
    )
    return revised_versions.unionByName(archived_versions, allowMissingColumns=True)


def get_values_as_of(
    daily_values: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the values, applying only changes issued at or before ``as_of``."""
    revisions = materialize(
        get_latest_changes(
            parse_valid_changes(changes.filter(col("issued_at") <= as_of))
        ),
        "revisions",
    )
    return get_current_values(
        apply_changes(
            build_initial_state(materialize(daily_values, "daily-values")), revisions
        )
    )
