"""Daily values and their yearly series, maintained incrementally from the change feed.

The raw archive is read once, by ``load``. Every later step works from the stored tables. Each
step commits atomically and is idempotent, so an interrupted step can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from obsflow.functions.parsing import from_tenths
from obsflow.operators import changes as feed
from obsflow.operators.observations import daily_values
from obsflow.operators.readings import TMAX
from obsflow.sources import files
from obsflow.sources.tables import CHANGE_SCHEMA, append_new_rows, read_or_empty
from obsflow.sources.versioned import VersionedTable

_QUARANTINE_SCHEMA = f"{CHANGE_SCHEMA}, reason STRING"
_SERIES_SCHEMA = "year INT, days BIGINT, avg_temp DOUBLE"
_SUMS_SCHEMA = "year INT, days BIGINT, total BIGINT, values_version INT"


def _build_year_partition_filter(revisions: DataFrame) -> Column:
    """Build a partition pruning filter for the revised years, of which there are at most 400."""
    years = [row.year for row in revisions.select("year").distinct().collect()]
    return col("year").isin(years) if years else lit(False)


class DailyStore:
    """A folder with the daily ``values`` of all or selected elements, their ``series``, and a ``quarantine``.

    ``merge`` rewrites the affected year partitions. Corrections are spread across all years, so merging
    each micro-batch would rewrite the whole table every time. Streaming jobs call ``defer`` instead,
    whose changes are immediately visible to readers (merge-on-read), and ``fold_pending`` runs on a schedule.
    """

    def __init__(
        self, spark: SparkSession, folder: str, elements: Sequence[str] | None = None
    ) -> None:
        self._spark = spark
        self._elements = elements
        self._quarantine_path = files.join(folder, "quarantine")
        self._series = VersionedTable(
            spark, files.join(folder, "series"), _SERIES_SCHEMA
        )
        self._sums = VersionedTable(spark, files.join(folder, "sums"), _SUMS_SCHEMA)
        self._pending = VersionedTable(
            spark, files.join(folder, "pending"), feed.STATE_SCHEMA
        )
        self.table = VersionedTable(
            spark,
            files.join(folder, "values"),
            feed.STATE_SCHEMA,
            "year",
            arranged=True,
        )

    def load(self, lines: DataFrame) -> None:
        """Fully reload the daily values from raw archive lines, discarding all merged and pending changes."""
        self.table.replace(
            feed.build_initial_state(daily_values(lines, self._elements, by_year=True))
        )
        self._pending.drain(lambda _: None)

    def merge(self, changes: DataFrame) -> None:
        """Merge valid changes into the ``values`` table and quarantine invalid ones."""
        self.defer(changes)
        self.fold_pending()

    def defer(self, changes: DataFrame) -> None:
        """Append valid changes to the ``pending`` table and quarantine invalid ones."""
        append_new_rows(
            feed.get_invalid_changes(changes), self._quarantine_path, key="change_id"
        )
        valid_changes = feed.parse_valid_changes(changes)
        if self._elements is not None:
            valid_changes = valid_changes.filter(col("element").isin(*self._elements))
        self._pending.append(feed.get_latest_changes(valid_changes))

    def fold_pending(self) -> None:
        """Compact pending changes into the ``values`` table by rewriting the affected year partitions."""
        self._pending.drain(
            lambda pending: self.table.merge(pending, feed.apply_changes_by_year)
        )

    def state(self) -> DataFrame:
        """Return the latest revision of every key, including tombstones."""
        # Read pending first, so a compaction between the two reads applies its changes twice instead of hiding them.
        pending = self._pending.read()
        stored_df = self.table.read()
        year_filter = _build_year_partition_filter(pending)
        return feed.apply_changes(stored_df.filter(year_filter), pending).unionByName(
            stored_df.filter(~year_filter)
        )

    def values(self) -> DataFrame:
        """Return the current daily values, each with the change that set it, if any."""
        return feed.get_current_values(self.state())

    def quarantine(self) -> DataFrame:
        """Return all invalid changes seen so far, deduplicated, with their rejection reasons."""
        return read_or_empty(self._spark, self._quarantine_path, _QUARANTINE_SCHEMA)

    def refresh_series(self) -> DataFrame:
        """Incrementally refresh the stored TMAX series and return the new snapshot: ``year, days, avg_temp``.

        Deltas from pending changes are added to the stored yearly sums. Both are integers, so the
        result exactly matches a full recomputation.
        """
        is_tmax = col("element") == TMAX
        pending = self._pending.read().filter(is_tmax)
        version = self.table.version()
        series = (
            self._refresh_sums(version)
            .unionByName(
                feed.compute_yearly_deltas(
                    self.table.read(version).filter(
                        is_tmax & _build_year_partition_filter(pending)
                    ),
                    pending,
                )
            )
            .groupBy("year")
            .agg(F.sum("days").alias("days"), F.sum("total").alias("total"))
            .filter(col("days") > 0)
            .select(
                "year",
                "days",
                from_tenths(col("total") / col("days")).alias("avg_temp"),
            )
        )
        self._series.replace(series)
        return self._series.read()

    def _refresh_sums(self, version: int) -> DataFrame:
        """Refresh and return the yearly TMAX sums at ``version``, reading only years rewritten since the last call."""
        stored_sums = self._sums.read()
        synced_version = stored_sums.agg(F.max("values_version")).first()[0] or 0
        if synced_version != version:
            changed_values = self.table.read_changed(
                since=synced_version, until=version
            ).filter(col("element") == TMAX)
            unchanged_sums = stored_sums.filter(
                col("year").isin(
                    self.table.unchanged_partitions(since=synced_version, until=version)
                )
            )
            sums = feed.yearly_sums(changed_values).unionByName(
                unchanged_sums.drop("values_version")
            )
            self._sums.replace(sums.withColumn("values_version", lit(version)))
        return self._sums.read().drop("values_version")
