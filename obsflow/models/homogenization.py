"""Detect and correct artificial shifts in station records by comparing them with their neighbours.

Weather and climate signals are shared with neighbours and cancel in the difference series; a relocation
or instrument change does not. Each pass searches every segment between a station's known breakpoints for
a step change and estimates its size against each neighbour. A real shift also appears, more weakly, at
the neighbours, so only the strongest of the candidates close in both space and time is accepted before
retesting. The approach is based on pairwise homogenization (Menne and Williams, 2009).

A new breakpoint lies strictly inside a segment, so none is detected twice and the loop terminates. Passes
write only the small breakpoint table: the differences are materialized once and corrected on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lag,
    least,
    lit,
    median,
    months_between,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from obsflow.functions.numeric import weighted_mean
from obsflow.operators.climatology import departure_from_normal
from obsflow.operators.screening import join_neighbour_values
from obsflow.operators.skew import salted_join
from obsflow.operators.trends import find_best_splits
from obsflow.workspace import materialize

# Records have gaps, so this many neighbours are needed for a few to have data in any given month.
COMPARED_NEIGHBOURS = 8
SHIFT_SCHEMA = "station_id STRING, break_month DATE, shift_c DOUBLE, strength DOUBLE, neighbours INT"

_BREAK_KEY = ["station_id", "break_month"]


@dataclass(frozen=True)
class ShiftCriteria:
    """Thresholds for classifying a step change as an artificial shift."""

    # Squared t statistic. Testing every month as a breakpoint raises the 1% critical value to about 13.
    min_strength: float = 16.0
    min_shift_c: float = 0.5
    min_segment_months: int = 6
    # With a single neighbour, the shift could belong to either station.
    min_neighbours: int = 2
    # Years on each side used to estimate a step's size, limited to exclude undetected breakpoints.
    measured_years: int = 8
    # Candidates at neighbouring stations within this many months may reflect the same shift.
    rival_months: int = 24


@dataclass(frozen=True)
class HomogenizationResult:
    """Monthly means with ``adjusted_c``, the shifts that were removed, and the number of passes."""

    monthly: DataFrame
    shifts: DataFrame
    passes: int


def _group_breaks_by_station(
    breaks: DataFrame, station_col: str, output_col: str
) -> DataFrame:
    """Collect each station's breakpoints into a sorted array."""
    sorted_breaks = sort_array(collect_list(struct("break_month", "shift_c")))
    return breaks.groupBy(col("station_id").alias(station_col)).agg(
        sorted_breaks.alias(output_col)
    )


def _segment_index(breaks_col: str) -> Column:
    """Count the breakpoints at or before the row's month."""
    return zeroifnull(
        array_size(
            F.filter(breaks_col, lambda brk: brk["break_month"] <= col("month_start"))
        )
    )


def _cumulative_correction(breaks_col: str) -> Column:
    """Sum all shifts after the row's month, giving the correction that aligns it with the latest segment."""
    later_breaks = F.filter(
        breaks_col, lambda brk: brk["break_month"] > col("month_start")
    )
    return zeroifnull(
        aggregate(later_breaks, lit(0.0), lambda acc, brk: acc + brk["shift_c"])
    )


def _with_segments(
    differences: DataFrame, station_breaks: DataFrame, neighbour_breaks: DataFrame
) -> DataFrame:
    """Add both stations' breakpoints and segment indices to the differences, partitioned by station."""
    breaks_by_neighbour = _group_breaks_by_station(
        neighbour_breaks, "neighbour_id", "theirs"
    )
    return (
        salted_join(
            differences, breaks_by_neighbour, ["neighbour_id"], ["station_id"], "left"
        )
        .repartition("station_id")
        .join(
            _group_breaks_by_station(station_breaks, "station_id", "own"),
            "station_id",
            "left",
        )
        .withColumns(
            {
                "segment": _segment_index("own"),
                "their_segment": _segment_index("theirs"),
            }
        )
    )


def _detect_steps(pairs: DataFrame, criteria: ShiftCriteria) -> DataFrame:
    """Return ``break_month`` and ``strength`` for each segment with a significant step in the median difference."""
    median_anomalies = (
        pairs.withColumn(
            "corrected",
            col("difference")
            + _cumulative_correction("own")
            - _cumulative_correction("theirs"),
        )
        .withColumn(
            "unusual",
            departure_from_normal("corrected", record=("station_id", "neighbour_id")),
        )
        .groupBy("station_id", "segment", "month_start")
        .agg(median("unusual").alias("unusual"), F.count("unusual").alias("neighbours"))
        .filter(col("neighbours") >= criteria.min_neighbours)
    )
    residual_variance = greatest(
        (col("total_squares") - col("score")) / (col("months") - 2), lit(1e-9)
    )
    return (
        find_best_splits(
            median_anomalies,
            "unusual",
            criteria.min_segment_months,
            record=("station_id", "segment"),
        )
        .select(*_BREAK_KEY, (col("score") / residual_variance).alias("strength"))
        .filter(col("strength") >= criteria.min_strength)
    )


def _measure_steps(pairs: DataFrame, criteria: ShiftCriteria) -> DataFrame:
    """Return ``shift_c`` and ``neighbours`` for station breakpoints that meet the size and neighbour thresholds.

    Only matching calendar months are compared, so that gaps in the records do not bias the estimates.
    Comparisons stay within one segment of the neighbour, so its shifts need not be known exactly.
    """
    values, years = col("values"), col("years")
    segment_window = Window.partitionBy(
        "station_id", "neighbour_id", "month", "their_segment"
    ).orderBy("segment")

    def slice_mean(start: Column) -> Column:
        return (
            aggregate(
                F.slice(values, start, years), lit(0.0), lambda acc, value: acc + value
            )
            / years
        )

    is_adjacent = lag("segment").over(segment_window) == col("segment") - 1
    return (
        pairs.withColumn("break_month", get("own.break_month", col("segment") - 1))
        .groupBy(*_BREAK_KEY, "segment", "neighbour_id", "month", "their_segment")
        .agg(
            sort_array(collect_list(struct("month_start", "difference")))[
                "difference"
            ].alias("values")
        )
        .withColumn("years", least(size(values), lit(criteria.measured_years)))
        .withColumns({"opening": slice_mean(lit(1)), "closing": slice_mean(-years)})
        .withColumn("change", col("opening") - lag("closing").over(segment_window))
        .withColumn(
            "weight",
            when(is_adjacent, 1 / (1 / years + 1 / lag(years).over(segment_window))),
        )
        .groupBy(*_BREAK_KEY, "neighbour_id")
        .agg(weighted_mean(col("change"), col("weight")).alias("change"))
        .groupBy(*_BREAK_KEY)
        .agg(
            median("change").alias("shift_c"),
            F.count("change").cast("int").alias("neighbours"),
        )
        .filter(
            (col("neighbours") >= criteria.min_neighbours)
            & (F.abs("shift_c") >= criteria.min_shift_c)
        )
    )


def _confirm_steps(
    candidates: DataFrame, pairs: DataFrame, criteria: ShiftCriteria
) -> DataFrame:
    confirmed = candidates.select(*_BREAK_KEY, "strength").join(
        _measure_steps(pairs, criteria), _BREAK_KEY
    )
    return materialize(
        confirmed.select(*_BREAK_KEY, "shift_c", "strength", "neighbours"),
        "confirmed-steps",
    )


def _join_neighbour_links(stations: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Inner join the neighbour links to ``stations``, matching ``neighbour_id`` to its ``station_id``."""
    targets = stations.withColumnRenamed("station_id", "neighbour_id")
    return salted_join(neighbours, targets, ["neighbour_id"], ["station_id"])


def _keep_local_maxima(
    steps: DataFrame, neighbours: DataFrame, criteria: ShiftCriteria
) -> DataFrame:
    """Drop steps outranked by a neighbour's step within ``rival_months`` (non-maximum suppression)."""
    ranks = steps.select(
        *_BREAK_KEY, struct(F.round("strength", 6), "station_id").alias("rank")
    )
    pairs = _join_neighbour_links(
        ranks.toDF("station_id", "rival_month", "rival"), neighbours
    ).join(ranks, "station_id")
    is_concurrent = (
        F.abs(months_between("break_month", "rival_month")) <= criteria.rival_months
    )
    return steps.join(
        pairs.filter(is_concurrent & (col("rival") > col("rank"))),
        _BREAK_KEY,
        "left_anti",
    )


def _find_breaks(
    differences: DataFrame, neighbours: DataFrame, criteria: ShiftCriteria
) -> tuple[DataFrame, int]:
    """Return all breakpoints as first estimated, and the pass count. Later passes retest only affected stations."""
    breaks = differences.sparkSession.read.schema(SHIFT_SCHEMA).parquet().limit(0)
    pending, passes = differences, 1
    while True:
        detected = materialize(
            _detect_steps(_with_segments(pending, breaks, breaks), criteria),
            "detected-steps",
        )
        provisional_breaks = breaks.unionByName(detected, allowMissingColumns=True)
        candidate_diffs = differences.join(detected, "station_id", "left_semi")
        confirmed = _confirm_steps(
            detected,
            _with_segments(candidate_diffs, provisional_breaks, breaks),
            criteria,
        )
        if confirmed.isEmpty():
            return breaks, passes
        breaks = materialize(
            breaks.unionByName(_keep_local_maxima(confirmed, neighbours, criteria)),
            "breaks",
        )
        changed_stations = confirmed.select("station_id")
        affected = (
            _join_neighbour_links(changed_stations, neighbours)
            .select("station_id")
            .union(changed_stations)
        )
        pending = differences.join(affected, "station_id", "left_semi")
        passes = passes + 1


def homogenize(
    means: DataFrame, neighbours: DataFrame, criteria: ShiftCriteria = ShiftCriteria()
) -> HomogenizationResult:
    """Correct ``compute_monthly_means`` output against the ``nearest_stations`` table until no shift remains.

    Once all breakpoints are known, their sizes are re-estimated and any below the threshold are dropped.
    Stations with too few neighbours are left unchanged.
    """
    neighbours = materialize(
        neighbours.select("station_id", "neighbour_id"), "neighbours"
    )
    means = materialize(means, "monthly-means")
    difference = (col("mean_c") - col("neighbour_value")).alias("difference")
    pairs = join_neighbour_values(means, neighbours, "mean_c")
    differences = materialize(
        pairs.select("station_id", "neighbour_id", "month_start", "month", difference),
        "pairs",
    )

    shifts, passes = _find_breaks(differences, neighbours, criteria)
    count, previous_count = shifts.count(), None
    while count and count != previous_count:
        affected_diffs = differences.join(shifts, "station_id", "left_semi")
        shifts = _confirm_steps(
            shifts, _with_segments(affected_diffs, shifts, shifts), criteria
        )
        count, previous_count = shifts.count(), count
    monthly = means.join(
        _group_breaks_by_station(shifts, "station_id", "own"), "station_id", "left"
    )
    adjusted = monthly.withColumn(
        "adjusted_c", col("mean_c") + _cumulative_correction("own")
    ).drop("own")
    return HomogenizationResult(adjusted, shifts, passes)


def homogenized_yearly_series(monthly: DataFrame) -> DataFrame:
    """Compute yearly mean temperature and anomaly from ``HomogenizationResult.monthly``, raw and corrected."""
    measures = {
        "raw_c": col("mean_c"),
        "homogenized_c": col("adjusted_c"),
        "raw_anomaly_c": departure_from_normal("mean_c"),
        "homogenized_anomaly_c": departure_from_normal("adjusted_c"),
    }
    return (
        monthly.withColumns(measures)
        .groupBy("year")
        .agg(
            F.count("*").alias("station_months"),
            count_if(col("adjusted_c") != col("mean_c")).alias("corrected_months"),
            *(avg(name).alias(name) for name in measures),
        )
    )
