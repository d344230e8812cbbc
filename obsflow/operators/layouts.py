"""Reconcile the by-year and by-station layouts of the archive and explain their differences.

The layouts are unioned and aggregated together. This needs one shuffle with partial aggregation,
whereas a join would shuffle both archives in full and send all rows of a skewed station key to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, try_divide, when

from obsflow.functions.agreement import (
    PASS_THRESHOLD_PCT,
    TOLERANCE,
    meets_threshold,
    within_tolerance,
)
from obsflow.functions.numeric import is_finite, percentage, sum_if, weighted_mean
from obsflow.functions.parsing import from_tenths
from obsflow.operators.observations import (
    explode_month,
    aggregate_per_day,
    parse_unflagged_by_month,
)
from obsflow.operators.readings import (
    BY_STATION,
    BY_YEAR,
    QualityRule,
    parse_layout_readings,
    union_layouts,
)
from obsflow.operators.series import get_elements_with_valid_divisor
from obsflow.workspace import materialize


def _value_for_layout(layout: str, column: str) -> Column:
    return when(col("layout") == layout, col(column))


def _aggregate_temperatures_by_layout(
    year_lines: DataFrame, station_lines: DataFrame, *group_keys: str
) -> DataFrame:
    from_stations = _value_for_layout(BY_STATION, "number")
    from_years = _value_for_layout(BY_YEAR, "number")
    return (
        parse_layout_readings(year_lines, station_lines)
        .groupBy(*group_keys)
        .agg(
            count(from_stations).alias("readings_from_stations"),
            count(from_years).alias("readings_from_years"),
            from_tenths(avg(from_stations)).alias("avg_temp_from_stations"),
            from_tenths(avg(from_years)).alias("avg_temp_from_years"),
        )
    )


def _match_status(tolerance: float, *, only_stations: str, only_years: str) -> Column:
    from_stations = col("avg_temp_from_stations")
    from_years = col("avg_temp_from_years")
    return (
        when(from_years.isNull(), only_stations)
        .when(from_stations.isNull(), only_years)
        .when(within_tolerance(from_stations, from_years, tolerance), "match")
        .otherwise("mismatch")
    )


def compare_yearly_means(
    year_lines: DataFrame, station_lines: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare the layouts' yearly means. ``status`` is ``waiting`` until both exist. Supports streaming input."""
    status = _match_status(tolerance, only_stations="waiting", only_years="waiting")
    return _aggregate_temperatures_by_layout(year_lines, station_lines, "year").select(
        "year", "avg_temp_from_stations", "avg_temp_from_years", status.alias("status")
    )


def reconcile_station_years(
    year_lines: DataFrame, station_lines: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return counts, means and a match ``status`` for every station and year with a reading in either layout."""
    status = _match_status(
        tolerance, only_stations="only_stations", only_years="only_years"
    )
    return _aggregate_temperatures_by_layout(
        year_lines, station_lines, "station_id", "year"
    ).withColumn("status", status)


def reconcile_elements(
    year_lines: DataFrame,
    station_lines: DataFrame,
    element_units: DataFrame,
    tolerance: float = TOLERANCE,
    threshold_pct: float = PASS_THRESHOLD_PCT,
) -> DataFrame:
    """Return the match rate and pass/fail result per listed element, applying the tolerance in the element's unit."""
    means = (
        parse_layout_readings(year_lines, station_lines, element=None)
        .groupBy("element", "year")
        .agg(
            *(
                avg(_value_for_layout(layout, "number")).alias(layout)
                for layout in (BY_STATION, BY_YEAR)
            )
        )
    )
    from_stations, from_years = (
        col(layout) / col("divisor") for layout in (BY_STATION, BY_YEAR)
    )
    return (
        get_elements_with_valid_divisor(element_units)
        .join(means, "element", "left")
        .groupBy("element")
        .agg(
            count_if(from_stations.isNotNull() & from_years.isNotNull()).alias("total"),
            count_if(from_stations.isNull() != from_years.isNull()).alias("one_sided"),
            count_if(within_tolerance(from_stations, from_years, tolerance)).alias(
                "matched"
            ),
        )
        .withColumn("match_pct", percentage(col("matched"), col("total")))
        .withColumn("passed", meets_threshold(col("match_pct"), threshold_pct))
    )


def diff_daily_values(year_lines: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Return every station, date and element whose daily value differs between layouts or is missing from one."""
    from_years = col("value_from_years")
    from_stations = col("value_from_stations")
    mismatch_type = (
        when(from_stations.isNull(), "only_years")
        .when(from_years.isNull(), "only_stations")
        .otherwise("different_value")
    )
    is_mismatch = ~from_years.eqNullSafe(from_stations)
    # Shuffle and compare packed months, then explode only the mismatched ones into daily rows.
    packed_months = (
        union_layouts(
            parse_unflagged_by_month(year_lines),
            parse_unflagged_by_month(station_lines),
        )
        .withColumns(
            {
                "day_in_years": _value_for_layout(BY_YEAR, "day"),
                "day_in_stations": _value_for_layout(BY_STATION, "day"),
            }
        )
        .groupBy("month_key")
        .agg(
            aggregate_per_day(F.max, "day_in_years").alias("value_from_years"),
            aggregate_per_day(F.max, "day_in_stations").alias("value_from_stations"),
        )
    )
    daily_values = explode_month(
        packed_months.filter(is_mismatch), "value_from_years", "value_from_stations"
    )
    return daily_values.filter(is_mismatch).withColumn("difference", mismatch_type)


def explain_yearly_gap(year_lines: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Decompose each year's gap between the series into a quality-rule component and a data component.

    The baseline is the by-year data under the strict rule, which shares its data with one series and
    its rule with the other. ``unpaired_*`` count the strictly valid lines with no match in the other layout.
    """
    passes_strict = col("strict")
    value = col("number")
    by_year_count = col(BY_YEAR)
    by_station_count = col(BY_STATION)
    line_counts = (
        parse_layout_readings(year_lines, station_lines)
        .groupBy(
            "line",
            "year",
            "number",
            QualityRule.STRICT.accepts(col("q_flag")).alias("strict"),
        )
        .agg(
            *(
                count_if(col("layout") == layout).alias(layout)
                for layout in (BY_YEAR, BY_STATION)
            )
        )
    )
    yearly_stats = line_counts.groupBy("year").agg(
        from_tenths(weighted_mean(value, by_year_count)).alias("lenient_years"),
        from_tenths(weighted_mean(value, when(passes_strict, by_year_count))).alias(
            "strict_years"
        ),
        from_tenths(weighted_mean(value, by_station_count)).alias("strict_stations"),
        sum_if(
            passes_strict & (by_year_count > by_station_count),
            by_year_count - by_station_count,
        ).alias("unpaired_years"),
        sum_if(
            passes_strict & (by_station_count > by_year_count),
            by_station_count - by_year_count,
        ).alias("unpaired_stations"),
    )
    return yearly_stats.filter(
        col("strict_years").isNotNull() & col("strict_stations").isNotNull()
    ).select(
        "year",
        (col("strict_stations") - col("lenient_years")).alias("total_gap"),
        (col("strict_years") - col("lenient_years")).alias("rule_gap"),
        (col("strict_stations") - col("strict_years")).alias("data_gap"),
        "unpaired_years",
        "unpaired_stations",
    )


def compute_gap_by_station(
    year_lines: DataFrame, station_lines: DataFrame
) -> DataFrame:
    """Compute each station's ``contribution_c`` to the yearly ``total_gap`` (by-station mean minus by-year mean).

    In each layout, a station's weighted deviation is the sum of its deviations from the by-year mean,
    divided by that layout's reading count. Its contribution is the difference between its two weighted
    deviations, and a year's contributions sum to the gap. Years are excluded unless both means are finite.
    """
    layouts = (BY_STATION, BY_YEAR)
    count_cols, sum_cols = (
        [f"{measure}_{layout}" for layout in layouts] for measure in ("count", "sum")
    )
    station_totals = (
        parse_layout_readings(year_lines, station_lines)
        .groupBy("year", "station_id")
        .agg(
            *(
                count(_value_for_layout(layout, "number")).alias(name)
                for layout, name in zip(layouts, count_cols)
            ),
            *(
                sum_if(col("layout") == layout, col("number")).alias(name)
                for layout, name in zip(layouts, sum_cols)
            ),
        )
    )
    station_totals = materialize(station_totals, "station-year-sums")
    yearly_totals = station_totals.groupBy("year").agg(
        *(F.sum(name).alias(f"all_{name}") for name in count_cols + sum_cols)
    )

    def compute_mean(layout: str) -> Column:
        return try_divide(f"all_sum_{layout}", f"all_count_{layout}")

    def compute_weighted_deviation(layout: str) -> Column:
        return try_divide(
            col(f"sum_{layout}") - col(f"count_{layout}") * compute_mean(BY_YEAR),
            f"all_count_{layout}",
        )

    gaps = yearly_totals.withColumn(
        "total_gap", from_tenths(compute_mean(BY_STATION) - compute_mean(BY_YEAR))
    )
    # There are at most 10,999 years, so the table is small enough to broadcast.
    return station_totals.join(
        broadcast(gaps.filter(is_finite(col("total_gap")))), "year"
    ).select(
        "year",
        "station_id",
        col(f"count_{BY_STATION}").alias("readings_from_stations"),
        col(f"count_{BY_YEAR}").alias("readings_from_years"),
        from_tenths(
            compute_weighted_deviation(BY_STATION) - compute_weighted_deviation(BY_YEAR)
        ).alias("contribution_c"),
        "total_gap",
    )
