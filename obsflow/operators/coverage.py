"""Station reporting coverage and imputation of missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    lag,
    lead,
    length,
    lit,
    median,
    sequence,
    split,
    stddev_samp,
    substring,
    trunc,
    when,
    year,
)

from obsflow.functions.daily import station_window
from obsflow.functions.numeric import bit_mask
from obsflow.functions.parsing import from_tenths
from obsflow.operators.observations import unpack_days_by_station
from obsflow.operators.skew import salted_join
from obsflow.workspace import materialize


def _compute_monthly_coverage(observations: DataFrame) -> DataFrame:
    """Compute the ``days`` reported, first and last date, and longest inner gap per station, element and month.

    Only presence matters, so each month is shuffled as a bitmask with one bit per day.
    """
    mask = col("mask")
    last_day = length(F.bin(mask))
    first_day = bit_count(mask.bitwiseXOR(mask - 1))
    # Take the bits from the last reported day back to the first and split on "1" to get the runs of missing days.
    gaps = split(substring(F.bin(mask), 1, last_day - first_day + 1), "1")
    return (
        observations.groupBy(
            "station_id", "element", trunc("obs_date", "month").alias("month_start")
        )
        .agg(bit_or(bit_mask(dayofmonth("obs_date") - 1)).alias("mask"))
        .select(
            "station_id",
            "element",
            bit_count(mask).alias("days"),
            date_add("month_start", first_day - 1).alias("first_date"),
            date_add("month_start", last_day - 1).alias("last_date"),
            length(array_max(gaps)).alias("inner_gap"),
        )
    )


def station_coverage(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the date range, completeness and longest gap per station and element, and flag listed stations."""
    previous_date = lag("last_date").over(
        Window.partitionBy("station_id", "element").orderBy("first_date")
    )
    span_days = datediff(F.max("last_date"), F.min("first_date")) + 1
    return (
        _compute_monthly_coverage(observations)
        .repartition("station_id")
        .withColumn("previous_date", previous_date)
        .groupBy("station_id", "element")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("days").alias("days"),
            count_if(~year("first_date").eqNullSafe(year("previous_date")))
            .cast("int")
            .alias("years"),
            (F.sum("days") / span_days).alias("completeness"),
            F.max(
                greatest("inner_gap", datediff("first_date", "previous_date") - 1)
            ).alias("longest_gap"),
        )
        .join(
            stations.select("station_id", lit(True).alias("listed")),
            "station_id",
            "left",
        )
        .fillna(False, "listed")
    )


def compute_network_turnover(observations: DataFrame) -> DataFrame:
    """Count active stations per year, split into new, continuing and resumed, and those in their final year."""
    history_window = Window.partitionBy("station_id").orderBy("year")
    years_since_previous = col("year") - col("previous")
    return (
        observations.select("station_id", year("obs_date").alias("year"))
        .distinct()
        .withColumns(
            {
                "previous": lag("year").over(history_window),
                "next": lead("year").over(history_window),
            }
        )
        .groupBy("year")
        .agg(
            count("*").alias("active"),
            count_if(years_since_previous.isNull()).alias("first_seen"),
            count_if(years_since_previous == 1).alias("continuing"),
            count_if(years_since_previous > 1).alias("resumed"),
            count_if(col("next").isNull()).alias("last_seen"),
        )
    )


def fill_short_gaps(packed_months: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Unpack the output of ``pack_tmax_months`` into daily rows and apply ``interpolate_gaps``."""
    return interpolate_gaps(unpack_days_by_station(packed_months), max_gap_days)


def interpolate_gaps(daily_values: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Interpolate linearly over the short gaps in each station's ``data_value``. Only estimated days are returned."""
    window = station_window()
    value = col("data_value")
    gap_days = col("gap_days")
    step = col("step")
    gap_columns = {
        "gap_days": datediff(lead("obs_date").over(window), "obs_date") - 1,
        "rise": lead(value).over(window) - value,
    }
    return (
        daily_values.withColumns(gap_columns)
        .filter(gap_days.between(1, max_gap_days))
        .withColumn("step", explode(sequence(lit(1), gap_days)))
        .select(
            "station_id",
            date_add("obs_date", step).alias("obs_date"),
            "gap_days",
            from_tenths(value + col("rise") * step / (gap_days + 1)).alias("temp_c"),
        )
    )


def fill_months_from_neighbours(
    monthly_means: DataFrame,
    neighbours: DataFrame,
    min_shared_months: int = 3,
    min_neighbours: int = 2,
) -> DataFrame:
    """Impute a station's missing monthly means from those of its ``nearest_stations``.

    Each neighbour's estimate is its own mean plus the average offset between the two stations.
    ``estimate_c`` is the median of these estimates, and ``spread_c`` is their standard deviation.
    """
    monthly_means = materialize(
        monthly_means.select("station_id", "month_start", "mean_c"), "monthly-means"
    )
    neighbours = materialize(
        neighbours.select("station_id", "neighbour_id"), "neighbours"
    )
    neighbour_means = monthly_means.withColumnsRenamed(
        {"station_id": "neighbour_id", "mean_c": "neighbour_c"}
    )
    pair_window = Window.partitionBy("station_id", "neighbour_id")
    difference = col("mean_c") - col("neighbour_c")
    offset = when(
        count(difference).over(pair_window) >= min_shared_months,
        avg(difference).over(pair_window),
    )
    return (
        salted_join(neighbours, neighbour_means, ["neighbour_id"], ["station_id"])
        .join(monthly_means, ["station_id", "month_start"], "left")
        .withColumn("proposal", col("neighbour_c") + offset)
        .filter(col("mean_c").isNull())
        .groupBy("station_id", "month_start")
        .agg(
            count("proposal").cast("int").alias("neighbours"),
            median("proposal").alias("estimate_c"),
            stddev_samp("proposal").alias("spread_c"),
        )
        .filter(col("neighbours") >= min_neighbours)
    )
