"""Monthly means, normals and anomalies, and the summaries built on them.

``packed_months`` is always a table of packed daily values from ``obsflow.operators.observations``:
the output of ``pack_tmax_months`` unless documented otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    floor,
    lit,
    make_date,
    radians,
    stddev_samp,
    when,
)

from obsflow.functions.names import country_code
from obsflow.functions.parsing import MISSING_VALUE, from_tenths
from obsflow.functions.validation import FIRST_YEAR, LAST_YEAR
from obsflow.operators.observations import PRCP, TMIN, unpack_days
from obsflow.operators.readings import TMAX

MIN_DAYS_PER_MONTH = 20
MIN_YEARS_PER_NORMAL = 3
CELL_DEGREES = 5
ALL = "ALL"

SUMMARY_ELEMENTS = (TMAX, TMIN, PRCP)
# Thresholds for the day counts, in tenths of a degree or a millimetre.
SUMMER_DAY_ABOVE = 250
FROST_DAY_BELOW = 0
WET_DAY_FROM = 10


def compute_monthly_means(
    packed_months: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Compute ``mean_c`` for each station and month with at least ``min_days`` daily values."""
    return (
        unpack_days(packed_months)
        .groupBy("station_id", "month_start")
        .agg(count("*").alias("days"), from_tenths(avg("data_value")).alias("mean_c"))
        .filter(col("days") >= min_days)
        .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
        .select("station_id", "month_start", "year", "month", "mean_c")
    )


def get_reported_monthly_means(
    reports: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Convert the partner network's monthly reports to the schema of ``compute_monthly_means``.

    Reports are deduplicated per station and month, keeping the largest mean.
    """
    year = col("obs_year")
    month = col("obs_month")
    mean = col("mean_tmax")
    has_valid_date = year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)
    return (
        reports.filter(
            has_valid_date & (mean != MISSING_VALUE) & (col("day_count") >= min_days)
        )
        .groupBy(
            col("partner_id").alias("station_id"),
            year.alias("year"),
            month.alias("month"),
        )
        .agg(from_tenths(F.max(mean)).alias("mean_c"))
        .select(
            "station_id",
            make_date("year", "month", lit(1)).alias("month_start"),
            "year",
            "month",
            "mean_c",
        )
    )


def station_normals(
    monthly_means: DataFrame, min_years: int = MIN_YEARS_PER_NORMAL
) -> DataFrame:
    """Compute each station's temperature normal per calendar month, weighting all years equally."""
    return (
        monthly_means.groupBy("station_id", "month")
        .agg(
            count("*").cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg("mean_c").alias("normal_c"),
            stddev_samp("mean_c").alias("std_dev"),
        )
        .filter(col("years") >= min_years)
    )


def departure_from_normal(
    value_col: str,
    min_years: int = MIN_YEARS_PER_NORMAL,
    record: Sequence[str] = ("station_id",),
) -> Column:
    """Return a window expression for a monthly value minus its series' mean for that calendar month.

    ``record`` lists the key columns of a series. The result is null with fewer than ``min_years`` years.
    """
    month_window = Window.partitionBy(*record, "month")
    return when(
        count("*").over(month_window) >= min_years,
        col(value_col) - avg(value_col).over(month_window),
    )


def compute_monthly_anomalies(
    monthly_means: DataFrame, min_years: int = MIN_YEARS_PER_NORMAL
) -> DataFrame:
    """Add each monthly mean's departure from its normal as ``anomaly_c``, dropping rows without a normal.

    The result is partitioned by station, at most 4,800 rows each, so per-station steps need no new shuffle.
    """
    anomalies = monthly_means.repartition("station_id").withColumn(
        "anomaly_c", departure_from_normal("mean_c", min_years)
    )
    return anomalies.filter(col("anomaly_c").isNotNull())


def compute_yearly_anomalies(anomalies: DataFrame) -> DataFrame:
    """Compute the mean ``anomaly_c`` and the number of contributing ``months`` per station and year."""
    return anomalies.groupBy("station_id", "year").agg(
        count("*").alias("months"), avg("anomaly_c").alias("anomaly_c")
    )


def assign_grid_cells(
    stations: DataFrame, cell_degrees: int = CELL_DEGREES
) -> DataFrame:
    """Map each station to the ``latitude`` and ``longitude`` of its grid cell's centre."""
    latitude = col("latitude")
    longitude = col("longitude")

    def snap_to_cell_centre(coordinate: Column) -> Column:
        return (floor(coordinate / cell_degrees) + 0.5) * cell_degrees

    valid_stations = stations.filter(
        (latitude >= -90) & (latitude < 90) & (longitude >= -180) & (longitude < 180)
    )
    return valid_stations.select(
        "station_id",
        snap_to_cell_centre(latitude).alias("latitude"),
        snap_to_cell_centre(longitude).alias("longitude"),
    )


def compute_cell_anomalies(
    anomalies: DataFrame, stations: DataFrame, cell_degrees: int = CELL_DEGREES
) -> DataFrame:
    """Average all monthly anomalies per year and grid cell. Cells are keyed by their centre coordinates."""
    return (
        compute_yearly_anomalies(anomalies)
        .join(assign_grid_cells(stations, cell_degrees), "station_id")
        .groupBy("year", "latitude", "longitude")
        .agg(
            count("*").alias("stations"),
            (F.sum(col("anomaly_c") * col("months")) / F.sum("months")).alias(
                "anomaly_c"
            ),
        )
    )


def compute_area_weighted_anomaly(cell_anomalies: DataFrame) -> DataFrame:
    """Compute the area-weighted yearly mean of cell anomalies, so dense networks are not overrepresented."""
    area_weight = cos(radians("latitude"))
    return cell_anomalies.groupBy("year").agg(
        count("*").alias("cells"),
        F.sum("stations").alias("stations"),
        (F.sum(col("anomaly_c") * area_weight) / F.sum(area_weight)).alias("anomaly_c"),
    )


def compute_monthly_summary(packed_months: DataFrame) -> DataFrame:
    """Compute means, extremes, precipitation and day counts per station and month from ``pack_element_months``."""
    tmax, tmin, prcp = (
        when(col("element") == element, col("data_value"))
        for element in SUMMARY_ELEMENTS
    )

    def count_days(condition: Column) -> Column:
        return count_if(condition).cast("int")

    return (
        unpack_days(packed_months.filter(col("element").isin(*SUMMARY_ELEMENTS)))
        .groupBy(
            "station_id",
            F.year("month_start").alias("year"),
            F.month("month_start").alias("month"),
        )
        .agg(
            count_days(tmax.isNotNull()).alias("tmax_days"),
            count_days(tmin.isNotNull()).alias("tmin_days"),
            count_days(prcp.isNotNull()).alias("prcp_days"),
            from_tenths(avg(tmax)).alias("mean_tmax"),
            from_tenths(F.max(tmax)).alias("highest_tmax"),
            from_tenths(avg(tmin)).alias("mean_tmin"),
            from_tenths(F.min(tmin)).alias("lowest_tmin"),
            from_tenths(F.sum(prcp)).alias("prcp_mm"),
            count_days(tmax > SUMMER_DAY_ABOVE).alias("summer_days"),
            count_days(tmin < FROST_DAY_BELOW).alias("frost_days"),
            count_days(prcp >= WET_DAY_FROM).alias("wet_days"),
        )
    )


def compute_station_year_totals(packed_months: DataFrame) -> DataFrame:
    """Compute the count (``days``) and sum (``tenths``) of daily values per station and year."""
    return (
        unpack_days(packed_months)
        .groupBy("station_id", F.year("month_start").alias("year"))
        .agg(count("*").alias("days"), F.sum("data_value").alias("tenths"))
    )


def compute_country_year_rollup(
    packed_months: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate temperature by country and year with all subtotals, as a pooled mean and a mean of station means.

    Each station is pre-aggregated to one row per year and one for all years, so every subtotal can
    count rows instead of distinct IDs.
    """
    periods = explode(array(col("year").cast("string"), lit(ALL)))
    regions = explode(array(country_code(col("station_id")), lit(ALL)))
    totals = (
        compute_station_year_totals(packed_months)
        .withColumn("period", periods)
        .groupBy("station_id", "period")
        .agg(F.sum("days").alias("days"), F.sum("tenths").alias("tenths"))
        .withColumn("country_code", regions)
        .groupBy("country_code", "period")
        .agg(
            count("*").alias("stations"),
            F.sum("days").alias("days"),
            from_tenths(F.sum("tenths") / F.sum("days")).alias("avg_temp"),
            from_tenths(avg(col("tenths") / col("days"))).alias("avg_of_stations"),
        )
    )
    return totals.join(
        countries.filter(col("country_code") != ALL), "country_code", "left"
    ).select(
        "country_code",
        "period",
        "country_name",
        "stations",
        "days",
        "avg_temp",
        "avg_of_stations",
    )


def compute_yearly_mean_by_site(
    packed_months: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute the yearly mean over station-days and over site-days, where co-located stations count once.

    ``sites`` is the output of ``assign_station_sites``. An unmatched station is treated as its own site.
    """
    return (
        unpack_days(packed_months.join(sites, "station_id", "left"))
        .groupBy(coalesce("site_id", "station_id"), "obs_date")
        .agg(count("*").alias("stations"), F.sum("data_value").alias("tenths"))
        .groupBy(F.year("obs_date").alias("year"))
        .agg(
            F.sum("stations").alias("station_days"),
            count("*").alias("site_days"),
            from_tenths(F.sum("tenths") / F.sum("stations")).alias("avg_temp"),
            from_tenths(avg(col("tenths") / col("stations"))).alias("avg_of_sites"),
        )
    )
