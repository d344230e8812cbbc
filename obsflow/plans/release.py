"""Publish a quality-controlled dataset of daily maxima with an audit status for every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, trunc, when, year

from obsflow.errors import NoReadingsError
from obsflow.functions.parsing import from_tenths
from obsflow.operators import screening
from obsflow.operators.coverage import interpolate_gaps
from obsflow.operators.neighbours import nearest_stations
from obsflow.operators.observations import TMIN, pack_element_months
from obsflow.operators.readings import TMAX
from obsflow.plans.yearly import store_series
from obsflow.sources import files
from obsflow.sources.tables import replace_table
from obsflow.workspace import materialize

DAILY_TABLE = "daily_tmax"
SERIES_FOLDER = "yearly_mean"

_STATION_DAY_KEY = ["station_id", "obs_date"]


def validate_days(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each daily maximum with its first rejection ``reason``, if any. All checks run on the original values."""
    months = materialize(pack_element_months(lines, (TMAX, TMIN)), "months")
    tmax_months = months.filter(col("element") == TMAX).drop("element")
    outliers = screening.neighbour_outliers(tmax_months, nearest_stations(stations))
    duplicate_months = screening.find_duplicate_months(tmax_months).filter(
        "station_id != first_station_id OR month_start != first_month_start"
    )
    reason = coalesce(when(col("suspect"), "suspect"), "contradicted", "copied")
    return (
        screening.screen_days(months)
        .withColumn("month_start", trunc("obs_date", "month"))
        .join(
            outliers.select(*_STATION_DAY_KEY, lit("neighbours").alias("contradicted")),
            _STATION_DAY_KEY,
            "left",
        )
        .join(
            duplicate_months.withColumn("copied", lit("copied")),
            ["station_id", "month_start"],
            "left",
        )
        .select(*_STATION_DAY_KEY, "data_value", reason.alias("reason"))
    )


def build_release_days(validated_df: DataFrame) -> DataFrame:
    """Interpolate short gaps between accepted days, and derive ``released_c`` and ``status`` for each day."""
    is_accepted = col("reason").isNull()
    original = from_tenths(col("data_value"))
    interpolated = col("temp_c")
    status = (
        when(original.isNull(), "filled")
        .when(is_accepted, "accepted")
        .when(interpolated.isNotNull(), "replaced")
        .otherwise("withdrawn")
    )
    return validated_df.join(
        interpolate_gaps(validated_df.filter(is_accepted)), _STATION_DAY_KEY, "full"
    ).select(
        *_STATION_DAY_KEY,
        original.alias("original_c"),
        coalesce(interpolated, when(is_accepted, original)).alias("released_c"),
        status.alias("status"),
        "reason",
    )


def run_release(
    lines: DataFrame, stations: DataFrame, release_folder: str
) -> DataFrame:
    """Overwrite ``DAILY_TABLE`` and the CSV file in ``SERIES_FOLDER``, and return the stored table.

    Raises ``NoReadingsError`` if no value passes validation, leaving any previous release unchanged.
    """
    validated_df = materialize(validate_days(lines, stations), "judged-days")
    if validated_df.filter(col("reason").isNull()).isEmpty():
        raise NoReadingsError(
            f"No daily maximum passes the checks; {release_folder} is left as it was"
        )
    released_df = replace_table(
        build_release_days(validated_df), files.join(release_folder, DAILY_TABLE)
    )
    by_year = released_df.dropna(subset="released_c").groupBy(
        year("obs_date").alias("year")
    )
    store_series(
        by_year.agg(avg("released_c").alias("avg_temp")),
        files.join(release_folder, SERIES_FOLDER),
    )
    return released_df
