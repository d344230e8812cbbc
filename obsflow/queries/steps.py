"""Debugging queries that expose the intermediate result of each production job step.

Use these to trace a dropped line or an incorrect year when a series or reconciliation result looks wrong.
The line and series steps run the production operators over the whole archive. The file selection steps
apply the jobs' naming rules to the table of all stored runs, whereas a job lists a single folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from obsflow.functions.agreement import format_match_summary
from obsflow.functions.names import ANY_CSV, PART_CSV
from obsflow.functions.parsing import (
    Field,
    field,
    from_tenths,
    parse_integer,
    parse_number,
    year_text,
)
from obsflow.operators import readings, reconcile, reports, stored_runs
from obsflow.operators.readings import BY_STATION, BY_YEAR, QualityRule
from obsflow.operators.series import SERIES_SCHEMA, compute_yearly_totals
from obsflow.plans.full_run import SERIES_FOLDERS
from obsflow.plans.reconcile import STATIONS_TABLE, YEARS_TABLE, run_reconcile
from obsflow.plans.yearly import store_series
from obsflow.queries import inputs, runs, yearly
from obsflow.sources import archive, files, results
from obsflow.sources.database import Database, to_database_types
from obsflow.sources.tables import read_table
from obsflow.workspace import make_temp_path


def _scan_layout(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    pattern = archive.unpack_lines(
        inputs.read_layout_lines(spark, data_dir, layout), make_temp_path(spark, layout)
    )
    return archive.read_lines(spark, pattern)


def _read_split_lines(
    spark: SparkSession, data_dir: str, layout: str = BY_YEAR
) -> DataFrame:
    return readings.with_fields(
        inputs.read_layout_lines(spark, data_dir, layout), last=None
    )


def scan_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the by-year text files with the production line reader."""
    return _scan_layout(spark, data_dir, BY_YEAR)


def scan_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the by-station text files with the production line reader."""
    return _scan_layout(spark, data_dir, BY_STATION)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its field count."""
    return _read_split_lines(spark, data_dir).select(
        "line", size("fields").alias("field_count")
    )


def field_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four raw fields used in cleaning. Fields missing from short lines are null."""
    positions = (Field.DATE, Field.ELEMENT, Field.VALUE, Field.Q_FLAG)
    text_cols = [
        field(position).alias(f"{position.name.lower()}_text") for position in positions
    ]
    return _read_split_lines(spark, data_dir).select(*text_cols)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw date field and parsed year."""
    date = field(Field.DATE)
    return _read_split_lines(spark, data_dir).select(
        date.alias("date_text"), parse_integer(year_text(date)).alias("year")
    )


def tenths_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TMAX line's raw value field and its temperature in degrees Celsius."""
    value = field(Field.VALUE)
    tmax_lines = readings.filter_by_element(_read_split_lines(spark, data_dir))
    return tmax_lines.select(
        value.alias("value_text"), from_tenths(parse_number(value)).alias("temp_c")
    )


def filter_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose element is exactly TMAX."""
    return readings.filter_by_element(_read_split_lines(spark, data_dir)).drop("fields")


def filter_value_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with a non-empty value field."""
    return readings.filter_has_value(_read_split_lines(spark, data_dir)).drop("fields")


def filter_quality_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the by-year lines whose quality flag is empty or missing."""
    return readings.filter_unflagged(
        _read_split_lines(spark, data_dir), QualityRule.LENIENT
    ).drop("fields")


def filter_quality_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the by-station lines whose quality flag is present and empty."""
    return readings.filter_unflagged(
        _read_split_lines(spark, data_dir, BY_STATION), QualityRule.STRICT
    ).drop("fields")


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of any element that have an integer year and a numeric value."""
    return readings.drop_malformed(_read_split_lines(spark, data_dir)).select(
        "line", "year", "number"
    )


def clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings that the by-year job averages."""
    return readings.select_celsius(inputs.load_readings(spark, data_dir, BY_YEAR))


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned readings that the by-station job averages."""
    return readings.select_celsius(inputs.load_readings(spark, data_dir, BY_STATION))


def yearly_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum of readings for each year of the by-year series."""
    return compute_yearly_totals(inputs.load_readings(spark, data_dir)).drop("avg_temp")


def project_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the by-station series in its two-column output schema."""
    return inputs.load_yearly_series(spark, data_dir, BY_STATION)


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the by-year series in its output sort order."""
    return inputs.load_yearly_series(spark, data_dir).orderBy(
        *reports.year_sort_order()
    )


def sink_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the by-year series to a result folder and read it back."""
    return store_series(
        inputs.load_yearly_series(spark, data_dir), make_temp_path(spark, "series")
    )


def sink_csv_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the by-year series to a CSV file with a fixed name and read it back."""
    path = files.join(make_temp_path(spark, "export"), "series.csv")
    results.write_csv_file(
        inputs.load_yearly_series(spark, data_dir), path, reports.year_sort_order()
    )
    return results.read_report(spark, path, SERIES_SCHEMA)


def project_db_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the by-year series to the database column types."""
    return to_database_types(inputs.load_yearly_series(spark, data_dir))


def sink_jdbc_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the database table of the by-year series and read it back."""
    database = Database.from_session_or_embedded(spark)
    database.replace_series(inputs.load_yearly_series(spark, data_dir), YEARS_TABLE)
    return database.read_series(spark, YEARS_TABLE)


def match_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each object key matches the CSV and part file name patterns."""
    key = col("object_key")
    objects = read_table(spark, data_dir, "result_objects")
    return objects.select(
        key,
        ANY_CSV.matches(key).alias("is_csv"),
        PART_CSV.matches(key).alias("is_part_csv"),
    )


def find_part_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the part file that the spot check and charts read, for each result folder that has one."""
    return (
        runs.find_result_files(spark, data_dir)
        .select("run", "source", "part_csv")
        .dropna()
    )


def find_any_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CSV file that reconciliation reads, for each result folder that has one."""
    return (
        runs.find_result_files(spark, data_dir)
        .select("run", "source", "any_csv")
        .dropna()
    )


def gate_missing_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result folders with no part file to chart, and flag those that also block reconciliation."""
    incomplete = runs.find_result_files(spark, data_dir).filter(
        col("part_csv").isNull()
    )
    return incomplete.select(
        "run", "source", col("any_csv").isNull().alias("stops_reconciliation")
    )


def gate_skip_failed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources that the spot check skips, with the reason for each."""
    return stored_runs.find_skipped_sources(
        read_table(spark, data_dir, "result_objects")
    )


def join_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the yearly means of both layouts on year."""
    return reconcile.join_on_year(
        inputs.load_yearly_series(spark, data_dir, BY_STATION),
        inputs.load_yearly_series(spark, data_dir, BY_YEAR),
    )


def abs_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference between the two means for each common year."""
    return yearly.compare_yearly_series(spark, data_dir).select("year", "abs_diff")


def flag_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each common year is within tolerance."""
    return yearly.compare_yearly_series(spark, data_dir).drop("abs_diff")


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common years, and the count and percentage within tolerance."""
    return reconcile.match_rate(yearly.compare_yearly_series(spark, data_dir))


def count_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the years common to both series."""
    return match_rate(spark, data_dir).select("total")


def count_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common years within tolerance."""
    return match_rate(spark, data_dir).select("matched")


def format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the match rate as a summary message."""
    summary = format_match_summary(col("matched"), col("total"), col("match_pct"))
    return match_rate(spark, data_dir).select(summary.alias("summary"))


def gate_empty_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the series have at least one common year, which is required for publishing."""
    return count_compared(spark, data_dir).withColumn("may_publish", col("total") > 0)


def gate_match_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reconciliation result as a dry run, without writing or publishing anything."""
    return reconcile.verdict(yearly.compare_yearly_series(spark, data_dir))


def gate_best_effort_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation result and the database load status. A failed load does not affect the result."""
    root = inputs.write_layout_series(spark, data_dir, BY_STATION, BY_YEAR)
    folders = (
        files.join(root, SERIES_FOLDERS[layout]) for layout in (BY_STATION, BY_YEAR)
    )
    outcome = run_reconcile(
        spark,
        *folders,
        Database.from_session_or_embedded(spark),
        raise_on_failure=False,
    )
    rows_loaded = outcome.publication.rows_loaded
    return outcome.summary.select(
        "passed",
        *(
            lit(rows_loaded.get(table)).cast("long").alias(f"rows_{table}")
            for table in (STATIONS_TABLE, YEARS_TABLE)
        ),
        lit(outcome.publication.error).cast("string").alias("load_error"),
    )


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the by-year series to the spot-check years."""
    return reports.filter_by_years(inputs.load_yearly_series(spark, data_dir))


def tag_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the by-year series with the name of its result folder."""
    return reports.tag_origin(
        inputs.load_yearly_series(spark, data_dir), SERIES_FOLDERS[BY_YEAR]
    )


def rename_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the by-year series to the spot-check schema."""
    return reports.select_spot_check_columns(tag_origin(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both series, tagging each with the name of its result folder."""
    series_by_origin = {
        folder: inputs.load_yearly_series(spark, data_dir, layout)
        for layout, folder in SERIES_FOLDERS.items()
    }
    return reports.union_origins(series_by_origin)


def sort_year_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot check for all years instead of the usual five, sorted by year and origin."""
    return reports.select_spot_check_columns(union_sources(spark, data_dir)).orderBy(
        *reports.year_sort_order("origin")
    )
