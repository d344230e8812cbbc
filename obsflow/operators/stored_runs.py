"""Validate the stored results of many runs in bulk.

The input is a table of objects with columns ``object_key`` and ``file_text``. Keys have the form
``RUN/years/NAME`` or ``RUN/stations/NAME``. Partial aggregation first reduces each run to its two selected
files, so downstream data per run is bounded by those two input rows, however many objects the run has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from obsflow.functions.agreement import (
    PASS_THRESHOLD_PCT,
    TOLERANCE,
    count_close_pairs,
    meets_threshold,
    format_percentage,
)
from obsflow.functions.names import ANY_CSV, PART_CSV, FileRule
from obsflow.functions.numeric import is_finite, percentage
from obsflow.functions.parsing import parse_integer, parse_number, split_fields
from obsflow.operators.reports import (
    SPOT_CHECK_YEARS,
    filter_by_years,
    select_spot_check_columns,
)

STATIONS, YEARS = SOURCES = ("stations", "years")
NO_FILE = "no_file"
SWEEP_TOLERANCES = (0.0, 0.01, 0.02, 0.05, 0.1, 0.5, 1.0)

_LINE_END = r"\r?\n"


def _aggregate_per_folder(
    objects: DataFrame, build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    """Aggregate per run and ``source``, including missing sources. ``build_aggs`` receives the folder predicate."""
    key = col("object_key")
    folder_aggs = [
        struct(
            lit(source).alias("source"),
            *build_aggs(key.startswith(concat("run", lit(f"/{source}/")))),
        )
        for source in SOURCES
    ]
    by_run = (
        objects.filter(key.contains("/"))
        .withColumn("run", substring_index(key, "/", 1))
        .groupBy("run")
    )
    return by_run.agg(array(*folder_aggs).alias("folders")).select(
        "run", inline("folders")
    )


def find_result_files(objects: DataFrame) -> DataFrame:
    """Return the CSV file count, first CSV file and first part file for each run and source."""
    key = col("object_key")
    return _aggregate_per_folder(
        objects,
        lambda in_folder: [
            count_if(in_folder & ANY_CSV.matches(key)).alias("csv_files"),
            F.min(when(in_folder & ANY_CSV.matches(key), key)).alias("any_csv"),
            F.min(when(in_folder & PART_CSV.matches(key), key)).alias("part_csv"),
        ],
    )


def _inspect_headers(result_files: DataFrame) -> DataFrame:
    """Add the positions of ``year`` and ``avg_temp`` in each header (first non-empty line), and any ``problem``."""
    text = col("file_text")
    header = regexp_extract(text, rf"^(?:{_LINE_END})*+([^\n]*?)(?:{_LINE_END}|\z)", 1)
    problem = (
        when(col("object_key").isNull(), NO_FILE)
        .when(text.isNull(), "unreadable")
        .when(header == "", "empty")
        .when(col("year_at") == 0, "no_year_column")
        .when(col("mean_at") == 0, "no_avg_temp_column")
    )
    year_pos, mean_pos = (
        array_position(split_fields(header), name).cast("int")
        for name in ("year", "avg_temp")
    )
    return result_files.withColumns(
        {"year_at": year_pos, "mean_at": mean_pos}
    ).withColumn("problem", problem)


def inspect_csv_files(objects: DataFrame) -> DataFrame:
    """Return all CSV objects with the header metadata required by ``parse_data_rows``."""
    return _inspect_headers(objects.filter(ANY_CSV.matches(col("object_key"))))


def select_result_files(objects: DataFrame, rule: FileRule) -> DataFrame:
    """Select the first file matching ``rule`` per run and source, with header metadata for ``parse_data_rows``."""

    def select_first_file(in_folder: Column) -> list[Column]:
        first_file = F.min(
            when(
                in_folder & rule.matches(col("object_key")),
                struct("object_key", "file_text"),
            )
        )
        return [first_file[name].alias(name) for name in ("object_key", "file_text")]

    return _inspect_headers(_aggregate_per_folder(objects, select_first_file))


def parse_data_rows(
    inspected_files: DataFrame, *keep_cols: str, keep_empty_files: bool = False
) -> DataFrame:
    """Parse each data line of the readable files into ``row_no``, ``year`` and ``avg_temp``, retaining ``keep_cols``.

    With ``keep_empty_files``, a file that yields no data lines produces one row with null parsed columns.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    lines = when(
        col("problem").isNull(), array_remove(split("file_text", _LINE_END), "")
    )
    return (
        inspected_files.withColumn("lines", lines)
        .select(
            *keep_cols,
            "year_at",
            "mean_at",
            explode(F.slice("lines", 2, size("lines"))).alias("position", "line"),
        )
        .withColumn("fields", split_fields("line"))
        .select(
            *keep_cols,
            (col("position") + 1).alias("row_no"),
            parse_integer(get("fields", col("year_at") - 1)).alias("year"),
            parse_number(get("fields", col("mean_at") - 1)).alias("avg_temp"),
        )
    )


def find_unreadable_files(objects: DataFrame) -> DataFrame:
    """Return the CSV objects that cannot be parsed, each with its ``problem``."""
    return (
        inspect_csv_files(objects)
        .filter(col("problem").isNotNull())
        .select("object_key", "problem")
    )


def find_skipped_sources(objects: DataFrame) -> DataFrame:
    """Return the sources skipped by the spot check, with the selected file, if any, and the ``problem``."""
    selected_files = select_result_files(objects, PART_CSV)
    return selected_files.filter(col("problem").isNotNull()).select(
        "run", "source", "object_key", "problem"
    )


def spot_check_runs(
    objects: DataFrame, years: Sequence[int] = SPOT_CHECK_YEARS
) -> DataFrame:
    """Return the rows for ``years`` from the first part file of each run and source."""
    parsed_df = parse_data_rows(select_result_files(objects, PART_CSV), "run", "source")
    return select_spot_check_columns(
        filter_by_years(parsed_df, years).withColumn(
            "origin", concat("source", lit("/"))
        ),
        "run",
    )


def _count_matched_pairs(objects: DataFrame, tolerances: Sequence[float]) -> DataFrame:
    """Return each run's input error flags, ``total`` pair count and ``matched`` pair count per tolerance.

    Rows are paired by year, so duplicate years multiply as in a join. Pairs are counted without being materialized.
    """
    mean = col("avg_temp")

    def is_source_row(source: str) -> Column:
        return (col("source") == source) & col("year").isNotNull()

    def collect_sorted_means(source: str) -> Column:
        return sort_array(
            collect_list(when(is_source_row(source) & is_finite(mean), mean))
        ).alias(source)

    match_counts = [
        F.sum(count_close_pairs(col(STATIONS), col(YEARS), tolerance))
        for tolerance in tolerances
    ]
    return (
        parse_data_rows(
            select_result_files(objects, ANY_CSV),
            "run",
            "source",
            "problem",
            keep_empty_files=True,
        )
        .groupBy("run", "year")
        .agg(
            bool_or(col("problem").eqNullSafe(NO_FILE)).alias("input_missing"),
            bool_or(col("problem").isNotNull()).alias("input_unusable"),
            (count_if(is_source_row(STATIONS)) * count_if(is_source_row(YEARS))).alias(
                "total"
            ),
            *map(collect_sorted_means, SOURCES),
        )
        .groupBy("run")
        .agg(
            bool_or("input_missing").alias("input_missing"),
            bool_or("input_unusable").alias("input_unusable"),
            F.sum("total").alias("total"),
            array(*match_counts).alias("matched"),
        )
    )


def reconcile_runs(
    objects: DataFrame,
    tolerance: float = TOLERANCE,
    threshold_pct: float = PASS_THRESHOLD_PCT,
) -> DataFrame:
    """Return each run's status, distinguishing missing, unreadable and non-overlapping inputs from a failed check."""
    match_pct = col("match_pct")
    status = (
        when(col("input_missing"), "missing_input")
        .when(col("input_unusable"), "unreadable")
        .when(col("total") == 0, "no_common_year")
        .when(meets_threshold(match_pct, threshold_pct), "passed")
        .otherwise("failed")
    )
    return (
        _count_matched_pairs(objects, [tolerance])
        .withColumn("matched", get("matched", 0))
        .withColumn("match_pct", percentage(col("matched"), col("total")))
        .withColumns({"status": status, "shown_pct": format_percentage(match_pct)})
        .select("run", "status", "total", "matched", "match_pct", "shown_pct")
    )


def tolerance_sweep(
    objects: DataFrame,
    tolerances: Sequence[float] = SWEEP_TOLERANCES,
    threshold_pct: float = PASS_THRESHOLD_PCT,
) -> DataFrame:
    """Count the matching pairs and passing runs at each tolerance, in a single pass over the runs."""

    def build_metrics(index: int, tolerance: float) -> Column:
        matched = get("matched", index)
        return struct(
            lit(float(tolerance)).alias("max_diff"),
            zeroifnull(F.sum("total")).alias("pairs"),
            zeroifnull(F.sum(matched)).alias("matched"),
            count_if(col("total") > 0).alias("runs"),
            count_if(
                meets_threshold(percentage(matched, col("total")), threshold_pct)
            ).alias("runs_passed"),
        )

    metrics = array(
        *(build_metrics(index, tolerance) for index, tolerance in enumerate(tolerances))
    )
    return (
        _count_matched_pairs(objects, tolerances)
        .agg(metrics.alias("outcomes"))
        .select(inline("outcomes"))
    )
