"""Audit the contents of the raw archive and the records that cleaning silently drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from obsflow.functions.dates import decade
from obsflow.functions.names import country_code
from obsflow.functions.numeric import is_finite, percentage, sum_if, weighted_mean
from obsflow.functions.parsing import (
    MISSING_VALUE,
    Field,
    field,
    from_tenths,
    is_header,
    is_integer,
    is_number,
    year_text,
)
from obsflow.functions.validation import (
    OBSERVATION_KEY,
    is_observation,
    key_prefix,
    observation_columns,
    rejection_reason,
    station_month_prefix,
)
from obsflow.operators.observations import parse_valid_observations
from obsflow.operators.readings import (
    BY_STATION,
    BY_YEAR,
    TMAX,
    QualityRule,
    parse_readings,
    union_layouts,
    with_fields,
)
from obsflow.operators.skew import estimate_key_skew
from obsflow.operators.union import stack


def count_line_outcomes(
    year_lines: DataFrame, station_lines: DataFrame, element: str = TMAX
) -> DataFrame:
    """Count the lines that the yearly job accepts or drops, by layout and rejection reason."""
    line = col("line")
    value = field(Field.VALUE)
    q_flag = field(Field.Q_FLAG)
    outcome = (
        when(line == "", "blank")
        .when(is_header(line), "header")
        .when(value.isNull(), "too_short")
        .when(~is_integer(year_text(field(Field.DATE))), "bad_year")
        .when(field(Field.ELEMENT) != element, "other_element")
        .when(value == "", "empty_value")
        .when((col("layout") == BY_STATION) & q_flag.isNull(), "no_flag_field")
        .when(q_flag != "", "flagged")
        .when(~is_number(value), "bad_value")
        .otherwise("accepted")
    )
    layout_total = F.sum("line_count").over(Window.partitionBy("layout"))
    return (
        with_fields(union_layouts(year_lines, station_lines))
        .groupBy("layout", outcome.alias("outcome"))
        .agg(F.count("*").alias("line_count"))
        .withColumn("share_pct", percentage(col("line_count"), layout_total))
    )


def _flag_first_occurrences(lines: DataFrame) -> DataFrame:
    """Set ``is_first`` on one row per distinct line in each file. ``copies`` is how many lines a row represents.

    Duplicates are rare, so aggregating would hold nearly every line on both sides of the shuffle. Lines are
    repartitioned and sorted instead, and only hot keys are aggregated. Partitioning by station and month
    spreads a large file across all tasks while keeping a small file in a few.
    """
    key = ["block", "line", "file_name", "layout"]
    lines = lines.withColumn(
        "block", xxhash64("layout", "file_name", station_month_prefix(col("line")))
    )
    num_partitions, is_hot = estimate_key_skew(lines, "block")
    is_first = row_number().over(Window.partitionBy(*key).orderBy("line")) == 1
    repartitioned = lines.filter(~is_hot).repartition(num_partitions, "block")
    unaggregated = repartitioned.select(
        *key, lit(1).alias("copies"), is_first.alias("is_first")
    )
    hot_counts = (
        lines.filter(is_hot)
        .groupBy(*key)
        .agg(F.count("*").alias("copies"), lit(True).alias("is_first"))
    )
    return unaggregated.unionByName(hot_counts)


def audit_files(year_lines: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Profile each file, counting its total, header, valid, misfiled and duplicate lines."""
    line = col("line")
    copies = col("copies")
    date = col("obs_date")
    observation = observation_columns(line)
    expected_stem = when(col("layout") == BY_YEAR, year(date).cast("string")).otherwise(
        observation["station_id"]
    )
    is_misfiled = date.isNotNull() & (
        concat(expected_stem, lit(".csv")) != col("file_name")
    )
    return (
        _flag_first_occurrences(union_layouts(year_lines, station_lines))
        .withColumn("obs_date", when(is_observation(line), observation["obs_date"]))
        .groupBy("layout", "file_name")
        .agg(
            F.sum(copies).alias("line_count"),
            sum_if(is_header(line), copies).alias("headers"),
            sum_if(date.isNotNull(), copies).alias("valid"),
            sum_if(is_misfiled, copies).alias("misfiled"),
            (F.sum(copies) - count_if("is_first")).alias("repeated"),
            F.max(length(line)).alias("longest"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )


def duplicate_observations(lines: DataFrame) -> DataFrame:
    """Return duplicate observation keys with their value range and sources.

    Duplicates are rare, so observations are repartitioned and counted first. Distinct values and source
    flags are collected only for duplicate keys. Only hot keys are pre-aggregated before the shuffle.
    """
    is_duplicate = col("reports") > 1

    def summarise(observations: DataFrame) -> DataFrame:
        return observations.groupBy(*OBSERVATION_KEY).agg(
            F.count("*").alias("reports"),
            size(collect_set("data_value")).cast("long").alias("distinct_values"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
            array_join(sort_array(collect_set("s_flag")), ",").alias("sources"),
        )

    num_partitions, is_hot = estimate_key_skew(lines, key_prefix(col("line")))
    repartitioned = parse_valid_observations(lines.filter(~is_hot)).repartition(
        num_partitions, *OBSERVATION_KEY
    )
    with_counts = repartitioned.withColumn(
        "reports", F.count("*").over(Window.partitionBy(*OBSERVATION_KEY))
    )
    hot_summary = summarise(parse_valid_observations(lines.filter(is_hot)))
    return summarise(with_counts.filter(is_duplicate)).unionByName(
        hot_summary.filter(is_duplicate)
    )


def compute_quality_flag_rates(lines: DataFrame) -> DataFrame:
    """Compute the percentage of flagged observations and the most frequent flag per element, source and decade."""
    count = col("count")
    is_flagged = col("q_flag").isNotNull()
    group_cols = ["element", "s_flag", "decade"]
    return (
        parse_valid_observations(lines)
        .withColumns(
            {"s_flag": coalesce("s_flag", lit("")), "decade": decade(year("obs_date"))}
        )
        .groupBy(*group_cols, "q_flag")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("observations"),
            sum_if(is_flagged, count).alias("flagged"),
            percentage(sum_if(is_flagged, count), F.sum(count)).alias("flagged_pct"),
            F.min(when(is_flagged, struct(-count, "q_flag")))["q_flag"].alias(
                "top_flag"
            ),
        )
    )


def cleaning_rule_sensitivity(lines: DataFrame) -> DataFrame:
    """Compute the yearly mean under five cleaning rules to show its sensitivity to each."""
    number, copies = col("number"), col("copies")
    passes_lenient, passes_strict = (
        rule.accepts(col("q_flag"))
        for rule in (QualityRule.LENIENT, QualityRule.STRICT)
    )
    is_measured = is_finite(number) & (number != MISSING_VALUE)

    def mean(weight: Column) -> Column:
        return from_tenths(weighted_mean(number, weight))

    return (
        parse_readings(lines, rule=None)
        .groupBy("line", "year", "number", "q_flag")
        .agg(F.count("*").alias("copies"))
        .groupBy("year")
        .agg(
            F.sum(copies).alias("candidates"),
            mean(copies).alias("avg_with_flagged"),
            mean(when(passes_lenient, copies)).alias("avg_lenient"),
            mean(when(passes_strict, copies)).alias("avg_strict"),
            mean(when(passes_lenient & is_measured, copies)).alias(
                "avg_without_markers"
            ),
            mean(when(passes_lenient, 1)).alias("avg_distinct"),
        )
    )


def build_quarantine_report(lines: DataFrame) -> DataFrame:
    """Count the lines an ingest would quarantine per file and reason, with the lexicographically first as an example."""
    line = col("line")
    return (
        lines.filter(~is_observation(line))
        .groupBy("file_name", rejection_reason(line).alias("reason"))
        .agg(F.count("*").alias("line_count"), F.min(line).alias("example"))
    )


def find_metadata_mismatches(
    lines: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    element_units: DataFrame,
) -> DataFrame:
    """Find station, country and element codes that are in use but ``unlisted``, or listed but ``unused``.

    Observations with unlisted codes are silently dropped from every analysis that needs a location or a unit.
    """
    station_id = col("station_id")
    count = col("count")
    codes = {
        "station": station_id,
        "country": country_code(station_id),
        "element": col("element"),
    }
    lookup_tables = {
        "station": stations.select("station_id"),
        "country": countries.select("country_code"),
        "element": element_units.select("element_code"),
    }
    observation_counts = (
        parse_valid_observations(lines).groupBy("station_id", "element").count()
    )
    used_codes = observation_counts.withColumns(codes).unpivot(
        "count", list(codes), "kind", "code"
    )
    listed_codes = stack(
        table.toDF("code").withColumn("kind", lit(kind))
        for kind, table in lookup_tables.items()
    )
    mismatch_type = when(F.count(count) == 0, "unused").when(
        F.count(count) == F.count("*"), "unlisted"
    )
    return (
        used_codes.unionByName(listed_codes, allowMissingColumns=True)
        .groupBy("kind", "code")
        .agg(
            mismatch_type.alias("problem"),
            zeroifnull(F.sum(count)).alias("observations"),
        )
        .filter(col("problem").isNotNull())
    )
