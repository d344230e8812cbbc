"""Tests for parsing raw lines into readings and observations. The lines are synthetic, and many are malformed."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, format_string

from obsflow.operators.observations import (
    daily_values,
    pack_element_months,
    validate_lines,
    unpack_days,
    parse_valid_observations,
)
from obsflow.operators.readings import QualityRule, select_celsius, parse_readings
from obsflow.operators.series import yearly_mean
from tests.support import (
    HEADER,
    INF,
    NAN,
    assert_rows,
    make_daily_lines,
    make_line,
    make_lines_df,
    sorted_rows,
    station,
)

LENIENT = QualityRule.LENIENT
STRICT = QualityRule.STRICT
STATION_ID = station(1)

ALWAYS_ACCEPTED_LINES = {
    "ST1,19500101,TMAX,100,,,S,0700": (1950, 10.0),
    "ST2,19500101,TMAX,-50,H,,S,": (1950, -5.0),
    "ST1,19750103,TMAX,100,,": (1975, 10.0),
    "ST1,19901399,TMAX,125.5,,,S,": (1990, 12.55),
    "ST1,1990-01-05,TMAX, 74.5 ,,,S,,extra": (1990, 7.45),
    "ST1,20000101,TMAX,-9999,,,S,": (2000, -999.9),
    "ST1,99,TMAX,1e2,,,S,": (99, 10.0),
    "ST1,20200101,TMAX,nan,,,S,": (2020, NAN),
    "ST1,20200102,TMAX,0,,,S,": (2020, 0.0),
    ",20210101,TMAX,-Infinity,,,S,": (2021, -INF),
}
LENIENT_ONLY_LINES = {
    "ST1,19750101,TMAX,300": (1975, 30.0),
    "ST1,19750102,TMAX,200,": (1975, 20.0),
}
ALWAYS_REJECTED_LINES = (
    HEADER,
    "",
    "ST1,19750104,TMAX",
    "ST1,,TMAX,10,,,S,",
    "ST2,19500102,TMIN,10,,,TMAX,",
    "ST2,19500103,tmax,10,,,S,",
    'ST2,19500104,"TMAX",10,,,S,',
    "ST2,19500107,TMAX,999,,I,S,",
    "ST2,19500108,TMAX,999,, ,S,",
    *(
        f"ST2,19500105,TMAX,{value},,,S,"
        for value in ("", "n/a", "12d", "0x1p3", "1_0")
    ),
)
ALL_LINES = [*ALWAYS_ACCEPTED_LINES, *LENIENT_ONLY_LINES, *ALWAYS_REJECTED_LINES]


def test_strict_and_lenient_rules_differ_only_on_short_lines(spark):
    lines_df = make_lines_df(spark, ALL_LINES)
    assert_rows(
        select_celsius(parse_readings(lines_df, STRICT)), ALWAYS_ACCEPTED_LINES.values()
    )
    assert_rows(
        select_celsius(parse_readings(lines_df, LENIENT)),
        (ALWAYS_ACCEPTED_LINES | LENIENT_ONLY_LINES).values(),
    )


@pytest.mark.parametrize(("rule", "mean_1975"), [(LENIENT, 20.0), (STRICT, 10.0)])
def test_yearly_mean_averages_all_readings_including_duplicates(spark, rule, mean_1975):
    lines_df = make_lines_df(spark, ALL_LINES + ["ST1,19500102,TMAX,200,,,S,"] * 2)
    expected = {
        99: 10.0,
        1950: 11.25,
        1975: mean_1975,
        1990: 10.0,
        2000: -999.9,
        2020: NAN,
        2021: -INF,
    }
    assert_rows(yearly_mean(parse_readings(lines_df, rule)), expected.items())


def test_yearly_mean_is_identical_for_any_partitioning(spark):
    lines_df = make_lines_df(
        spark,
        make_daily_lines(
            STATION_ID,
            date(1950, 1, 1),
            (day * 7919 % 601 - 200 for day in range(3000)),
        ),
    )
    single_partition, multi_partition = (
        sorted_rows(
            yearly_mean(parse_readings(lines_df.repartition(num_partitions), LENIENT))
        )
        for num_partitions in (1, 13)
    )
    assert single_partition == multi_partition


def test_yearly_mean_supports_custom_element_and_divisor(spark):
    lines_df = make_lines_df(
        spark,
        [
            "S,2000,SNOW,30,,",
            "S,2000,SNOW,10,,",
            "S,2000,SNOWY,99,,",
            "S,2000,TMAX,99,,",
        ],
    )
    assert_rows(
        yearly_mean(parse_readings(lines_df, STRICT, "SNOW"), divisor=1), [(2000, 20.0)]
    )


def test_validate_lines_reports_first_rejection_reason(spark):
    expected_reasons = {
        f"{STATION_ID},20000229,TMAX,-12": None,
        f"{STATION_ID},20000229,WT01,1,,X,S,0700,more": None,
        "": "blank",
        HEADER: "header",
        f"{STATION_ID},20000229,TMAX": "too_short",
        f"{STATION_ID.lower()},nodate,TMAX,1": "bad_station",
        f"{STATION_ID},19000229,TMAX,1": "bad_date",
        f"{STATION_ID},21000101,TMAX,1": "bad_date",
        f"{STATION_ID},20000101,tmax,x": "bad_element",
        f"{STATION_ID},20000101,TMAX,-9999": "missing_value",
        f"{STATION_ID},20000101,TMAX,123456": "bad_value",
        f"{STATION_ID},20000101,TMAX,1\n": "bad_value",
    }
    validated_df = validate_lines(make_lines_df(spark, expected_reasons))
    assert_rows(
        validated_df.select("line", "reason"),
        [(reason and line, reason) for line, reason in expected_reasons.items()],
    )


def test_accepts_exactly_the_calendar_dates_from_1700_to_2099(spark):
    candidates_df = spark.range(16_900_000, 21_100_000).filter("id % 10000 < 1400")
    valid_df = parse_valid_observations(
        candidates_df.select(
            format_string(f"{STATION_ID},%d,TMAX,1", "id").alias("line")
        )
    )
    summary_df = valid_df.agg(
        count("*"), count_distinct("obs_date"), F.min("obs_date"), F.max("obs_date")
    )
    assert_rows(summary_df, [(146_097, 146_097, date(1700, 1, 1), date(2099, 12, 31))])


def test_monthly_packing_round_trips_daily_values(spark):
    lines = make_daily_lines(
        STATION_ID,
        date(1999, 12, 25),
        [None if day % 5 == 0 else day - 30 for day in range(100)],
    )
    lines += [
        make_line(STATION_ID, date(2000, 2, 29), value, q_flag=flag)
        for value, flag in ((500, ""), (400, ""), (900, "X"))
    ]
    lines += make_daily_lines(STATION_ID, date(2000, 1, 31), [0, 0], "PRCP")
    lines_df = make_lines_df(spark, lines)
    daily_df = daily_values(lines_df).drop("reports")
    assert (STATION_ID, date(2000, 2, 29), "TMAX", 500) in sorted_rows(daily_df)
    assert_rows(
        unpack_days(pack_element_months(lines_df)).select(*daily_df.columns), daily_df
    )


def texts(alphabet: str, *common_values: str) -> st.SearchStrategy[str]:
    return (
        st.sampled_from(common_values)
        | st.sampled_from(common_values)
        | st.text(alphabet, max_size=8)
    )


RANDOM_LINES = st.lists(
    st.builds(
        lambda fields, num_fields: ",".join(fields[:num_fields]),
        st.tuples(
            texts("X1x", STATION_ID),
            texts("0129 +-.", "19991231", "20240229", "20230229", "17000101"),
            texts("TMAX ", "TMAX"),
            texts("019+-.eEdfx ", "7", "-120", "-9999", "nan", "+NaN", " iNf"),
            texts("H", ""),
            texts(" I", ""),
            texts("S", ""),
        ),
        st.integers(3, 7),
    ),
    min_size=60,
    max_size=120,
)


def parse_in_python(line: str, min_fields: int) -> list[tuple[int, float]]:
    fields = line.split(",")
    if len(fields) < min_fields or fields[2] != "TMAX" or any(fields[5:6]):
        return []
    try:
        return [(int(fields[1][:4]), float(fields[3]))]
    except ValueError:
        return []


def is_valid_in_python(line: str) -> bool:
    match = re.fullmatch(
        r"[A-Z0-9]{11},([0-9]{8}),[A-Z0-9]{4},(-?[0-9]{1,5})(,.*)?", line
    )
    try:
        return (
            bool(match)
            and 1700 <= datetime.strptime(match[1], "%Y%m%d").year < 2100
            and int(match[2]) != -9999
        )
    except ValueError:
        return False


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(RANDOM_LINES)
def test_parsing_matches_python_reference(spark, lines):
    lines_df = make_lines_df(spark, lines)
    for rule, min_fields in ((LENIENT, 4), (STRICT, 6)):
        expected = [
            reading for line in lines for reading in parse_in_python(line, min_fields)
        ]
        assert_rows(parse_readings(lines_df, rule).select("year", "number"), expected)
    quarantined_df = (
        validate_lines(lines_df).filter("reason IS NOT NULL").select("line")
    )
    assert Counter(line for (line,) in sorted_rows(quarantined_df)) == Counter(
        line for line in lines if not is_valid_in_python(line)
    )
