"""Tolerance and match-rate expressions for reconciling two series of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    format_number,
    format_string,
    get,
    lit,
    size,
    struct,
    when,
)

TOLERANCE = 0.05
PASS_THRESHOLD_PCT = 90.0


def abs_difference(left: Column, right: Column) -> Column:
    """Return the unrounded absolute difference between two means."""
    return F.abs(left - right)


def within_tolerance(
    left: Column, right: Column, tolerance: float = TOLERANCE
) -> Column:
    """Check whether two means differ by at most the tolerance. False if either is null or NaN."""
    return coalesce(abs_difference(left, right) <= tolerance, lit(False))


def meets_threshold(
    match_pct: Column, threshold_pct: float = PASS_THRESHOLD_PCT
) -> Column:
    """Check whether a match rate meets the threshold. False if the rate is null (nothing to compare)."""
    return coalesce(match_pct >= threshold_pct, lit(False))


def format_percentage(match_pct: Column) -> Column:
    """Format a percentage to two decimals with half-even rounding, which ``format_string`` does not use."""
    return format_number(match_pct, 2)


def format_match_summary(matched: Column, total: Column, match_pct: Column) -> Column:
    """Format a summary such as ``29 of 32 common years match (90.62%)``."""
    summary = format_string(
        "%d of %d common years match (%s%%)",
        matched,
        total,
        format_percentage(match_pct),
    )
    return when(total > 0, summary).otherwise("the series have no year in common")


def _count_exceeding(lower: Column, upper: Column, tolerance: float) -> Column:
    """Count the pairs from two sorted arrays in which ``upper`` exceeds ``lower`` by more than the tolerance."""

    def make_state(
        lower_index: Column, upper_index: Column, pair_count: Column
    ) -> Column:
        return struct(
            lower_index.alias("lower"),
            upper_index.alias("upper"),
            pair_count.alias("pairs"),
        )

    def advance(acc: Column, _: Column) -> Column:
        # The arrays are sorted, so if this upper value exceeds the tolerance, all later ones do too.
        exceeds_tolerance = (
            get(upper, acc["upper"]) - get(lower, acc["lower"]) > tolerance
        )
        next_lower_state = make_state(
            acc["lower"] + 1, acc["upper"], acc["pairs"] + size(upper) - acc["upper"]
        )
        return when(exceeds_tolerance, next_lower_state).otherwise(
            make_state(acc["lower"], acc["upper"] + 1, acc["pairs"])
        )

    initial_state = make_state(lit(0), lit(0), lit(0).cast("long"))
    return aggregate(
        array_repeat(lit(0), size(lower) + size(upper) - 1), initial_state, advance
    )["pairs"]


def count_close_pairs(left: Column, right: Column, tolerance: float) -> Column:
    """Count the pairs within tolerance across two sorted arrays of finite means, in linear time.

    Floating-point subtraction is monotonic in each operand, so a two-pointer scan using the same
    subtraction as ``within_tolerance`` matches an all-pairs comparison, even at the tolerance boundary.
    """
    total_pairs = size(left).cast("long") * size(right)
    close_pairs = (
        total_pairs
        - _count_exceeding(left, right, tolerance)
        - _count_exceeding(right, left, tolerance)
    )
    single_pair_count = within_tolerance(get(left, 0), get(right, 0), tolerance).cast(
        "long"
    )
    return when(total_pairs > 1, close_pairs).otherwise(single_pair_count)
