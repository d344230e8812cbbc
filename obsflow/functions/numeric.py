"""Numeric column expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    get,
    lit,
    shiftright,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Check whether the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean over rows with a positive weight, or null if there are none.

    Other rows are excluded rather than multiplied by zero, so their NaN values do not propagate.
    """
    weight = when(weight > 0, weight)
    return F.sum(value * weight) / F.sum(weight)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over rows that meet the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def median_of_sorted(values: Column, count: Column) -> Column:
    """Return the median of the first ``count`` items of a sorted array, averaging the middle two for even counts."""
    return (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bit_mask(position: Column) -> Column:
    """Return an integer with only the bit at ``position`` set. ``F.shiftleft`` only accepts constant shifts."""
    return call_function("shiftleft", lit(1), position)
