"""Monetary expressions. Amounts are decimals, never floats, so totals are exact and independent of row order."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(9,4)"

# Job size group labels, keyed by inclusive upper bound.
SIZE_GROUPS = {10_000: "0-10K", 25_000: "10-25K", 50_000: "25-50K", 100_000: "50-100K"}
LARGEST_SIZE_GROUP = "100K+"


def cast_to_total_type(value: ColumnOrName) -> Column:
    return column(value).cast(TOTAL_TYPE)


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Return the sum of a group, or null if it has no non-null values."""
    return cast_to_total_type(F.sum(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce_zero(total(value))


def add_ignore_nulls(left: Column, right: Column) -> Column:
    """Add two columns with the null semantics of ``sum``: skip nulls, and return null if both are null."""
    return F.coalesce(left + right, left, right)


def share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as a double: null if either is null, otherwise 0 if ``whole`` is 0.

    Both may have up to six decimal places. They are first scaled to integers, which doubles represent
    exactly, so that a ratio of exactly 0.85 compares equal to a threshold of 0.85.
    """
    numerator, denominator = (
        F.rint(column(value).cast("double") * 1e6) for value in (part, whole)
    )
    return F.when(denominator != 0, numerator / denominator).when(
        numerator.isNotNull() & (denominator == 0), 0.0
    )


def divide_to_cents(amount: Column, rate: Column) -> Column:
    """Return ``amount / rate`` rounded exactly to cents, with ties rounded away from zero.

    A high-precision decimal quotient has too little scale to round again, so the remainder is divided separately.
    """
    divisor = rate * Decimal("0.01")
    remainder = amount % divisor
    return cast_to_total_type(
        ((amount - remainder) / divisor + F.round(remainder / divisor))
        * Decimal("0.01")
    )


def assign_band(value: ColumnOrName, labels: Mapping[int, str], default: str) -> Column:
    """Return the label of the lowest upper bound >= ``value``, or ``default`` if none matches or ``value`` is null."""
    matches = (
        F.when(column(value) <= upper_bound, label)
        for upper_bound, label in sorted(labels.items())
    )
    return F.coalesce(*matches, F.lit(default))


def size_group(amount: ColumnOrName) -> Column:
    """Return the reporting band for a job's value. Reports place null amounts in the largest band."""
    return assign_band(amount, SIZE_GROUPS, LARGEST_SIZE_GROUP)
