"""Deterministic sums and means that do not depend on row order.

A plain sum of doubles varies with partitioning, enough to push a mean across a half-cent rounding
boundary or an engine across the tolerance. A *total* avoids this. It is a struct of two sums, whole
units and millionths, both integers that a double represents exactly. Totals are aggregated in
generated code, much faster than decimals, and can be stored and merged. Values with more than six
decimal places, and sums above 2**53, fall back to floating-point accuracy instead of failing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, struct, try_divide, when

from forecourt.functions.reuse import reusable

MILLION = 1e6
MAX_SAFE_INTEGER = float(2**53)


@reusable
def total(value: Column | str) -> Column:
    """Aggregate values into an exact total, ignoring nulls."""
    value = (col(value) if isinstance(value, str) else value).cast("double")
    whole = rint(value)
    millionths = (value - whole) * MILLION
    fits_six_decimals = rint(value * MILLION) / MILLION == value
    return _sum_parts(
        whole, when(fits_six_decimals, rint(millionths)).otherwise(millionths)
    )


def merge_totals(totals: Column) -> Column:
    """Aggregate partial totals into a single total."""
    return _sum_parts(totals["whole"], totals["millionths"])


def mean_of(amount: Column, count: Column) -> Column:
    """Divide a total by a count, returning the nearest double, or null if the count is 0."""
    whole = amount["whole"]
    exact_mean = try_divide(whole * MILLION + amount["millionths"], count * MILLION)
    return when(F.abs(whole) < MAX_SAFE_INTEGER, exact_mean).otherwise(
        try_divide(whole, count)
    )


def rounded_mean_of(amount: Column, count: Column) -> Column:
    """Divide a total by a count and round to two decimal places, with ties away from zero."""
    whole = amount["whole"]
    fraction = (amount["millionths"] / MILLION).cast("decimal(23,9)")
    rounded_mean = F.round(
        try_divide(whole.try_cast("decimal(20,0)") + fraction, count), 2
    )
    return coalesce(rounded_mean.cast("double"), try_divide(whole, count))


@reusable
def exact_sum(value: Column | str) -> Column:
    """Aggregate values into their sum, returned as the nearest double."""
    return mean_of(total(value), lit(1))


@reusable
def mean(value: Column | str, rounded: bool = False) -> Column:
    """Aggregate non-null values into their mean, optionally rounded to two decimal places."""
    return (rounded_mean_of if rounded else mean_of)(total(value), F.count(value))


def _sum_parts(whole: Column, millionths: Column) -> Column:
    return struct(F.sum(whole).alias("whole"), F.sum(millionths).alias("millionths"))
