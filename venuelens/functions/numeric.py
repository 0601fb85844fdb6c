"""Column functions on numbers: safe ratios, half-even rounding, row means.

Spark's ANSI mode raises on division by zero, so every ratio goes through
``try_divide`` and is null when the divisor is zero or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(value: Column, places: int) -> Column:
    """Scale by 10^places, round half to even, scale back (the usual array-library rounding).

    For 1.015 this gives 1.01 where ``round``/``bround`` give 1.02, because the
    scaled value is not exactly 101.5.
    """
    scale = float(10**places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator x 100, rounded half-even; null when the denominator is 0."""
    return round_half_even(ratio(numerator, denominator) * F.lit(100.0), places)


def finite_or_zero(value: Column) -> Column:
    """Null, NaN and infinities become 0."""
    bad = value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(value)


def row_mean(columns: Sequence[Column]) -> Column:
    """Mean of the non-null values of a row (zeros count); null when all are null."""
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in columns), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in columns), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def weighted_level_mean(counts: Sequence[Column], levels: Sequence[int], total: Column) -> Column:
    """sum(level x count) / total with null counts as 0; the divisor is the supplied total."""
    weighted = sum((F.lit(float(lv)) * F.coalesce(c, F.lit(0)).cast("double") for lv, c in zip(levels, counts)), F.lit(0.0))
    return F.try_divide(weighted, total.cast("double"))


def null_safe_sum(columns: Sequence[Column]) -> Column:
    """Sum of columns with nulls as 0 (never null)."""
    return sum((F.coalesce(c, F.lit(0)) for c in columns), F.lit(0))
