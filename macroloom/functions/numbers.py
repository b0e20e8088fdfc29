"""Numeric expressions that return null instead of failing, with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, signum, stddev_pop, try_divide, when

# Floating-point sums vary slightly with summation order, so values are rounded to this
# many decimals before they are compared or published.
NOISE_DECIMALS = 10

# Differences are rounded to this many decimals, so that 4.1 - 3.6 equals 0.5.
CHANGE_DECIMALS = 6


def as_column(column: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(column) if isinstance(column, str) else column


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN above every number."""
    column = as_column(column)
    return when(F.abs(column) < math.inf, column)


def positive(column: Column | str) -> Column:
    """Replace non-positive values with null."""
    column = as_column(column)
    return when(column > 0, column)


def clamp(column: Column | str, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    column = as_column(column)
    return when(column < low, low).when(column > high, high).otherwise(column)


def round_half_up(column: Column | str, decimals: int) -> Column:
    """Round a double half away from zero.

    Spark's built-in ``round`` converts each value to a string, which is slow over a whole table.
    """
    column, scale = as_column(column), 10.0**decimals
    scaled = (column * scale + signum(column) / 2).cast("long")
    return when(F.abs(column) < 2**52 / scale, scaled / scale).otherwise(column)


def round_float_noise(column: Column | str) -> Column:
    """Round a sum or mean to remove floating-point noise that depends on summation order."""
    return round_half_up(column, NOISE_DECIMALS)


def difference(value: Column | str, base: Column | str) -> Column:
    """Return ``value - base``, rounded for stable ranking and threshold comparisons."""
    return round_half_up(as_column(value) - as_column(base), CHANGE_DECIMALS)


def growth_rate(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null where the base is zero."""
    return try_divide(value, base) - 1


def to_decimal(expr: str, scale: int) -> Column:
    """Round half away from zero to a ``decimal(18, scale)``; return null on overflow.

    Floating-point noise is removed first, so ``2.675`` rounds to ``2.68`` as in decimal arithmetic.
    """
    decimal_expr = f"try_cast({expr} AS DECIMAL(38, {NOISE_DECIMALS}))"
    return F.expr(f"try_cast({decimal_expr} AS DECIMAL(18, {scale}))")


def correlation(left: Column | str, right: Column | str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    return try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))


def has_variance(column: Column | str) -> Column:
    """Return an aggregate that checks whether values vary by more than floating-point noise."""
    return round_float_noise(F.max(column) - F.min(column)) > 0
