"""Scalar numeric functions: non-finite values, rounding, clipping and bitwise operations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column


def finite_or_null(column: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(column).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < math.inf, value)


def is_finite(column: ColumnOrName) -> Column:
    """Build a filter that excludes null, NaN and infinity and supports predicate pushdown."""
    value = as_column(column)
    return (value > -math.inf) & (value < math.inf)


def round_down(column: ColumnOrName) -> Column:
    """Return the floor as a double. ``F.floor`` would saturate at the bounds of a long."""
    nearest = F.rint(column)
    return F.when(nearest > as_column(column), nearest - 1).otherwise(nearest)


def round_up(column: ColumnOrName) -> Column:
    """Return the ceiling as a double."""
    return 0.0 - round_down(-as_column(column))


def round_toward_zero(column: ColumnOrName) -> Column:
    """Truncate the fractional part, returning a double."""
    return F.when(as_column(column) < 0, round_up(column)).otherwise(round_down(column))


def round_away_from_zero(column: ColumnOrName) -> Column:
    """Round away from zero to an integral value, returning a double."""
    return F.when(as_column(column) < 0, round_down(column)).otherwise(round_up(column))


def floor_mod(dividend: ColumnOrName, divisor: Column | float) -> Column:
    """Return the remainder with the divisor's sign, like Python's ``%``; null if it is zero-valued.

    The null case refers to a zero divisor; a zero remainder is returned as 0.
    """
    divisor = F.lit(divisor)
    remainder = F.try_mod(dividend, divisor)
    return F.when(
        F.signum(remainder) == -F.signum(divisor), remainder + divisor
    ).otherwise(remainder)


def floor_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer floor division, like Python's ``//``."""
    multiple = as_column(dividend) - floor_mod(dividend, divisor)
    return F.call_function("div", multiple, F.lit(divisor))


def clip(column: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def interpolate(start: ColumnOrName, end: ColumnOrName, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``, exact at both endpoints."""
    start, end = as_column(start), as_column(end)
    return F.when(fraction == 1, end).otherwise(start + (end - start) * fraction)


def bell(
    x: ColumnOrName, y: ColumnOrName, sigma: float = 1.0, radius: float = 0.0
) -> Column:
    """Evaluate a 2D radial Gaussian that peaks at 1 at distance ``radius`` from the origin."""
    return F.exp(F.pow(F.hypot(x, y) - radius, 2) / (-2 * sigma**2))


def shift_bits(column: ColumnOrName, num_bits: Column | int) -> Column:
    """Shift left by ``num_bits``, or right if negative. The shift amount can vary per row."""
    value = as_column(column)
    num_bits = F.lit(num_bits)
    shifted_left = F.call_function("shiftleft", value, num_bits)
    return F.when(num_bits >= 0, shifted_left).otherwise(
        F.call_function("shiftright", value, -num_bits)
    )


def bits(column: ColumnOrName, width: int = 8) -> Column:
    """Return the lowest ``width`` two's complement bits as an array, most significant first."""
    value = as_column(column).cast("long")
    bit_values = [
        F.getbit(value, F.lit(position)) for position in reversed(range(width))
    ]
    return F.when(value.isNotNull(), F.array(*bit_values).cast("array<int>"))
