"""Aggregate expressions with fixed-size state, allowing partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column

Aggregate = Callable[[Column], Column]


def total(column: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.zeroifnull(F.sum(column))


def value_range(column: ColumnOrName) -> Column:
    """Return the maximum minus the minimum."""
    return F.max(column) - F.min(column)


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether the values differ. Rounding error makes ``F.var_samp`` unreliable for this."""
    return F.min(column) < F.max(column)


def variance(column: ColumnOrName) -> Column:
    """Return the sample variance: exactly 0 for constant input, null for fewer than two values."""
    return F.when(has_multiple_values(column), F.var_samp(column)).when(
        F.count(column) > 1, 0.0
    )


def deviation(column: ColumnOrName) -> Column:
    """Return the sample standard deviation, the square root of ``variance``."""
    return F.sqrt(variance(column))


def weighted_mean(column: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean of non-null pairs, or null if their weights sum to 0."""
    weighted_sum = F.sum(as_column(column) * as_column(weight))
    return F.try_divide(weighted_sum, F.sum(_when_not_null(weight, column)))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    denominator = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    both_vary = has_multiple_values(_when_not_null(x, y)) & has_multiple_values(
        _when_not_null(y, x)
    )
    return F.when(both_vary, F.try_divide(F.regr_sxy(y, x), denominator))


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(has_multiple_values(_when_not_null(x, y)), F.regr_slope(y, x))


def intercept(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return the least-squares intercept of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(has_multiple_values(_when_not_null(x, y)), F.regr_intercept(y, x))


def label_of_min(label: ColumnOrName, column: ColumnOrName) -> Column:
    """Return the ``label`` of the minimum value (argmin). Ties go to the smallest label."""
    sort_key = F.struct(
        as_column(column).alias("value"), as_column(label).alias("label")
    )
    return F.min(_when_not_null(sort_key, column))["label"]


def label_of_max(label: ColumnOrName, column: ColumnOrName) -> Column:
    """Return the ``label`` of the maximum numeric value (argmax). Ties go to the smallest label."""
    return label_of_min(label, -as_column(column))


NAMED_AGGREGATES: dict[str, Aggregate] = {
    "size": lambda _: F.count("*"),
    "count": F.count,
    "sum": total,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "std": deviation,
    "var": variance,
    "range": value_range,
}


def apply_aggregate(agg_func: str | Aggregate, column: ColumnOrName) -> Column:
    """Apply an aggregate to a column, given as a callable or a key of ``NAMED_AGGREGATES``."""
    if isinstance(agg_func, str):
        if agg_func not in NAMED_AGGREGATES:
            raise ValueError(
                f"unknown aggregate {agg_func!r}; choose from {sorted(NAMED_AGGREGATES)}"
            )
        agg_func = NAMED_AGGREGATES[agg_func]
    return agg_func(as_column(column))


def _when_not_null(column: ColumnOrName, other: ColumnOrName) -> Column:
    return F.when(F.isnotnull(other), as_column(column))
