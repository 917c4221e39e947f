"""Row-wise reductions across columns. Nulls are skipped unless stated otherwise."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column


def row_count(*columns: ColumnOrName) -> Column:
    """Count the non-null values."""
    return reduce(operator.add, (F.isnotnull(column).cast("int") for column in columns))


def row_sum(*columns: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return reduce(operator.add, (F.zeroifnull(column) for column in columns))


def row_mean(*columns: ColumnOrName, skip_nulls: bool = True) -> Column:
    """Return the mean of the non-null values. With ``skip_nulls=False``, nulls propagate."""
    if skip_nulls:
        return F.try_divide(row_sum(*columns), row_count(*columns))
    return reduce(operator.add, map(as_column, columns)) / len(columns)


def row_range(*columns: ColumnOrName) -> Column:
    """Return the maximum minus the minimum of the non-null values."""
    values = F.array(*columns)
    return F.array_max(values) - F.array_min(values)


def any_beyond(*columns: ColumnOrName, limit: float) -> Column:
    """Check whether any absolute value is strictly greater than ``limit``. Never returns null."""
    exceeds_limit = reduce(operator.or_, (F.abs(column) > limit for column in columns))
    return F.coalesce(exceeds_limit, F.lit(False))
