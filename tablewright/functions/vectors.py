"""Vector operations on array columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.numeric import finite_or_null

BinaryOperator = Callable[[Column, Column], Column]


def is_complete(vector: ColumnOrName) -> Column:
    """Check whether the vector is non-empty and has no null, NaN or infinite elements."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: finite_or_null(x).isNotNull()
    )


def element_sum(vector: ColumnOrName) -> Column:
    """Return the sum of the elements as a double."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def elementwise(
    a: ColumnOrName, b: ColumnOrName, op: BinaryOperator = operator.mul
) -> Column:
    """Apply ``op`` element-wise to two vectors. Defaults to multiplication."""
    return F.zip_with(a, b, lambda x, y: op(x, y))


def combine_with_scalar(
    vector: ColumnOrName, scalar: Column, op: BinaryOperator = operator.mul
) -> Column:
    """Apply ``op`` to each element and a per-row scalar. Defaults to multiplication."""
    # Inside a lambda, the scalar expression would be re-evaluated for every element.
    return elementwise(vector, F.array_repeat(scalar, F.size(vector)), op)


def mean_center(vector: ColumnOrName) -> Column:
    """Subtract the vector's mean from each element."""
    return combine_with_scalar(
        vector, F.try_divide(element_sum(vector), F.size(vector)), operator.sub
    )


def inner(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the inner (dot) product."""
    return element_sum(elementwise(a, b))


def outer(
    a: ColumnOrName, b: ColumnOrName, op: BinaryOperator = operator.mul
) -> Column:
    """Return the generalized outer product: a nested array with ``op(a[i], b[j])`` at ``[i][j]``."""
    return F.transform(a, lambda x: F.transform(b, lambda y: op(x, y)))


def pad(vector: ColumnOrName, width: int = 1, fill_value: float = 0.0) -> Column:
    """Pad both ends of the vector with ``width`` copies of ``fill_value``."""
    padding = F.array_repeat(F.lit(fill_value), width)
    return F.concat(padding, vector, padding)


def intersperse(vector: ColumnOrName, gap: int, fill_value: float = 0.0) -> Column:
    """Insert ``gap`` copies of ``fill_value`` between adjacent elements."""

    def prepend_fill(x: Column, index: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(fill_value), F.least(index, F.lit(1)) * gap), x
        )

    return F.flatten(F.transform(vector, prepend_fill))


def tile(vector: ColumnOrName, repeats: int) -> Column:
    """Concatenate ``repeats`` copies of the vector."""
    return F.when(F.isnotnull(vector), F.flatten(F.array_repeat(vector, repeats)))


def take(vector: ColumnOrName, indices: Sequence[int]) -> Column:
    """Select the elements at zero-based ``indices``, in order. Out-of-bounds indices give null."""
    return F.when(
        F.isnotnull(vector), F.array(*(F.get(vector, index) for index in indices))
    )


def cyclic_pairs(vector: ColumnOrName) -> Column:
    """Pair each element with the next, wrapping around, as structs of ``low`` and ``high``."""
    rotated = F.concat(F.slice(vector, 2, F.size(vector)), F.slice(vector, 1, 1))
    return F.zip_with(
        vector,
        rotated,
        lambda x, y: F.struct(
            F.least(x, y).alias("low"), F.greatest(x, y).alias("high")
        ),
    )


def overlaps_all(vector: ColumnOrName, value_sets: Sequence[Sequence]) -> Column:
    """Check whether the vector contains at least one element from each of ``value_sets``."""
    overlaps = (F.arrays_overlap(vector, F.lit(list(values))) for values in value_sets)
    return reduce(operator.and_, overlaps, as_column(vector).isNotNull())


def has_multiple_values(vector: ColumnOrName) -> Column:
    """Check whether the vector has more than one distinct value."""
    return F.array_min(vector) < F.array_max(vector)


def is_integral_with_sum(vector: ColumnOrName, expected_sum: int) -> Column:
    """Check whether all elements are integral and sum to ``expected_sum``."""
    return F.forall(vector, lambda x: x % 1 == 0) & (
        element_sum(vector) == expected_sum
    )
