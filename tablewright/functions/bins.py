"""Assign values to bins with precomputed edges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column


def cut(column: ColumnOrName, edges: Sequence[float], *, right: bool = True) -> Column:
    """Return the zero-based index of the value's ``(lo, hi]`` bin, or null if out of range.

    With ``right=False`` the bins are ``[lo, hi)``.
    """
    if len(edges) < 2 or any(lo >= hi for lo, hi in pairwise(edges)):
        raise ValueError("bins need at least two edges, in rising order")
    value = as_column(column)
    below_edge = [value <= edge if right else value < edge for edge in edges]
    bin_index = F.when(below_edge[0], None)
    for i, in_bin in enumerate(below_edge[1:]):
        bin_index = bin_index.when(in_bin, i)
    return bin_index


def histogram_bin(
    column: ColumnOrName, low: Column, high: Column, num_bins: int
) -> Column:
    """Return the index of the value's equal-width ``[lo, hi)`` bin. The last bin includes ``high``.

    All values fall in bin 0 if ``low`` equals ``high``.
    """
    value = as_column(column)
    bin_index = F.floor(F.zeroifnull(F.try_divide(value - low, high - low)) * num_bins)
    return F.when(
        value.isNotNull(), F.least(bin_index, F.lit(num_bins - 1)).cast("int")
    )
