"""Lookups against small literal lists and dictionaries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column

NOT_FOUND = -1


def is_in(column: ColumnOrName, values: Iterable) -> Column:
    """Test membership, returning false instead of null so that negating it keeps null rows."""
    return F.coalesce(as_column(column).isin(list(values)), F.lit(False))


def map_values(column: ColumnOrName, mapping: Mapping) -> Column:
    """Map values through a dictionary. Unmapped values become null."""
    return _map_with_default(as_column(column), mapping, F.lit(None))


def replace_values(column: ColumnOrName, mapping: Mapping) -> Column:
    """Replace mapped values in one pass, leaving others unchanged. ``None`` represents null."""
    value = as_column(column)
    return _map_with_default(value, mapping, value)


def index_in(column: ColumnOrName, values: Sequence) -> Column:
    """Return the value's zero-based index in a list of unique values, or -1 if not found."""
    index_by_value = {value: index for index, value in enumerate(values)}
    if len(index_by_value) < len(values):
        raise ValueError("the list holds a value twice")
    return _map_with_default(as_column(column), index_by_value, F.lit(NOT_FOUND))


def decode(code: ColumnOrName, labels: Sequence) -> Column:
    """Return the label at zero-based index ``code``, or null if out of range."""
    return map_values(code, dict(enumerate(labels)))


def indicator(column: ColumnOrName, value: object) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise."""
    return as_column(column).eqNullSafe(value).cast("int")


def _map_with_default(value: Column, mapping: Mapping, default: Column) -> Column:
    case_expr = F.when(F.lit(False), None)
    for key, replacement in mapping.items():
        case_expr = case_expr.when(value.eqNullSafe(key), replacement)
    return case_expr.otherwise(default)
