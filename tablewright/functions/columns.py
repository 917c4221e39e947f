"""Helpers for column references, literals and avoiding repeated expression evaluation."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``F.lit``, the JVM call count doesn't grow with its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that it is evaluated only once per row.

    Predicate pushdown inlines an ordinary expression into every downstream filter that references
    its column. Generator output is not inlined.
    """
    return F.explode(F.array(column))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it even inside lambdas."""
    return F.transform(F.array(value), body)[0]
