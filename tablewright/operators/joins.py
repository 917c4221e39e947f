"""Joins, unions and element-wise operations on tables aligned by key."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, quoted
from tablewright.operators.selection import rename_columns

JoinType = Literal["inner", "left", "right", "outer", "semi", "anti"]
CombineFn = Callable[[Column, Column], Column]


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str] | None = None,
    how: JoinType = "inner",
    *,
    suffixes: tuple[str, str] = ("_x", "_y"),
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join two tables, keeping one column per join key and suffixing other shared names.

    ``on`` lists the join keys or maps left names to right names; it defaults to all shared columns.
    The join is null-safe by default. If the keys are never null, ``match_nulls=False`` lets Spark
    reuse the existing partitioning of the inputs.
    """
    if on is None:
        on = [name for name in left.columns if name in right.columns]
    keys = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    if not keys:
        raise ValueError("a join needs at least one key")
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    right = rename_columns(right, {keys[key]: alias for key, alias in aliases.items()})
    if how in ("semi", "anti"):
        right = right.select(*aliases.values())
    shared_cols = set(left.columns) & set(right.columns)
    left = rename_columns(
        left, {name: name + suffixes[0] for name in shared_cols - set(keys)}
    )
    right = rename_columns(right, {name: name + suffixes[1] for name in shared_cols})

    equals = F.equal_null if match_nulls else operator.eq
    join_conditions = [
        equals(F.col(quoted(key)), F.col(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(right, join_conditions, how)
    if how in ("right", "outer"):
        coalesced_keys = {
            key: F.coalesce(quoted(key), alias) for key, alias in aliases.items()
        }
        joined = joined.withColumns(coalesced_keys)
    return joined.drop(*aliases.values())


def join_tables(
    tables: Sequence[DataFrame] | Mapping[str, DataFrame],
    keys: Sequence[str],
    how: JoinType = "outer",
) -> DataFrame:
    """Join tables on the same keys. For a mapping, prefix non-key columns with the table's name."""
    if isinstance(tables, Mapping):
        tables = [
            rename_columns(
                df, {name: f"{label}_{name}" for name in _get_value_columns(df, keys)}
            )
            for label, df in tables.items()
        ]
    return reduce(lambda left, right: merge(left, right, keys, how), tables)


def reindex(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows for the keys in ``labels``, with nulls for keys missing from ``df``."""
    return merge(labels, df, labels.columns, "left")


def union_rows(
    tables: Sequence[DataFrame] | Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null.

    If ``tables`` is a mapping, ``source_col`` holds the name of each row's source table.
    """
    if isinstance(tables, Mapping):
        tables = [
            df.select(F.lit(label).alias(source_col), "*")
            for label, df in tables.items()
        ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def combine_with_fill(
    a: ColumnOrName, b: ColumnOrName, fill: object, combine: CombineFn = operator.add
) -> Column:
    """Combine two values, substituting ``fill`` if one is null. Return null if both are null."""
    filled = combine(F.coalesce(a, F.lit(fill)), F.coalesce(b, F.lit(fill)))
    return F.when(F.isnotnull(a) | F.isnotnull(b), filled)


def combine_aligned(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    combine: CombineFn = operator.add,
    fill: object = None,
) -> DataFrame:
    """Combine two tables element-wise over the union of their keys and columns."""
    return _combine_cells(
        left, right, keys, lambda a, b: combine_with_fill(a, b, fill, combine)
    )


def combine_first(
    preferred: DataFrame, fallback: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``preferred`` from ``fallback``, over the union of their keys and columns."""
    return _combine_cells(preferred, fallback, keys, F.coalesce)


def compare_tables(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    rtol: float = 1e-5,
    atol: float = 1e-8,
) -> DataFrame:
    """Return one row per key and numeric column (``item``) with both values and a ``verdict``.

    The verdict is the first match among ``neither``, ``only_old``, ``only_new``, ``equal``,
    ``close`` (at most ``atol + rtol * abs(new)`` apart) and ``different``.
    """

    def pair_values(a: Column, b: Column) -> Column:
        return F.struct(
            a.cast("double").alias("old_value"), b.cast("double").alias("new_value")
        )

    pairs = _combine_cells(old, new, keys, pair_values)
    cells = pairs.unpivot(list(keys), None, "item", "pair").select(
        *keys, "item", "pair.*"
    )
    a, b = F.col("old_value"), F.col("new_value")
    verdict = (
        F.when(a.isNull() & b.isNull(), "neither")
        .when(b.isNull(), "only_old")
        .when(a.isNull(), "only_new")
        .when(a == b, "equal")
        .when(F.abs(a - b) <= atol + rtol * F.abs(b), "close")
        .otherwise("different")
    )
    return cells.withColumn("verdict", verdict)


def summarize_comparison(comparison: DataFrame) -> DataFrame:
    """Return one row with the cell count and whether all cells are equal or within tolerance."""
    is_equal = F.col("verdict").isin("neither", "equal")
    is_close = is_equal | (F.col("verdict") == "close")
    return comparison.agg(
        F.count("*").alias("n_cells"),
        (F.count_if(~is_equal) == 0).alias("all_equal"),
        (F.count_if(~is_close) == 0).alias("all_close"),
    )


def _get_value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def _combine_cells(
    left: DataFrame, right: DataFrame, keys: Sequence[str], combine: CombineFn
) -> DataFrame:
    sides = {"_left": left, "_right": right}

    def col_or_null(side: str, name: str) -> Column:
        return (
            F.col(quoted(f"{side}_{name}"))
            if name in sides[side].columns
            else F.lit(None)
        )

    names = dict.fromkeys(
        [*_get_value_columns(left, keys), *_get_value_columns(right, keys)]
    )
    combined = [
        combine(col_or_null("_left", name), col_or_null("_right", name)).alias(name)
        for name in names
    ]
    return join_tables(sides, keys).select(*keys, *combined)
