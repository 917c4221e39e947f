"""Choosing, renaming and updating columns and labelled rows.

Plain filters, projections and derived columns need no help: use ``where``, ``select`` and
``withColumns``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

from tablewright.functions.columns import quoted

INTEGER = "integer"
FLOAT = "float"
TEXT = "text"
OTHER = "other"


def get_type_kind(data_type: DataType) -> str:
    """``integer``, ``float``, ``text`` or ``other``."""
    kinds = {IntegralType: INTEGER, FractionalType: FLOAT, StringType: TEXT}
    return next(
        (kind for base, kind in kinds.items() if isinstance(data_type, base)), OTHER
    )


def get_columns_of_kind(
    df: DataFrame, *kinds: str, exclude: Collection[str] = ()
) -> list[str]:
    """Names of the columns of these kinds, in table order."""
    return [
        field.name
        for field in df.schema
        if get_type_kind(field.dataType) in kinds and field.name not in exclude
    ]


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Names of the integer and floating-point columns, in table order."""
    return get_columns_of_kind(df, INTEGER, FLOAT, exclude=exclude)


def conform_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Exactly these columns, in order. Absent ones and values that don't convert are null."""
    present = set(df.columns)
    values = {
        name: F.col(quoted(name)) if name in present else F.lit(None) for name in types
    }
    return df.select(
        *(value.try_cast(types[name]).alias(name) for name, value in values.items())
    )


def rename_columns(
    df: DataFrame, rename: Mapping[str, str] | Callable[[str], str]
) -> DataFrame:
    """Rename by function or dictionary. All names change at once, so two may be swapped."""
    if callable(rename):
        return df.toDF(*map(rename, df.columns))
    return df.toDF(*(rename.get(name, name) for name in df.columns))


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table with its key columns in front, in the order given."""
    return df.select(
        *map(quoted, [*keys, *(name for name in df.columns if name not in keys)])
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to constants or expressions on the rows where the condition holds."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(quoted(name)))
            for name, value in values.items()
        }
    )


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """``withColumns`` for SQL text. On wide tables it plans far faster than column objects."""
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(*(f"{sql} AS {quoted(name)}" for name, sql in columns.items()))
