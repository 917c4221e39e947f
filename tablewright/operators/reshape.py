"""Reshape between wide and long formats, including pivot tables with margins.

Callers can pass the pivot values (levels) as a list or as a mapping to column names. Otherwise
they are inferred, which costs an extra scan and is limited by ``spark.sql.pivotMaxValues``.
With multiple measures, output columns are named ``<measure>_<value>``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import Aggregate, apply_aggregate
from tablewright.functions.columns import ColumnOrName, as_column, quoted
from tablewright.functions.rowwise import row_sum
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.selection import (
    FLOAT,
    INTEGER,
    TEXT,
    get_columns_of_kind,
    move_keys_first,
    get_type_kind,
)

Levels = Sequence | Mapping[object, str]
MARGIN_LABEL = "All"


def get_distinct_levels(df: DataFrame, column: ColumnOrName) -> list:
    """Return a column's sorted distinct non-null values; raise if there are too many to pivot."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = (
        drop_null_keys(df, [column]).select(as_column(column).alias("level")).distinct()
    )
    rows = values.orderBy("level").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} distinct values; keep the table in long form"
        )
    return [row.level for row in rows]


def get_level_column_names(
    df: DataFrame, column: ColumnOrName, levels: Levels | None
) -> dict[object, str]:
    """Map each level to a column name. Names must be unique ignoring case, as Spark requires."""
    if levels is None:
        levels = get_distinct_levels(df, column)
    names = (
        dict(levels)
        if isinstance(levels, Mapping)
        else {level: str(level) for level in levels}
    )
    duplicates = [
        name for name, n in Counter(map(str.lower, names.values())).items() if n > 1
    ]
    if duplicates:
        raise ValueError(
            f"values would share the column names {duplicates}; map them to other names"
        )
    return names


def melt(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str] | None = None,
    name: str = "variable",
    value: str = "value",
    *,
    drop_nulls: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` (default: all but ``ids``), casting mixed types to string if needed."""
    if columns is None:
        columns = [column for column in df.columns if column not in ids]
    types = {field.dataType for field in df.schema if field.name in columns}
    if len(types) > 1 and not {get_type_kind(data_type) for data_type in types} <= {
        INTEGER,
        FLOAT,
    }:
        df = df.withColumns(
            {column: F.col(quoted(column)).cast("string") for column in columns}
        )
    long_df = df.unpivot(list(ids), [quoted(column) for column in columns], name, value)
    return long_df.filter(F.isnotnull(value)) if drop_nulls else long_df


def stack(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    levels: Sequence[str],
    name: str,
) -> DataFrame:
    """Unpivot ``<measure>_<level>`` columns, moving the level suffix into the column ``name``.

    Rows in which all measures are null are dropped.
    """
    level_structs = [
        F.struct(
            F.lit(level).alias(name),
            *(
                F.col(quoted(f"{measure}_{level}")).alias(measure)
                for measure in measures
            ),
        )
        for level in levels
    ]
    return df.select(*ids, F.inline(F.array(*level_structs))).dropna(
        how="all", subset=list(measures)
    )


def pivot(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    values: Sequence[str],
    levels: Levels | None = None,
) -> DataFrame:
    """Pivot from long to wide without aggregating. The job fails if a cell has multiple rows."""
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"repeated {column} for "), F.to_json(F.struct(*index)))
    )
    cells = []
    for level, level_name in get_level_column_names(df, column, levels).items():
        is_level = F.col(column) == level
        for value in values:
            cell = F.any_value(F.when(is_level, F.col(value)), True)
            name = level_name if len(values) == 1 else f"{value}_{level_name}"
            cells.append(
                F.when(F.count_if(is_level) > 1, duplicate_error)
                .otherwise(cell)
                .alias(name)
            )
    return df.groupBy(*index).agg(*cells)


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    measures: Mapping[str, tuple[ColumnOrName, str | Aggregate]],
    levels: Levels | None = None,
    *,
    margins: bool = False,
    fill: object = None,
) -> DataFrame:
    """Aggregate each ``name: (column, aggregate)`` into the columns ``<name>_<level>``.

    Rows with a null key or an unlisted level are dropped. ``margins`` adds ``<name>_all`` columns
    and a grand total row, flagged by ``is_total`` and with ``All`` in its string keys. Margins are
    computed from the input rows, not from the aggregated cells.
    """
    names = get_level_column_names(df, column, levels)
    filtered = drop_null_keys(df, index).filter(F.col(column).isin(list(names)))
    conditions = {name: F.col(column) == level for level, name in names.items()}
    if margins:
        conditions["all"] = F.isnotnull(column)
    cells = [
        F.coalesce(_aggregate_where(agg, value, condition), F.lit(fill)).alias(
            f"{measure}_{name}"
        )
        for measure, (value, agg) in measures.items()
        for name, condition in conditions.items()
    ]
    if not margins:
        return filtered.groupBy(*index).agg(*cells)
    # Grouping sets give no total row on empty input, so add a placeholder that matches no cell.
    placeholder = df.sparkSession.range(1, numPartitions=1).select()
    padded = filtered.unionByName(placeholder, allowMissingColumns=True)
    grouped = padded.groupingSets([index, []], *index).agg(
        (F.grouping_id() > 0).alias("is_total"), F.count(column).alias("_rows"), *cells
    )
    labels = {
        name: F.when(F.col("is_total"), MARGIN_LABEL).otherwise(F.col(name))
        for name in get_columns_of_kind(df.select(*index), TEXT)
    }
    result = grouped.filter(F.col("is_total") | (F.col("_rows") > 0)).drop("_rows")
    return move_keys_first(result.withColumns(labels), ["is_total"])


def crosstab(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    levels: Levels | None = None,
    *,
    margins: bool = False,
) -> DataFrame:
    """Build a contingency table with count columns ``n_<level>``; empty cells are 0."""
    return pivot_table(
        df, index, column, {"n": (column, "size")}, levels, margins=margins
    )


def with_row_shares(df: DataFrame, shares: Mapping[str, str]) -> DataFrame:
    """For each ``name: column``, add the column's fraction of the row total over these columns."""
    row_total = row_sum(*shares.values())
    return df.withColumns(
        {name: F.try_divide(column, row_total) for name, column in shares.items()}
    )


def _aggregate_where(
    agg: str | Aggregate, value: ColumnOrName, condition: Column
) -> Column:
    if agg == "size":
        return F.count_if(condition)
    return apply_aggregate(agg, F.when(condition, as_column(value)))
