"""Named aggregations and transforms that join group statistics back to each row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import Aggregate, apply_aggregate, deviation
from tablewright.functions.columns import ColumnOrName, quoted
from tablewright.operators.skew import join_per_key_values, look_up
from tablewright.workspace import materialize


def drop_null_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Drop rows with a null in any key. Unlike ``dropna``, this allows predicate pushdown."""
    for key in keys:
        df = df.filter(F.isnotnull(key))
    return df


def summarize(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    measures: Mapping[str, tuple[ColumnOrName, str | Aggregate]],
    *,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Aggregate each group in a single pass, with a column for each ``name: (column, aggregate)``.

    Keys may be expressions; without keys the whole table is one group. An aggregate is a function
    of a column or one of ``size``, ``count``, ``sum``, ``min``, ``max``, ``mean``, ``std``, ``var``
    and ``range``. Standard deviation and variance divide by ``n - 1``, and an empty sum is 0.
    """
    rows = df if keep_null_keys else drop_null_keys(df, by)
    agg_exprs = [
        apply_aggregate(agg, column).alias(name)
        for name, (column, agg) in measures.items()
    ]
    return rows.groupBy(*by).agg(*agg_exprs)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``by`` is empty.

    This replaces aggregating over ``Window.partitionBy``, which sends each group to a single task.
    """
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    if not by:
        return join_per_key_values(df, df.agg(*agg_exprs), by)
    group_stats = df.groupBy(*map(quoted, by)).agg(
        *agg_exprs, F.count("*").alias("_rows")
    )
    return look_up(df, materialize(group_stats), by, row_count="_rows")


def demean(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    *,
    demeaned: str = "demeaned",
    mean: str | None = None,
    zscore: str | None = None,
) -> DataFrame:
    """Add the value minus its group mean, plus ``mean`` and ``zscore`` columns if they are named.

    The z-score uses the sample standard deviation and is null for constant groups.
    """
    value_expr = F.col(quoted(value))
    statistics = {"_mean": F.avg(value_expr), "_deviation": deviation(value_expr)}
    difference = value_expr - F.col("_mean")
    columns = [
        (mean, F.col("_mean")),
        (demeaned, difference),
        (zscore, F.try_divide(difference, "_deviation")),
    ]
    output_cols = {name: column for name, column in columns if name}
    return (
        with_group_aggregates(df, by, statistics)
        .withColumns(output_cols)
        .drop(*statistics)
    )


def minmax_scale(
    df: DataFrame, value: str, by: Sequence[str] = (), name: str = "scaled"
) -> DataFrame:
    """Add the value scaled to ``[0, 1]`` within its group, or null for constant groups."""
    value_expr = F.col(quoted(value))
    low = F.col("_low")
    high = F.col("_high")
    return (
        with_group_aggregates(
            df, by, {"_low": F.min(value_expr), "_high": F.max(value_expr)}
        )
        .withColumn(name, F.try_divide(value_expr - low, high - low))
        .drop("_low", "_high")
    )
