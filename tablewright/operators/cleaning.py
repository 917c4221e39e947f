"""Missing-value handling, deduplication and outlier capping."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.functions.lookups import map_values
from tablewright.functions.numeric import clip
from tablewright.operators.grouping import with_group_aggregates
from tablewright.operators.selection import with_sql_columns
from tablewright.operators.skew import look_up
from tablewright.workspace import materialize

Keep = Literal["first", "last"]


def mask_non_finite(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace NaN and infinities with null in the given floating-point columns (default: all)."""
    return _transform_float_columns(
        df, columns or df.columns, "if(abs({0}) < double('inf'), {0}, NULL)"
    )


def mask_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, leaving infinities unchanged."""
    return _transform_float_columns(df, df.columns, "if(isnan({0}), NULL, {0})")


def with_missing_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a boolean null flag ``<column>_missing`` for each of the given columns."""
    return with_sql_columns(
        df, {f"{name}_missing": f"{quoted(name)} IS NULL" for name in columns}
    )


def drop_sparse_columns(df: DataFrame, max_null_rate: float = 1.0) -> DataFrame:
    """Drop columns whose null rate is at or above ``max_null_rate``."""
    count_exprs = [f"count({quoted(name)})" for name in df.columns]
    n_rows, *non_null_counts = df.selectExpr("count(*)", *count_exprs).first()
    null_rates = {
        name: (n_rows - n) / max(n_rows, 1)
        for name, n in zip(df.columns, non_null_counts)
    }
    return df.drop(
        *(name for name, rate in null_rates.items() if rate >= max_null_rate)
    )


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a constant per column. Unlike ``fillna``, a float widens an integer column."""
    return df.withColumns(
        {name: F.coalesce(quoted(name), F.lit(value)) for name, value in values.items()}
    )


def fill_with_mean(
    df: DataFrame, column: str, by: Sequence[str] = (), name: str | None = None
) -> DataFrame:
    """Fill nulls with the group or global mean, writing to ``name`` or overwriting ``column``."""
    with_mean = with_group_aggregates(df, by, {"_mean": F.avg(quoted(column))})
    return with_mean.withColumn(
        name or column, F.coalesce(quoted(column), "_mean")
    ).drop("_mean")


def fill_per_group(
    df: DataFrame, column: str, by: str, values: Mapping, name: str | None = None
) -> DataFrame:
    """Fill nulls with a constant per group, writing to ``name`` or overwriting ``column``."""
    return df.withColumn(
        name or column, F.coalesce(quoted(column), map_values(quoted(by), values))
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Keep = "first",
    name: str = "is_duplicate",
) -> DataFrame:
    """Flag every row except the first or last per key. ``order_by`` must be unique within a key.

    Comparisons are null-safe. Only duplicated keys are included in the lookup table.
    """
    sort_key = _build_sort_key(order_by)
    retained_sort_key = {"first": F.min, "last": F.max}[keep](sort_key)
    duplicate_keys = (
        df.groupBy(*map(quoted, keys))
        .agg(retained_sort_key.alias("_kept"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    is_duplicate = F.isnotnull("_copies") & ~sort_key.eqNullSafe(F.col("_kept"))
    lookup_df = materialize(duplicate_keys).withColumn("_rows", F.col("_copies"))
    joined = look_up(df, lookup_df, keys, row_count="_rows")
    return joined.withColumn(name, is_duplicate).drop("_kept", "_copies")


def drop_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep: Keep = "first"
) -> DataFrame:
    """Keep the first or last row per key. ``order_by`` must be non-null and unique within a key.

    Implemented as an aggregation, so duplicates are combined map-side before the shuffle.
    """
    agg_fn = {"first": F.min_by, "last": F.max_by}[keep]
    sort_key = _build_sort_key(order_by)
    agg_exprs = [
        agg_fn(quoted(name), sort_key).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return (
        df.groupBy(*map(quoted, keys)).agg(*agg_exprs).select(*map(quoted, df.columns))
    )


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the distinct and duplicated key counts and whether ``keys`` is unique."""
    key_counts = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_copies"))
    n_duplicate_keys = F.count_if(F.col("_copies") > 1)
    return key_counts.agg(
        F.count("*").alias("n_keys"),
        n_duplicate_keys.alias("n_repeated_keys"),
        (n_duplicate_keys == 0).alias("is_unique"),
    )


def cap_outliers(df: DataFrame, columns: Sequence[str], limit: float) -> DataFrame:
    """Clip the columns to ``[-limit, limit]``, preserving nulls."""
    return df.withColumns({name: clip(quoted(name), -limit, limit) for name in columns})


def _transform_float_columns(
    df: DataFrame, columns: Collection[str], template: str
) -> DataFrame:
    float_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("float", "double") and name in columns
    ]
    return with_sql_columns(
        df, {name: template.format(quoted(name)) for name in float_cols}
    )


def _build_sort_key(order_by: Sequence[str]) -> Column:
    # A plain column allows hash aggregation; a struct forces sort-based aggregation.
    return (
        F.col(quoted(order_by[0]))
        if len(order_by) == 1
        else F.struct(*map(quoted, order_by))
    )
