"""Column summaries: descriptive statistics, value counts and data profiling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import deviation, label_of_max, total
from tablewright.functions.columns import quoted
from tablewright.operators.expand import fill_gaps, create_literal_table
from tablewright.operators.quantiles import QUARTILES, quantiles
from tablewright.operators.reshape import melt
from tablewright.operators.selection import (
    get_type_kind,
    get_numeric_columns,
    with_sql_columns,
)
from tablewright.operators.skew import join_per_key_values


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Compute the count, sum, mean, sample standard deviation, min, max and exact quartiles.

    The result has one row per group and ``column_name``. ``columns`` must be numeric and defaults
    to all numeric columns. See ``quantiles`` for ``few_groups``.
    """
    if non_numeric := sorted(
        set(columns or ()) & set(df.columns) - set(get_numeric_columns(df))
    ):
        raise ValueError(f"{non_numeric} hold no numbers; use profile_columns for them")
    keys = [*by, "column_name"]
    melted_df = melt(
        df, by, columns or get_numeric_columns(df, exclude=by), "column_name"
    )
    value = F.col("value").cast("double")
    stats_df = melted_df.groupBy(*keys).agg(
        F.count(value).alias("n_values"),
        total(value).alias("total"),
        F.avg(value).alias("mean"),
        deviation(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    quartiles_df = quantiles(
        melted_df, "value", QUARTILES, keys, few_groups=few_groups or not by
    )
    return join_per_key_values(stats_df, quartiles_df, keys).select(
        *keys, "n_values", "total", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def count_column_kinds(df: DataFrame) -> DataFrame:
    """Count the columns of each data type ``kind``."""
    counts = Counter(get_type_kind(field.dataType) for field in df.schema)
    records = [{"kind": kind, "n_columns": n} for kind, n in counts.items()]
    return create_literal_table(
        df.sparkSession, records, "kind: string, n_columns: int"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type kind, null rate, exact distinct count and mode.

    The mode is in ``top_number`` for numeric columns and in ``top_text`` otherwise. Ties resolve to
    the smallest value. All columns are profiled in a single pass.
    """
    numeric_columns = set(get_numeric_columns(df))
    number_template = "struct(double({}) AS number, string(NULL) AS text, {} AS exact)"
    text_template = (
        "struct(double(NULL) AS number, string({}) AS text, bigint(NULL) AS exact)"
    )
    # Distinct longs above 2**53 can cast to the same double, so also group by the exact value.
    cell_exprs = {
        name: (number_template if name in numeric_columns else text_template).format(
            quoted(name), quoted(name) if data_type == "bigint" else "bigint(NULL)"
        )
        for name, data_type in df.dtypes
    }
    counts_df = (
        with_sql_columns(df, cell_exprs)
        .select(
            F.posexplode(F.array(*map(quoted, df.columns))).alias("column_no", "cell")
        )
        .groupBy("column_no", "cell.number", "cell.text", "cell.exact")
        .count()
    )
    non_null_count = F.when(F.isnotnull("number") | F.isnotnull("text"), F.col("count"))
    top_value = label_of_max(F.struct("number", "text"), non_null_count)
    profiles_df = counts_df.groupBy("column_no").agg(
        total(non_null_count).alias("n_present"),
        ((F.sum("count") - total(non_null_count)) / F.sum("count")).alias("null_rate"),
        F.count(non_null_count).alias("n_distinct"),
        F.max(non_null_count).alias("top_count"),
        top_value["number"].alias("top_number"),
        top_value["text"].alias("top_text"),
    )
    metadata_df = create_literal_table(
        df.sparkSession,
        (
            {
                "column_no": index,
                "column_name": field.name,
                "kind": get_type_kind(field.dataType),
            }
            for index, field in enumerate(df.schema)
        ),
        "column_no: int, column_name: string, kind: string",
    )
    profiles_df = metadata_df.join(profiles_df, "column_no", "left").drop("column_no")
    return profiles_df.fillna(0, ["n_present", "n_distinct", "top_count"])


def find_uninformative_columns(df: DataFrame, max_null_rate: float) -> dict[str, str]:
    """Find columns that are ``sparse`` (null rate >= ``max_null_rate``) or else ``constant``."""
    reason_template = (
        "CASE WHEN count(*) - count({0}) >= {1} * count(*) THEN 'sparse'"
        " WHEN min({0}) <=> max({0}) THEN 'constant' END"
    )
    reasons_df = df.selectExpr(
        *(reason_template.format(quoted(name), max_null_rate) for name in df.columns)
    )
    return {
        name: reason for name, reason in zip(df.columns, reasons_df.first()) if reason
    }


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each non-null value with its frequency ``n_rows``."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(*by, column)
        .agg(F.count("*").alias("n_rows"))
    )


def most_frequent(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the mode of each group and its ``n_rows``. Ties resolve to the smallest value.

    Avoids ``F.mode``, which holds all distinct values of a group in the memory of one task.
    """
    mode_exprs = [
        label_of_max(column, "n_rows").alias(column),
        F.max("n_rows").alias("n_rows"),
    ]
    return value_counts(df, column, by).groupBy(*by).agg(*mode_exprs)


def value_counts_by_column(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return one row per distinct ``value`` across ``columns``, including null.

    ``n_<column>`` is its frequency in that column, and ``first_<order_by>`` its first occurrence.
    """
    counts = [
        F.count_if(F.col("variable") == name).alias(f"n_{name}") for name in columns
    ]
    first_seen = F.min(order_by).alias(f"first_{order_by}")
    return melt(df, [order_by], columns).groupBy("value").agg(*counts, first_seen)


def distinct_rows(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Return distinct combinations, including nulls, with ``first_<order_by>`` and ``n_rows``."""
    first_seen = F.min(order_by).alias(f"first_{order_by}")
    return df.groupBy(*columns).agg(first_seen, F.count("*").alias("n_rows"))


def bincount(
    df: DataFrame, bin_column: str, weight: str | None = None, min_slots: int = 0
) -> DataFrame:
    """Return ``n_rows`` and an optional weight ``total`` for each bin from 0 to the largest used.

    Empty bins are filled with 0. Rows with a null or negative bin are ignored.
    """
    agg_exprs = [
        F.count("*").alias("n_rows"),
        *([total(weight).alias("total")] if weight else []),
    ]
    counts_df = df.filter(F.col(bin_column) >= 0).groupBy(bin_column).agg(*agg_exprs)
    last_bin = F.greatest(F.max(bin_column), F.lit(min_slots - 1))
    return fill_gaps(counts_df, bin_column, first=F.lit(0), last=last_bin).fillna(0)
