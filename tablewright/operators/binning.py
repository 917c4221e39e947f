"""Quantile and equal-width binning, with edges fitted to the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.operators.expand import create_literal_table
from tablewright.operators.quantiles import quantiles
from tablewright.operators.reshape import melt
from tablewright.operators.selection import with_sql_columns

# The reported lower edge of the first equal-width bin is extended by this fraction of the range.
_WIDTH_MARGIN = 0.001


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges per column. Bins are ``(lo, hi]``; the first also includes its ``lo``.

    Equal values always fall in the same bin. A column with a single edge has one bin. Out-of-range
    values, which can occur in new data, are assigned to the first or last bin.
    """

    edges: Mapping[str, Sequence[float]]
    lower_margin: float = 0.0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<name>_bin`` columns with the zero-based bin index, or null for null values."""

        def bin_index_expr(name: str, edges: Sequence[float]) -> str:
            indicators = [
                f"int({quoted(name)} > double('{edge}'))" for edge in edges[1:-1]
            ]
            return " + ".join(indicators) or f"if({quoted(name)} IS NULL, NULL, 0)"

        return with_sql_columns(
            df,
            {
                f"{name}_bin": bin_index_expr(name, edges)
                for name, edges in self.edges.items()
            },
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per bin with ``column_name``, ``bin_no``, ``lo`` and ``hi``."""
        records = []
        for name, edges in self.edges.items():
            if edges:
                lower_edge = edges[0] - self.lower_margin * (edges[-1] - edges[0])
                for bin_no, (lo, hi) in enumerate(
                    pairwise([lower_edge, *(edges[1:] or edges)])
                ):
                    records.append(
                        {"column_name": name, "bin_no": bin_no, "lo": lo, "hi": hi}
                    )
        schema = "column_name: string, bin_no: int, lo: double, hi: double"
        return create_literal_table(spark, records, schema)


def fit_quantile_bins(
    df: DataFrame, columns: Sequence[str], bins: int | Sequence[float]
) -> Bins:
    """Fit bins with edges at exact quantiles, dropping duplicate edges.

    ``bins`` is either the number of bins or a sequence of quantile probabilities.
    """
    probabilities = (
        [k / bins for k in range(bins + 1)] if isinstance(bins, int) else bins
    )
    edge_probs = {f"edge_{i}": p for i, p in enumerate(probabilities)}
    casts_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    values = df.selectExpr(f"posexplode(array({casts_sql})) AS (column_no, value)")
    rows = quantiles(
        values, "value", edge_probs, ["column_no"], few_groups=True
    ).collect()
    edges = {row.column_no: sorted({row[name] for name in edge_probs}) for row in rows}
    return Bins({name: edges.get(i, []) for i, name in enumerate(columns)})


def fit_equal_width_bins(df: DataFrame, columns: Sequence[str], num_bins: int) -> Bins:
    """Fit ``num_bins`` equal-width bins between the minimum and maximum of each column."""
    values = melt(df, [], columns, drop_nulls=True)
    value = F.col("value").cast("double")
    edges = {
        name: sorted(
            {high, *(low + k * (high - low) / num_bins for k in range(num_bins))}
        )
        for name, low, high in values.groupBy("variable")
        .agg(F.min(value), F.max(value))
        .collect()
    }
    return Bins({name: edges.get(name, []) for name in columns}, _WIDTH_MARGIN)


def bin_statistics(
    df: DataFrame, column: str, bins: Bins, statistics: Mapping[str, Column]
) -> DataFrame:
    """Return the edges and aggregates of each bin of ``column``. Empty bins get null aggregates."""
    bin_stats = (
        bins.transform(df)
        .groupBy(F.col(quoted(f"{column}_bin")).alias("bin_no"))
        .agg(*(statistic.alias(name) for name, statistic in statistics.items()))
    )
    all_bins = bins.table(df.sparkSession).filter(F.col("column_name") == column)
    return all_bins.drop("column_name").join(bin_stats, "bin_no", "left")
