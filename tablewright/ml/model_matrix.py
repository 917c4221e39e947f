"""Encode numeric and string columns as one sparse feature vector per row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.ml.preparation import FillValues
from tablewright.operators.expand import create_literal_table
from tablewright.operators.ordering import number_rows
from tablewright.operators.reshape import melt
from tablewright.operators.skew import look_up


@dataclass(frozen=True)
class ModelMatrix:
    """A fitted encoder, consisting of fill values and a materialised table of vector indices.

    ``columns`` has a ``position`` for each numeric ``feature``, and for each ``value`` of a one-hot
    encoded string feature. It stays a DataFrame because string features may have high cardinality.
    """

    fills: FillValues
    columns: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> ModelMatrix:
        """Fit the fill values and assign zero-based vector indices, ordered by feature and value."""
        fills = FillValues.fit(df, features)
        text_features = _get_text_features(fills)
        numeric_records = (
            {"feature": name} for name in fills.values if name not in text_features
        )
        columns = create_literal_table(
            df.sparkSession, numeric_records, "feature: string, value: string"
        )
        if text_features:
            columns = columns.union(
                melt(fills.transform(df), [], text_features, "feature").distinct()
            )
        indexed = number_rows(columns, ["feature", "value"]).rows
        return cls(fills, indexed.withColumn("position", F.col("position").cast("int")))

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols`` and the sparse encoding of each row.

        ``n_columns`` is the vector size, ``entries`` holds the non-zero values and ``positions``
        their ascending indices. String values not seen during fitting are encoded as all zeros.
        """
        encoded = self.fills.transform(df)
        cell_exprs = ["struct(int(NULL) AS position, 0D AS entry)"]
        for name, _, position in self.columns.filter(F.isnull("value")).collect():
            cell_exprs.append(
                f"struct({position} AS position, double({quoted(name)}) AS entry)"
            )
        for i, name in enumerate(_get_text_features(self.fills)):
            position_lookup = self.columns.filter(F.col("feature") == name).select(
                "value", "position"
            )
            encoded = look_up(
                encoded, position_lookup.toDF(name, f"_position_{i}"), [name]
            )
            cell_exprs.append(f"struct(_position_{i} AS position, 1D AS entry)")
        nonzero_expr = f"filter(array({', '.join(cell_exprs)}), cell -> cell.position >= 0 AND cell.entry != 0)"
        return encoded.withColumn("_cells", F.sort_array(F.expr(nonzero_expr))).select(
            *passthrough_cols,
            F.lit(self.columns.count()).alias("n_columns"),
            F.col("_cells.position").alias("positions"),
            F.col("_cells.entry").alias("entries"),
        )


def _get_text_features(fills: FillValues) -> list[str]:
    return [name for name, value in fills.values.items() if isinstance(value, str)]
