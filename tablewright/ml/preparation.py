"""Training data preparation: train/test splits, imputation, encoding and feature assembly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.operators.cleaning import mask_non_finite
from tablewright.operators.expand import create_literal_table
from tablewright.operators.sampling import train_test_split
from tablewright.operators.selection import FLOAT, INTEGER, TEXT, get_columns_of_kind
from tablewright.operators.skew import look_up
from tablewright.workspace import materialize

FEATURES = "features"
IS_TEST = "is_test"
# Default seed for splitting and training, and the fraction of rows held out for testing.
SEED = 2018
TEST_FRACTION = 0.3

MISSING_TEXT = "null"

_ROWS_PER_PARTITION = 250_000
_SMALL_PARTITION_ROWS = 5_000
_SMALL_PARTITIONS = 8


def checkpoint_for_training(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint with a partitioning and sort order that depend only on the keys and row count.

    MLlib seeds its resampling per partition and samples in row order. A deterministic layout makes
    its models reproducible across input partitionings and clusters, and when a lost partition is
    read again.
    """
    row_count = df.count()
    num_partitions = max(
        math.ceil(row_count / _ROWS_PER_PARTITION),
        min(row_count // _SMALL_PARTITION_ROWS + 1, _SMALL_PARTITIONS),
    )
    return materialize(df.repartition(num_partitions, key).sortWithinPartitions(key))


def flag_test_rows(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag an exact-size random sample as ``is_test``. Raise if no training rows remain."""
    flagged = train_test_split(df, [key], test_fraction, seed, IS_TEST)
    if get_training_rows(flagged).isEmpty():
        raise ValueError("no rows are left to train on")
    return flagged


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split."""
    return df.filter(~F.col(IS_TEST))


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the held-out test split."""
    return df.filter(IS_TEST)


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns``, which must have no missing values, into a ``features`` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES).transform(df)


@dataclass(frozen=True)
class FillValues:
    """Per-column values for imputing nulls, NaNs and infinities."""

    values: Mapping[str, float | int | str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> FillValues:
        """Use the mean for floats (0 if undefined), 0 for integers and ``"null"`` for strings."""
        selected = df.selectExpr(*map(quoted, columns))
        float_cols = get_columns_of_kind(selected, FLOAT)
        means = _compute_finite_means(selected, float_cols) if float_cols else {}
        return cls(
            {name: means.get(name) or 0.0 for name in float_cols}
            | dict.fromkeys(get_columns_of_kind(selected, INTEGER), 0)
            | dict.fromkeys(get_columns_of_kind(selected, TEXT), MISSING_TEXT)
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> FillValues:
        """Load fill values from a DataFrame produced by ``table``."""
        rows = df.collect()
        return cls(
            {name: number if text is None else text for name, number, text in rows}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute null and non-finite values in the fitted columns."""
        return (
            mask_non_finite(df, self.values).fillna(dict(self.values))
            if self.values
            else df
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its ``fill_number`` or ``fill_text``."""
        records = (
            {
                "feature": name,
                "fill_text" if isinstance(value, str) else "fill_number": value,
            }
            for name, value in self.values.items()
        )
        schema = "feature: string, fill_number: double, fill_text: string"
        return create_literal_table(spark, records, schema)


@dataclass(frozen=True)
class TargetEncoder:
    """Mean target encoder for string columns of any cardinality.

    Under squared loss, the optimal categorical split is a threshold on the per-category target
    means, so tree models lose nothing from this numeric encoding.
    """

    per_value: Mapping[str, DataFrame]
    overall: float

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], target: str) -> TargetEncoder:
        """Compute the target mean per category, treating null as its own category."""
        mean = F.avg(target).alias("_mean")
        category_means = {
            name: materialize(df.groupBy(name).agg(mean)) for name in columns
        }
        return cls(category_means, df.agg(mean).first()[0])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each category with its target mean, or with the global mean if unseen."""
        mean = F.coalesce("_mean", F.lit(self.overall))
        for name, means in self.per_value.items():
            df = look_up(df, means, [name]).withColumn(name, mean).drop("_mean")
        return df


def _compute_finite_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    # Clamp to [min, max]: rounding error in the mean could make a constant column vary once imputed.
    mean_exprs = [
        "least(greatest(avg({0}), min({0})), max({0}))".format(quoted(c))
        for c in columns
    ]
    return dict(zip(columns, mask_non_finite(df).selectExpr(*mean_exprs).first()))
