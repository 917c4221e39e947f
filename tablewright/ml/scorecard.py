"""A small logistic regression model on named columns that can be persisted as a plain table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.logistic import LogisticModel, fit_logistic
from tablewright.ml.preparation import FillValues, assemble_features
from tablewright.operators.expand import create_literal_table

_SCHEMA = "feature: string, fill_value: double, weight: double, intercept: double"


@dataclass(frozen=True)
class Scorecard:
    """A fitted logistic regression with its feature columns and their fill values."""

    inputs: Sequence[str]
    fills: FillValues
    model: LogisticModel

    @classmethod
    def fit(
        cls, train: DataFrame, feature_cols: Sequence[str], label: str
    ) -> Scorecard:
        """Fit the fill values, then a logistic regression on the imputed, unscaled features."""
        fills = FillValues.fit(train, feature_cols)
        examples = assemble_features(
            fills.transform(train.select(label, *feature_cols)), feature_cols
        )
        return cls(feature_cols, fills, fit_logistic(examples, label))

    @classmethod
    def from_table(cls, df: DataFrame) -> Scorecard:
        """Load a scorecard from a DataFrame produced by ``table``."""
        features, fills, weights, intercepts = zip(*df.collect())
        return cls(
            features,
            FillValues(dict(zip(features, fills))),
            LogisticModel(weights, intercepts[0]),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with all the parameters needed for scoring."""
        records = (
            {
                "feature": name,
                "fill_value": self.fills.values[name],
                "weight": weight,
                "intercept": self.model.intercept,
            }
            for name, weight in zip(self.inputs, self.model.weights)
        )
        return create_literal_table(spark, records, _SCHEMA)

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability of class 1, or null if the training data had only one class."""
        if math.isinf(self.model.intercept):
            return df.withColumn(name, F.lit(None).cast("double"))
        probability = self.model.probability(F.array(*self.inputs))
        return self.fills.transform(df).withColumn(name, probability)
