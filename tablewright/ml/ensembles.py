"""Ensemble classifiers: stacking, bagging and one-vs-rest."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.bins import cut
from tablewright.functions.draws import uniform
from tablewright.functions.rowwise import row_mean
from tablewright.ml.classifiers import Classifier, fit_boosted, with_labels
from tablewright.ml.logistic import fit_logistic
from tablewright.ml.preparation import FEATURES, SEED, assemble_features
from tablewright.operators.reshape import get_distinct_levels
from tablewright.session import run_concurrently
from tablewright.workspace import materialize

# The probability that a bootstrap sample contains a row more often than this is about 1e-15.
_MAX_POISSON_COUNT = 16


@dataclass(frozen=True)
class StackingClassifier:
    """A meta-classifier whose features are the labels predicted by its base classifiers."""

    bases: Mapping[str, Classifier]
    combiner: Classifier

    @classmethod
    def fit(
        cls, train: DataFrame, label: str, bases: Mapping[str, Classifier]
    ) -> StackingClassifier:
        """Fit a logistic regression on the training-set predictions of the fitted ``bases``."""
        # Aggregate rows with identical labels into weighted examples to keep the fit small.
        examples_df = (
            with_labels(train.select(FEATURES, label), bases)
            .groupBy(label, *bases)
            .count()
        )
        examples_df = assemble_features(materialize(examples_df), list(bases))
        return cls(bases, fit_logistic(examples_df, label, weight="count"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a prediction column named after each base model, plus ``score`` and ``predicted``."""
        labelled_df = with_labels(df, self.bases).withColumnRenamed(FEATURES, "_inputs")
        scored_df = self.combiner.predict(
            assemble_features(labelled_df, list(self.bases))
        )
        return scored_df.drop(FEATURES).withColumnRenamed("_inputs", FEATURES)


@dataclass(frozen=True)
class BaggingClassifier:
    """A majority-vote ensemble of one classifier type, fitted on different bootstrap samples."""

    members: Sequence[Classifier]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        label: str,
        fit_estimator: Callable[[DataFrame, str, str], Classifier] = fit_logistic,
        n_estimators: int = 5,
        seed: int = SEED,
    ) -> BaggingClassifier:
        """Fit each estimator on a Poisson bootstrap, which weights rows and needs no shuffle."""

        def fit_bootstrap(index: int) -> Classifier:
            sample_weight = _poisson_from_uniform(
                uniform([key], seed, f"bagging {index}")
            )
            sample_df = train.withColumn("_weight", sample_weight).filter(
                F.col("_weight") > 0
            )
            return fit_estimator(sample_df, label, "_weight")

        fit_tasks = {
            index: partial(fit_bootstrap, index) for index in range(n_estimators)
        }
        return cls(list(run_concurrently(train.sparkSession, fit_tasks).values()))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``votes`` (one per estimator), ``score`` (mean vote) and ``predicted`` (majority)."""
        estimators = {
            f"_vote_{index}": estimator for index, estimator in enumerate(self.members)
        }
        vote_cols = {
            "votes": F.array(*estimators),
            "score": row_mean(*estimators, skip_nulls=False),
        }
        scored_df = with_labels(df, estimators).withColumns(vote_cols).drop(*estimators)
        return scored_df.withColumn("predicted", (F.col("score") > 0.5).cast("int"))


@dataclass(frozen=True)
class OneVsRestClassifier:
    """A multiclass model with one binary classifier per class. Predicts the top-scoring class.

    MLlib's ``OneVsRest`` selects the class in a row-at-a-time Python UDF, which this avoids.
    """

    by_class: Mapping[int, Classifier]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        label: str,
        fit_estimator: Callable[[DataFrame, Column], Classifier] = fit_boosted,
    ) -> OneVsRestClassifier:
        """Fit a binary classifier for each class in the training data."""
        fit_tasks = {
            class_label: partial(fit_estimator, train, F.col(label) == class_label)
            for class_label in get_distinct_levels(train, label)
        }
        return cls(run_concurrently(train.sparkSession, fit_tasks))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the top-scoring class as ``predicted``, along with its ``score``."""
        df = df.withColumn("_best", F.lit(None))
        for class_label, estimator in self.by_class.items():
            candidate = F.struct("score", F.lit(class_label).alias("predicted"))
            df = estimator.predict(df).withColumn(
                "_best", F.greatest("_best", candidate)
            )
        return df.drop("score", "predicted").select("*", "_best.*").drop("_best")


def _poisson_from_uniform(uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) count using the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT))
    return cut(uniform_sample, [0.0, *accumulate(pmf), math.inf], right=False)
