"""L2-regularised logistic regression, solved to the exact optimum with Newton's method.

Each iteration is one pass over the data that sums the loss, gradient and Hessian per Arrow batch.
This suits up to a few hundred features and takes about ten passes. On unscaled, correlated
features MLlib's solver needs from sixty to over a thousand passes and stops before the optimum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, literal_array
from tablewright.functions.vectors import inner
from tablewright.ml.preparation import FEATURES
from tablewright.operators.partials import as_matrix, reduce_to_array
from tablewright.workspace import cached

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so one more step from here reaches double precision.
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. The intercept is infinite if it was trained on one class."""

    weights: Sequence[float]
    intercept: float

    def probability(self, features: Column) -> Column:
        """Return the probability of class 1 for an array column of features."""
        log_odds = (
            inner(features, literal_array(self.weights, "double")) + self.intercept
        )
        return 1 / (1 + F.exp(-log_odds))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of class 1) and ``predicted`` (1 if it exceeds 0.5)."""
        scored = df.withColumn("score", self.probability(vector_to_array(FEATURES)))
        return scored.withColumn("predicted", (F.col("score") > 0.5).cast("int"))


def fit_logistic(
    train: DataFrame,
    label: ColumnOrName,
    weight: ColumnOrName | None = None,
    cost: float = 1.0,
) -> LogisticModel:
    """Fit a logistic regression by minimising ``cost * sum(log_loss) + ||w||^2 / 2``.

    Features are not scaled and the intercept is not penalised. ``weight`` is an optional sample
    weight column.
    """
    examples = train.select(
        vector_to_array(FEATURES).alias("inputs"),
        (2 * as_column(label).cast("double") - 1).alias("sign"),
        (F.lit(1) if weight is None else as_column(weight)).alias("times"),
    )
    with cached(examples):
        stats = examples.agg(F.max(F.size("inputs")), F.min("sign"), F.max("sign"))
        n_features, min_sign, max_sign = stats.first()
        if min_sign == max_sign:
            return LogisticModel([0.0] * n_features, min_sign * math.inf)
        *weights, intercept = _fit_newton(
            examples, np.diag([1 / cost] * n_features + [0.0])
        ).tolist()
    return LogisticModel(weights, intercept)


def _fit_newton(examples: DataFrame, penalty: np.ndarray) -> np.ndarray:
    n_params = len(penalty)
    point = np.zeros(n_params)
    step = np.zeros(n_params)
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = point - step
        sums = reduce_to_array(examples, partial(_log_loss_terms, candidate))
        loss = sums[0] + candidate @ penalty @ candidate / 2
        if loss > best_loss:
            step = step / 2
            continue
        gradient = sums[1 : n_params + 1] + penalty @ candidate
        hessian = sums[n_params + 1 :].reshape(n_params, n_params) + penalty
        point = candidate
        step = np.linalg.solve(hessian, gradient)
        best_loss = loss
        if gradient @ step <= _CONVERGENCE_TOLERANCE * loss:
            return point - step
    raise RuntimeError(
        f"the logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _log_loss_terms(point: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the log loss, gradient and Hessian of a batch as one flat array."""
    features = np.pad(
        as_matrix(batch.column("inputs")), [(0, 0), (0, 1)], constant_values=1.0
    )
    sign = batch.column("sign").to_numpy()
    sample_weight = batch.column("times").to_numpy()
    margin = sign * (features @ point)
    loss = np.logaddexp(0, -margin)
    p_correct = np.exp(-loss)
    p_error = -np.expm1(-loss)
    hessian = (features.T * (sample_weight * p_correct * p_error)) @ features
    return np.concatenate(
        [
            [sample_weight @ loss],
            -features.T @ (sample_weight * sign * p_error),
            hessian.ravel(),
        ]
    )
