"""Support vector classifiers with an RBF kernel, and cross-validated hyperparameter tuning.

An exact kernel matrix needs every pair of rows. Instead, the decision function is a weighted sum
of kernels centred on a fixed number of randomly sampled training rows, the landmarks (Nystroem
approximation; Williams and Seeger, 2001). The weights are fitted on all training rows with a
smoothed hinge loss (Chapelle, 2007).

A grid search with MLlib's ``LinearSVC`` would scan the table on the order of a hundred times per
parameter combination and fold. Here all models are fitted jointly, so the whole grid takes a few
dozen scans.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import random_long
from tablewright.ml.descent import minimize_batched
from tablewright.ml.preparation import FEATURES, SEED, checkpoint_for_training
from tablewright.operators.expand import create_literal_table
from tablewright.operators.ordering import number_rows
from tablewright.operators.partials import SummarizeFn, as_matrix, reduce_to_array
from tablewright.operators.sampling import random_subset
from tablewright.workspace import cached

LANDMARKS = 256
# Half-width of the smoothed region around the kink of the hinge loss.
_HINGE_SMOOTHING = 0.25
# Approximate mean curvature of the loss at the optimum; only affects convergence speed.
_TYPICAL_CURVATURE = 0.5
_NO_FOLD = -1
# The kernel matrix for this many rows fits in the CPU cache; a full batch would take 20 MB.
_CHUNK_ROWS = 256


@dataclass(frozen=True)
class Landmarks:
    """Feature standardisation parameters and the standardised rows used as kernel centres."""

    mean: np.ndarray
    scale: np.ndarray
    points: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame, key: str, count: int, seed: int) -> Landmarks:
        """Fit z-score scaling and sample the landmark rows. Constant features are scaled to 0."""
        summary = Summarizer.metrics("mean", "std", "min", "max").summary(
            F.col(FEATURES)
        )
        mean, std, mins, maxs = (
            stat.toArray() for stat in train.select(summary).first()[0]
        )
        scale = np.divide(1.0, std, out=np.zeros_like(std), where=mins < maxs)
        sampled = random_subset(
            train.select(key, FEATURES), [key], count, seed
        ).collect()
        rows = np.array([vector.toArray() for _, vector in sorted(sampled)])
        return cls(mean, scale, (rows - mean) * scale)

    def squared_distances(self, standardised: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each standardised row to each landmark."""
        sq_dists = np.sum(standardised**2, axis=1)[:, None] + np.sum(
            self.points**2, axis=1
        )
        sq_dists -= 2 * standardised @ self.points.T
        return sq_dists.clip(0.0, np.inf, out=sq_dists)

    def kernels(
        self, vectors: pa.Array, gammas: Sequence[float]
    ) -> Iterator[np.ndarray]:
        """Yield a row-by-landmark kernel matrix per gamma, with a trailing column of ones."""
        distances = self.squared_distances(
            (as_matrix(vectors) - self.mean) * self.scale
        )
        distances = np.pad(distances, [(0, 0), (0, 1)])
        return (_rbf_kernel(distances, gamma) for gamma in gammas)


@dataclass(frozen=True)
class KernelSvm:
    """A fitted kernel SVM classifier. The last element of ``weights`` is the intercept."""

    landmarks: Landmarks
    gamma: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        label: str,
        gamma: float | None = None,
        cost: float = 1.0,
        seed: int = SEED,
    ) -> KernelSvm:
        """Fit with the kernel ``exp(-gamma * squared_distance)``.

        ``gamma`` defaults to ``1 / n_features``.
        """
        landmarks = Landmarks.fit(train, key, LANDMARKS, seed)
        gamma = gamma or 1 / len(landmarks.mean)
        grid = _ModelGrid(landmarks, [gamma], np.array([cost]), np.array([_NO_FOLD]))
        with cached(
            _prepare_examples(train.withColumn("fold", F.lit(0)), label)
        ) as examples:
            return cls(landmarks, gamma, grid.fit(examples)[0, 0, 0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the signed margin) and ``predicted`` (1 if the score is positive)."""

        @F.arrow_udf("double")
        def margin(vectors: pa.Array) -> pa.Array:
            kernels = (
                next(self.landmarks.kernels(chunk, [self.gamma]))
                for chunk in _iter_chunks(vectors)
            )
            return pa.array(
                np.concatenate([kernel @ self.weights for kernel in kernels])
            )

        scored = df.withColumn("score", margin(vector_to_array(FEATURES)))
        return scored.withColumn("predicted", (F.col("score") > 0).cast("int"))


class TuningResult(NamedTuple):
    """The best model, the cross-validation results, and all models keyed by (gamma, cost)."""

    best: KernelSvm
    settings: DataFrame
    models: Mapping[tuple[float, float], KernelSvm]


def tune_kernel_svm(
    train: DataFrame,
    key: str,
    label: str,
    gammas: Sequence[float],
    costs: Sequence[float],
    folds: int = 5,
    seed: int = SEED,
    extra_gammas: Sequence[float] = (),
) -> TuningResult:
    """Grid search gamma and cost by cross-validated accuracy, and refit each model on all rows.

    Folds are stratified by class. Ties are broken by the smaller cost, then the smaller gamma.
    Models for ``extra_gammas`` are fitted with the same landmarks and in the same passes, but are
    excluded from model selection.
    """
    landmarks = Landmarks.fit(train, key, LANDMARKS, seed)
    order_by = [label, random_long([key], seed, "folds")]
    with_folds = number_rows(train.select(key, label, FEATURES), order_by, "fold").rows
    with_folds = with_folds.withColumn("fold", F.col("fold") % folds)
    examples = checkpoint_for_training(
        _prepare_examples(with_folds, label, key), key
    ).drop(key)

    # An extra model per combination holds out no fold, so the refit needs no separate passes.
    all_gammas = [*gammas, *extra_gammas]
    holdout_folds = np.array([*range(folds), _NO_FOLD])
    grid = _ModelGrid(landmarks, all_gammas, np.array(costs, float), holdout_folds)
    with cached(examples):
        weights = grid.fit(examples)
        correct, total = _sum_over_chunks(
            examples, partial(grid.count_correct, weights)
        )[..., :folds]
    accuracy = correct / np.maximum(total, 1)
    mean_accuracy = accuracy.mean(axis=-1)

    grid_indices = list(product(range(len(gammas)), range(len(costs))))
    best_idx = min(
        grid_indices,
        key=lambda idx: (-mean_accuracy[idx], costs[idx[1]], gammas[idx[0]]),
    )
    records = (
        {
            "gamma": gammas[idx[0]],
            "svm_cost": costs[idx[1]],
            "n_train": int(total[idx].sum()),
            "fold_accuracy": accuracy[idx].tolist(),
            "cv_accuracy": mean_accuracy[idx],
            "is_best": idx == best_idx,
        }
        for idx in grid_indices
    )
    schema = (
        "gamma: double, svm_cost: double, n_train: bigint, fold_accuracy: array<double>,"
        " cv_accuracy: double, is_best: boolean"
    )
    models = {
        (gamma, cost): KernelSvm(landmarks, gamma, weights[i, j, folds])
        for (i, gamma), (j, cost) in product(enumerate(all_gammas), enumerate(costs))
    }
    cv_results = create_literal_table(train.sparkSession, records, schema)
    return TuningResult(
        models[gammas[best_idx[0]], costs[best_idx[1]]], cv_results, models
    )


@dataclass(frozen=True)
class _ModelGrid:
    """A grid of jointly fitted models. Array axes are (gamma, cost, held-out fold, weight)."""

    landmarks: Landmarks
    gammas: Sequence[float]
    costs: np.ndarray
    left_out: np.ndarray

    def fit(self, examples: DataFrame) -> np.ndarray:
        """Return the weights that minimise ``||f||^2 / 2 + cost * loss`` for each model ``f``."""
        sq_dists = self.landmarks.squared_distances(self.landmarks.points)
        penalty = np.array(
            [np.pad(_rbf_kernel(sq_dists, gamma), (0, 1)) for gamma in self.gammas]
        )
        penalty, costs = penalty[:, None], self.costs[:, None, None]

        # Kernel features are highly correlated, so precondition with an approximate Hessian.
        gram = reduce_to_array(examples, self._gram)[:, None]
        eigvals, eigvecs = np.linalg.eigh(penalty + _TYPICAL_CURVATURE * costs * gram)
        basis = (
            eigvecs
            / np.sqrt(np.maximum(eigvals, 1e-12 * eigvals[..., -1:]))[..., None, :]
        )
        shape = (len(self.gammas), len(self.costs), len(self.left_out), basis.shape[-1])
        cached_weights = np.full(shape, np.nan)
        sums = np.zeros((*shape[:-1], 1 + shape[-1]))

        def to_weights(points: np.ndarray) -> np.ndarray:
            return points.reshape(shape) @ basis.swapaxes(-1, -2)

        def objective(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights = to_weights(points)
            # The slowest model needs more passes on larger data, so skip those that have converged.
            changed = np.any(weights != cached_weights, axis=(2, 3))
            if changed.any():
                gamma_mask = changed.any(axis=1)
                cost_mask = changed.any(axis=0)
                subgrid = replace(
                    self,
                    gammas=list(compress(self.gammas, gamma_mask)),
                    costs=self.costs[cost_mask],
                )
                idx = np.ix_(gamma_mask, cost_mask)
                sums[idx] = _sum_over_chunks(
                    examples, partial(subgrid._loss_terms, weights[idx])
                )
                cached_weights[idx] = weights[idx]
            terms = costs * sums
            penalty_grad = weights @ penalty
            values = terms[..., 0] + np.sum(weights * penalty_grad, axis=-1) / 2
            return values.ravel(), ((terms[..., 1:] + penalty_grad) @ basis).reshape(
                points.shape
            )

        return to_weights(
            minimize_batched(objective, np.zeros(shape).reshape(-1, shape[-1]))
        )

    def count_correct(self, weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Count the correct predictions and the total rows in each model's held-out fold."""
        is_positive = batch.column("sign").to_numpy() > 0
        holdout_mask = batch.column("fold").to_numpy() == self.left_out[:, None]
        correct = np.array(
            [
                np.sum(
                    holdout_mask & ((gamma_weights @ kernel.T > 0) == is_positive),
                    axis=-1,
                )
                for gamma_weights, kernel in zip(weights, self._kernels(batch))
            ]
        )
        return np.stack(
            [correct, np.broadcast_to(holdout_mask.sum(axis=-1), correct.shape)]
        )

    def _kernels(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return self.landmarks.kernels(batch.column("inputs"), self.gammas)

    def _gram(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.array([kernel.T @ kernel for kernel in self._kernels(batch)])

    def _loss_terms(self, weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Return each model's loss summed over its training rows, followed by the gradient."""
        sign = batch.column("sign").to_numpy()
        train_mask = batch.column("fold").to_numpy() != self.left_out[:, None]
        terms = []
        for gamma_weights, kernel in zip(weights, self._kernels(batch)):
            slack = train_mask * (
                1 + _HINGE_SMOOTHING - sign * np.tensordot(gamma_weights, kernel.T, 1)
            )
            slope = np.clip(slack / (2 * _HINGE_SMOOTHING), 0.0, 1.0)
            loss = np.sum(
                slope * (slack - _HINGE_SMOOTHING * slope), axis=-1, keepdims=True
            )
            gradient = np.tensordot(-sign * slope, kernel, axes=1)
            terms.append(np.concatenate([loss, gradient], axis=-1))
        return np.array(terms)


def _prepare_examples(df: DataFrame, label: str, *keep: str) -> DataFrame:
    sign = (2.0 * F.col(label) - 1).alias("sign")
    return df.select(*keep, vector_to_array(FEATURES).alias("inputs"), sign, "fold")


def _iter_chunks(
    rows: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    return (
        rows.slice(start, _CHUNK_ROWS) for start in range(0, len(rows), _CHUNK_ROWS)
    )


def _sum_over_chunks(examples: DataFrame, summarize: SummarizeFn) -> np.ndarray:
    """Apply ``summarize`` to each chunk of rows and sum the results."""
    return reduce_to_array(
        examples, lambda batch: sum(map(summarize, _iter_chunks(batch)))
    )


def _rbf_kernel(squared_distances: np.ndarray, gamma: float) -> np.ndarray:
    exponents = -gamma * squared_distances
    # Clip the exponent so that products of tiny kernel values don't become slow subnormal floats.
    return np.exp(exponents.clip(-100.0, np.inf, out=exponents), out=exponents)
