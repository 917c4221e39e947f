"""Tree ensemble regression and model-based imputation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import clip
from tablewright.ml.preparation import (
    FEATURES,
    SEED,
    FillValues,
    assemble_features,
    checkpoint_for_training,
)

# Limits the candidate split thresholds per feature in boosted trees.
_MAX_BINS = 256


def fit_boosted_regressor(
    train: DataFrame,
    target: str,
    *,
    loss: Literal["squared", "absolute"] = "squared",
    subsample: float = 1.0,
    trees: int = 100,
    depth: int = 3,
    learning_rate: float = 0.1,
    seed: int = SEED,
) -> GBTRegressionModel:
    """Fit a gradient-boosted tree regressor whose prediction column is ``predicted_<target>``.

    Each tree is trained on a ``subsample`` fraction of the rows. The first tree has weight 1, and
    later trees are scaled by ``learning_rate``.
    """
    estimator = GBTRegressor(
        labelCol=target,
        predictionCol=f"predicted_{target}",
        lossType=loss,
        subsamplingRate=subsample,
        maxIter=trees,
        maxDepth=depth,
        maxBins=_MAX_BINS,
        # With squared loss MLlib fits each tree to twice the residual, so halve the step size.
        stepSize=learning_rate / 2 if loss == "squared" else learning_rate,
        seed=seed,
    )
    return estimator.fit(train.select(FEATURES, target))


def impute_with_forest(
    df: DataFrame,
    key: str,
    target: str,
    feature_cols: Sequence[str],
    name: str,
    *,
    trees: int = 10,
    depth: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Impute null targets with a random forest, returning ``key``, ``target`` and imputed ``name``.

    The forest is trained on all rows with a non-null target, after filling missing values in the
    numeric features. Predictions are clipped to the observed target range, and are null if every
    target is null.
    """
    selected = df.select(key, target, *feature_cols)
    observed = selected.filter(F.isnotnull(target))
    missing = selected.filter(F.isnull(target))
    min_target, max_target = observed.agg(F.min(target), F.max(target)).first()
    if min_target is None:
        return selected.select(key, target, F.col(target).alias(name))
    fills = FillValues.fit(observed, feature_cols)
    estimator = RandomForestRegressor(
        labelCol=target, numTrees=trees, maxDepth=depth, seed=seed
    )
    examples = assemble_features(fills.transform(observed), feature_cols).select(
        key, target, FEATURES
    )
    forest = estimator.fit(checkpoint_for_training(examples, key))
    predicted = forest.transform(
        assemble_features(fills.transform(missing), feature_cols)
    )
    unchanged = observed.select(key, target, F.col(target).alias(name))
    return unchanged.union(
        predicted.select(key, target, clip("prediction", min_target, max_target))
    )
