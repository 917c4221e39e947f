"""Tests for model fitting and screening on small synthetic datasets with a known signal."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.ml import kernel_svm
from tablewright.ml.descent import minimize_batched
from tablewright.ml.kernel_svm import KernelSvm, tune_kernel_svm
from tablewright.ml.logistic import fit_logistic
from tablewright.ml.preparation import TargetEncoder, assemble_features
from tablewright.ml.regressors import fit_boosted_regressor, impute_with_forest
from tablewright.operators.partials import reduce_to_array
from tests.support import assert_rows, collect_rows, table

SCHEMA = "id int, x double, y double, flat double, label int"


def make_training_data(spark, points, labels):
    rows = [
        (n, x, y, 0.1, int(label))
        for n, ((x, y), label) in enumerate(zip(points, labels))
    ]
    return assemble_features(table(spark, SCHEMA, rows), ["x", "y", "flat"])


def test_kernel_svm_matches_exact_dual_solution(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(400, 2))
    labels = points[:, 0] * points[:, 1] + rng.normal(size=400) / 2 > 0
    scaled = (points - points.mean(0)) / points.std(0, ddof=1)
    sign = 2.0 * labels - 1
    # Adding a large constant to the kernel approximates an unpenalised intercept.
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(-1) / 3) + 10
    dual = np.zeros(400)
    for i in np.tile(rng.permutation(400), 1_000):
        slack = 1 - sign[i] * kernel[i] @ (dual * sign)
        dual[i] = min(max(dual[i] + slack / kernel[i, i], 0), 1)
    train_df = make_training_data(spark, points, labels)
    scores = collect_rows(
        KernelSvm.fit(train_df, "id", "label").predict(train_df).select("score")
    )
    assert np.abs(np.ravel(scores) - kernel @ (dual * sign)).mean() < 0.1


@pytest.mark.parametrize("noise", [1, 0])
def test_logistic_regression_converges_on_unscaled_and_separable_inputs(spark, noise):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(200, 2)) * [0.1, 1e4]
    labels = points @ [10 * noise, 1e-4] + noise * rng.normal(size=200) > 0
    model = fit_logistic(make_training_data(spark, points, labels), "label")
    weights = model.weights[:2]
    errors = (1 + np.tanh((points @ weights + model.intercept) / 2)) / 2 - labels
    np.testing.assert_allclose(
        [*(points.T @ errors + weights), errors.sum()], 0, atol=1e-8
    )


def test_batched_solver_minimises_objectives_with_different_curvatures():
    curvature = np.array([[1.0, 1], [50, 0.02], [0.1, 3]])
    centre = np.arange(6.0).reshape(3, 2)

    def objective(points):
        offset = points - centre
        return 1 + np.sum(curvature * offset**2, axis=1) / 2, curvature * offset

    solution = minimize_batched(objective, np.zeros((3, 2)), tolerance=1e-14)
    np.testing.assert_allclose(solution, centre, atol=1e-5)


def test_solver_raises_when_max_passes_is_exceeded():
    curvature = np.logspace(-4, 4, 200)[None]

    def objective(points):
        return 1 + np.sum(curvature * (points - 1) ** 2, axis=1) / 2, curvature * (
            points - 1
        )

    with pytest.raises(RuntimeError, match="did not converge in 100 passes"):
        minimize_batched(objective, np.zeros((1, 200)), tolerance=1e-12, max_passes=100)


def test_target_encoding_keeps_sixty_categories_distinct(spark):
    categories = [*map(str, range(59)), None]
    rows = [
        (category, target + offset)
        for target, category in enumerate(categories)
        for offset in (-0.5, 0.5)
    ]
    train_df = table(spark, "kind string, y double", rows).coalesce(1)
    encoder = TargetEncoder.fit(train_df, ["kind"], "y")
    test_df = table(
        spark,
        "kind string, y double",
        [*zip(categories, map(float, range(60))), ("new", 29.5)],
    )
    assert encoder.transform(test_df).where("kind != y").isEmpty()
    features_df = assemble_features(encoder.transform(train_df), ["kind"])
    model = fit_boosted_regressor(features_df, "y", trees=1, depth=8)
    assert model.transform(features_df).select("predicted_y").distinct().count() == 60


def test_boosting_step_scales_residual_by_learning_rate(spark):
    train_df = assemble_features(
        table(spark, "x int, y double", [(0, 0.0), (1, 2.0), (2, 100.0)]), ["x"]
    )
    model = fit_boosted_regressor(train_df, "y", trees=2, depth=1, learning_rate=0.1)
    assert model.transform(train_df).where(
        "x = 0"
    ).first().predicted_y == pytest.approx(0.9)


def test_tuning_skips_converged_hyperparameters_in_later_passes(spark, monkeypatch):
    summary_shapes = []

    def record_shape(df, summarize):
        summary = reduce_to_array(df, summarize)
        summary_shapes.append(summary.shape[:2])
        return summary

    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 2))
    train_df = make_training_data(
        spark, points, points[:, 0] + rng.normal(size=300) > 1
    ).coalesce(1)
    monkeypatch.setattr(kernel_svm, "LANDMARKS", 24)
    monkeypatch.setattr(kernel_svm, "reduce_to_array", record_shape)
    tuning = tune_kernel_svm(
        train_df, "id", "label", [0.01, 8.0], [0.01, 30.0], folds=2
    )
    _, first_pass, *_, last_pass, _ = summary_shapes
    assert (first_pass, last_pass) == ((2, 2), (1, 1))

    def predict_margins(model):
        return model.predict(train_df).orderBy("id").select("score").toPandas()["score"]

    standalone_model = KernelSvm.fit(train_df, "id", "label", gamma=8.0, cost=0.01)
    np.testing.assert_allclose(
        predict_margins(tuning.models[8.0, 0.01]),
        predict_margins(standalone_model),
        atol=0.01,
    )


def test_boosted_regressor_applies_loss_and_subsample_params(spark):
    train_df = assemble_features(
        spark.range(200).withColumn("y", (F.col("id") >= 100).cast("double")), ["id"]
    )
    model = fit_boosted_regressor(
        train_df, "y", loss="absolute", subsample=0.5, trees=3
    )
    assert (model.getLossType(), model.getSubsamplingRate()) == ("absolute", 0.5)
    assert (
        model.transform(train_df).selectExpr("avg(abs(y - predicted_y))").first()[0]
        < 0.2
    )


def test_skips_imputation_when_target_is_all_null(spark):
    df = table(spark, "id int, x double, y double", [(1, 1.0, None)])
    assert_rows(impute_with_forest(df, "id", "y", ["x"], "filled"), [(1, None, None)])
