"""Test model performance on held-out data and robustness to missing values."""

import math

import numpy as np
import pandas as pd
import pytest
from tablewright.plans.bills.tip_model import tip_boosted_regression
from tablewright.plans.credit import scores
from tablewright.plans.passengers.encoding import passenger_class_boosting
from tests.support import assert_rows


def roc_auc(pdf):
    positives, negatives = (
        pdf.score[pdf.status == status].to_numpy() for status in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def load_credit_pdf(data_dir):
    numeric_pdf = pd.read_parquet(f"{data_dir}/credit_records.parquet").select_dtypes(
        "number"
    )
    return numeric_pdf.where(np.isfinite(numeric_pdf)).set_index("custid").sort_index()


def test_scorecard_matches_reference_logistic_regression(spark, any_data):
    records = load_credit_pdf(any_data)
    is_labelled = records.status.isin([0, 1])
    features = records[scores.SCORECARD_INPUTS].fillna({"overdue_count": 0})
    features = features.fillna(features[is_labelled].mean()).assign(intercept=1.0)
    x = features[is_labelled].to_numpy()
    y = records.status[is_labelled].to_numpy()
    weights = np.zeros(6)
    penalty = np.diag([1, 1, 1, 1, 1, 0])
    # Use the 1/4 upper bound on the log-loss curvature: convergence is slow but guaranteed.
    inv_hessian = np.linalg.inv(x.T @ x / 4 + penalty)
    for _ in range(2_000):
        weights -= inv_hessian @ (
            x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + penalty @ weights
        )
    expected = 1 / (1 + np.exp(-features[records.status.isna()] @ weights))
    assert_rows(scores.credit_score_open_accounts(spark, any_data), expected.items())


def test_tip_regression_outperforms_mean_baseline(spark, data_dir):
    pdf = tip_boosted_regression(spark, data_dir).toPandas()
    test_pdf = pdf[pdf.is_test]
    assert len(test_pdf) == math.ceil(3 * len(pdf) / 10)
    error = np.linalg.norm(test_pdf.tip - test_pdf.predicted_tip)
    assert error <= 0.75 * np.linalg.norm(test_pdf.tip - pdf.tip[~pdf.is_test].mean())


def test_cabin_classifier_meets_accuracy_threshold(spark, data_dir):
    test_pdf = passenger_class_boosting(spark, data_dir).where("is_test").toPandas()
    assert set(test_pdf.predicted) == {1, 2, 3}
    assert (test_pdf.predicted == test_pdf.cabin_class).mean() >= 0.7
