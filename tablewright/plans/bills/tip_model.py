"""A regression model that predicts the tip on a bill."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.preparation import (
    IS_TEST,
    FillValues,
    TargetEncoder,
    assemble_features,
    flag_test_rows,
    checkpoint_for_training,
    get_training_rows,
)
from tablewright.ml.regressors import fit_boosted_regressor
from tablewright.operators.grouping import drop_null_keys
from tablewright.plans.bills.rates import load_bills

NUMERIC_FEATURES = ["total_bill", "party_size"]
CATEGORICAL_FEATURES = ["smoker", "day_name", "meal"]


def predict_tips(
    bills: DataFrame,
    loss: Literal["squared", "absolute"] = "squared",
    subsample: float = 1.0,
) -> DataFrame:
    """Fit gradient-boosted trees on a 70% training split, and predict tips for both splits.

    Bills with a null tip or total are dropped first.
    """
    feature_columns = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    valid_bills = drop_null_keys(bills, ["tip", "total_bill"]).select(
        "bill_id", "tip", *feature_columns
    )
    dataset = flag_test_rows(valid_bills, "bill_id")
    imputer = FillValues.fit(get_training_rows(dataset), NUMERIC_FEATURES)
    encoder = TargetEncoder.fit(get_training_rows(dataset), CATEGORICAL_FEATURES, "tip")
    encoded = checkpoint_for_training(
        encoder.transform(imputer.transform(dataset)), "bill_id"
    )
    assembled = assemble_features(encoded, feature_columns)
    model = fit_boosted_regressor(
        get_training_rows(assembled), "tip", loss=loss, subsample=subsample
    )
    return model.transform(assembled).select("bill_id", "tip", IS_TEST, "predicted_tip")


def tip_boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual tips with predictions from total, party size, smoker, weekday and meal."""
    return predict_tips(load_bills(spark, data_dir))
