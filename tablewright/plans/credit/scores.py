"""Evaluation of the bureau score, and scoring of open (unlabelled) accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import is_finite
from tablewright.ml.metrics import classification_metrics, roc_curve
from tablewright.ml.scorecard import Scorecard
from tablewright.operators.asof import join_nearest
from tablewright.plans.credit.records import KEY, LABEL, filter_labelled, load_records
from tablewright.sources.outputs import OutputFolder

SCORE = "bureau_score"
CUTOFFS = (550, 600, 650)
SCORECARD_INPUTS = [
    SCORE,
    "behavior_score",
    "debt_ratio",
    "utilization",
    "overdue_count",
]


def save_scorecard(records: DataFrame, output: OutputFolder) -> DataFrame:
    """Fit the scorecard on all labelled records, and write its fill values and weights."""
    scorecard = Scorecard.fit(filter_labelled(records), SCORECARD_INPUTS, LABEL)
    return output.write("scorecard", scorecard.table(records.sparkSession))


def score_open_accounts(records: DataFrame, saved_scorecard: DataFrame) -> DataFrame:
    """Predict each open account's default probability from a saved scorecard, without refitting."""
    scorecard = Scorecard.from_table(saved_scorecard)
    scored = scorecard.score(records.filter(F.isnull(LABEL)), "bad_probability")
    return scored.select(KEY, "bad_probability")


def credit_score_open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-feature logistic scorecard, then score the open accounts with it."""
    records = load_records(spark, data_dir).select(KEY, LABEL, *SCORECARD_INPUTS)
    saved_scorecard = save_scorecard(
        records, OutputFolder.fresh(spark, "credit_scorecard")
    )
    return score_open_accounts(records, saved_scorecard)


def credit_cutoff_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per cutoff, predicting default for bureau scores below it."""
    predictions = {cutoff: F.col(SCORE) < cutoff for cutoff in CUTOFFS}
    return classification_metrics(
        filter_labelled(_load_scored_records(spark, data_dir)),
        LABEL,
        predictions,
        "cutoff",
    )


def credit_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve and AUC of the bureau score, where lower means riskier."""
    return roc_curve(
        _load_scored_records(spark, data_dir), LABEL, SCORE, low_is_positive=True
    )


def credit_nearest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open account to the labelled borrower with the nearest bureau score."""
    scored = _load_scored_records(spark, data_dir)
    matched = join_nearest(
        scored.filter(F.isnull(LABEL)), filter_labelled(scored), SCORE, KEY
    )
    nearest_score = F.col(f"nearest_{SCORE}")
    return matched.select(
        KEY,
        "nearest_custid",
        nearest_score.alias("nearest_score"),
        "nearest_status",
        F.abs(nearest_score - F.col(SCORE)).alias("gap"),
    )


def _load_scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_records(spark, data_dir).filter(is_finite(SCORE)).select(KEY, LABEL, SCORE)
    )
