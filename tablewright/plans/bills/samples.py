"""Reproducible random samples of bills, e.g. for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.aggregates import deviation
from tablewright.functions.draws import normal
from tablewright.functions.numeric import is_finite
from tablewright.operators import sampling
from tablewright.operators.grouping import summarize, with_group_aggregates
from tablewright.operators.joins import union_rows
from tablewright.plans import SEED
from tablewright.sources.tables import load_table

BILL_KEY = ["bill_id"]


def bill_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each bill a position ``new_pos`` in a random permutation."""
    return sampling.shuffle_rows(
        _load_bill_keys(spark, data_dir), BILL_KEY, seed, "new_pos"
    )


def bill_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample 10% of the bills ``without`` replacement and 200% ``with`` replacement."""
    bills = _load_bill_keys(spark, data_dir)
    n_bills = bills.count()
    samples = {
        "without": sampling.sample_rows(
            bills, BILL_KEY, sampling.fraction_to_count(n_bills, 0.1), seed
        ),
        "with": sampling.sample_with_replacement(bills, BILL_KEY, 2 * n_bills, seed),
    }
    return union_rows(samples, "draw_kind").select(
        "draw_kind", "draw_no", *bills.columns
    )


def bill_sample_per_venue(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample two bills per venue, and attach the venue's total bill count."""
    bills = _load_bill_keys(spark, data_dir)
    venue_counts = summarize(bills, ["venue_id"], {"n_bills": ("bill_id", "size")})
    sampled = sampling.sample_per_group(bills, BILL_KEY, ["venue_id"], 2, seed)
    return sampled.join(venue_counts, "venue_id").select(
        "venue_id", "draw_no", "n_bills", "bill_id"
    )


def bill_normal_draws(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Draw a normally distributed amount per bill from its venue's mean and standard deviation."""
    bills = load_table(spark, data_dir, "bills").filter(is_finite("total_bill"))
    venue_stats = {
        "venue_mean": F.avg("total_bill"),
        "venue_std": F.zeroifnull(deviation("total_bill")),
    }
    return (
        with_group_aggregates(bills, ["venue_id"], venue_stats)
        .select(
            "bill_id",
            "venue_id",
            *venue_stats,
            normal(BILL_KEY, seed, "amount").alias("z"),
        )
        .withColumn(
            "drawn_amount", F.col("venue_mean") + F.col("venue_std") * F.col("z")
        )
    )


def _load_bill_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bills").select("bill_id", "venue_id")
