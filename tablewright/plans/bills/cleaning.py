"""Deduplication, missing value imputation and per-guest expansion of bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning import (
    fill_constants,
    fill_per_group,
    fill_with_mean,
    flag_duplicates,
    check_key_uniqueness,
    mask_nan,
    with_missing_flags,
)
from tablewright.operators.expand import repeat_rows
from tablewright.operators.grouping import with_group_aggregates
from tablewright.plans.bills.rates import load_bills
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table

# Fill values for a missing party size, by meal.
DEFAULT_PARTY_SIZE_BY_MEAL = {"Lunch": 1.5, "Dinner": 2.5}


def run_bill_deduplication(bills: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the deduplicated bills, and return flags for every input bill.

    ``is_repeat`` marks a bill that matches an earlier one on every column except its id.
    ``is_first`` and ``is_last`` mark the first and last bill per venue and weekday. The
    ``venue_day_key`` report checks the uniqueness of that key.
    """
    bills = mask_nan(bills)
    venue_day_key = ["venue_id", "day_name"]
    flagged = flag_duplicates(
        bills, bills.drop("bill_id").columns, ["bill_id"], name="is_repeat"
    )
    flagged = output.write("flagged", flagged)
    output.write("bills", flagged.filter(~F.col("is_repeat")).drop("is_repeat"))
    output.report("venue_day_key", check_key_uniqueness(bills, venue_day_key))
    id_bounds = {"first_id": F.min("bill_id"), "last_id": F.max("bill_id")}
    return with_group_aggregates(flagged, venue_day_key, id_bounds).select(
        "bill_id",
        "is_repeat",
        (F.col("bill_id") == F.col("first_id")).alias("is_first"),
        (F.col("bill_id") == F.col("last_id")).alias("is_last"),
    )


def bill_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate bills, and the first and last bill per venue and weekday."""
    bills = load_table(spark, data_dir, "bills")
    return run_bill_deduplication(bills, OutputFolder.fresh(spark, "bill_duplicates"))


def bills_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bill values with several strategies for side-by-side comparison."""
    return (
        load_bills(spark, data_dir)
        .transform(with_missing_flags, ["tip"])
        .transform(fill_with_mean, "tip", name="tip_or_mean")
        .transform(fill_with_mean, "tip", ["venue_id"], name="tip_or_venue_mean")
        .transform(
            fill_per_group,
            "party_size",
            "meal",
            DEFAULT_PARTY_SIZE_BY_MEAL,
            name="size_filled",
        )
        .transform(fill_constants, {"tip": 0, "smoker": "unknown"})
        .select(
            "bill_id",
            "tip_missing",
            F.col("tip").alias("tip_or_zero"),
            "tip_or_mean",
            "tip_or_venue_mean",
            "size_filled",
            F.col("smoker").alias("smoker_filled"),
        )
    )


def bill_guest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bills into one row per guest with an equal share, for per-guest statistics."""
    return repeat_rows(load_bills(spark, data_dir), "party_size", "guest_no").select(
        "bill_id",
        F.col("guest_no").cast("int"),
        "venue_id",
        F.try_divide("total_bill", "party_size").alias("bill_share"),
    )
