"""Streaming aggregations over incoming purchase files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewright.operators.summaries import value_counts
from tablewright.plans.purchases.analysis import CUSTOMER_DAY_KEY, customer_days
from tablewright.plans.purchases.history import parse_purchase_dates
from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.jobs import FileStreamSource, RunningJob, start_job


def count_rows_per_customer(
    spark: SparkSession, arrivals: FileStreamSource, job_folder: str
) -> RunningJob:
    """Maintain a running ``n_rows`` count per customer, without validating the other columns."""
    counts_df = value_counts(arrivals.read(spark, SCHEMAS["purchases"]), "customer_id")
    return start_job(arrivals, counts_df, ["customer_id"], job_folder)


def keep_customer_days(
    spark: SparkSession, arrivals: FileStreamSource, job_folder: str
) -> RunningJob:
    """Maintain daily totals per customer, and quarantine rows without a valid date."""
    purchases = parse_purchase_dates(arrivals.read(spark, SCHEMAS["purchases"]))
    daily_totals_df = customer_days(
        purchases.accepted, F.max("loaded_on").alias("last_loaded_on")
    )
    return start_job(
        arrivals,
        daily_totals_df.drop("yearmonth"),
        CUSTOMER_DAY_KEY,
        job_folder,
        purchases.rejected,
    )
