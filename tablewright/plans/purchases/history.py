"""Purchase history reports. Duplicate rows are counted; rows without a valid date are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import date_from_number
from tablewright.functions.numeric import finite_or_null
from tablewright.operators.joins import merge
from tablewright.operators.sketches import approximate_distinct_counts
from tablewright.plans.purchases import analysis
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.parsed import ParseResult
from tablewright.sources.tables import load_table
from tablewright.workspace import materialize


def parse_purchase_dates(purchases: DataFrame) -> ParseResult:
    """Add ``purchase_date``, set non-finite amounts to null, and reject rows without a valid date."""
    purchase_date = date_from_number("ymd")
    parsed = purchases.withColumns(
        {"purchase_date": purchase_date, "amt": finite_or_null("amt")}
    )
    return ParseResult(
        parsed.filter(F.isnotnull("purchase_date")),
        purchases.filter(purchase_date.isNull()),
    )


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchases that have a valid date."""
    return parse_purchase_dates(load_table(spark, data_dir, "purchases")).accepted


def run_purchase_days(purchases: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the customer-day table and quarantine rows without a valid date."""
    accepted, rejected = parse_purchase_dates(purchases)
    return output.write_parsed(
        "customer_days", ParseResult(analysis.customer_days(accepted), rejected)
    )


def run_cohort_activity(purchases: DataFrame, output: OutputFolder) -> DataFrame:
    """Write daily activity for customer cohorts defined by first or last purchase date."""
    daily_df = analysis.customer_days(parse_purchase_dates(purchases).accepted)
    return output.write("cohort_activity", analysis.cohort_activity(daily_df))


def purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and day, the base grain for the other purchase reports."""
    purchases = load_table(spark, data_dir, "purchases")
    return run_purchase_days(purchases, OutputFolder.fresh(spark, "purchase_days"))


def purchase_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's customer count, units, revenue and mean unit price across customers."""
    return analysis.daily_trend(analysis.customer_days(load_purchases(spark, data_dir)))


def monthly_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly totals and share of that month's units."""
    return analysis.monthly_shares(_load_customer_months(spark, data_dir))


def monthly_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top customers by units, to measure customer concentration."""
    return analysis.monthly_leaders(
        analysis.aggregate_customer_months(load_purchases(spark, data_dir))
    )


def largest_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer-days by units."""
    return analysis.largest_days(
        analysis.customer_days(load_purchases(spark, data_dir))
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase day count, totals, share of all units, lifetime and recency."""
    return analysis.customer_totals(
        _load_customer_months(spark, data_dir), analysis.AS_OF
    )


def repeat_customer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-days of customers with multiple purchase dates, for separate analysis."""
    purchases = load_purchases(spark, data_dir)
    daily_df = analysis.customer_days(purchases)
    repeat_customers = analysis.find_repeat_customers(purchases)
    return merge(daily_df, repeat_customers, ["customer_id"], "semi", match_nulls=False)


def first_last_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repeat customers making their first purchase, and their last, on each date."""
    repeat_customers = analysis.find_repeat_customers(load_purchases(spark, data_dir))
    return analysis.first_and_last_counts(repeat_customers)


def customer_lifetime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat customers by lifetime in days."""
    return analysis.lifetime_counts(
        analysis.find_repeat_customers(load_purchases(spark, data_dir))
    )


def customer_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort activity for the 20 days from the first purchase and the 20 up to the last."""
    purchases = load_table(spark, data_dir, "purchases")
    return run_cohort_activity(purchases, OutputFolder.fresh(spark, "cohort_activity"))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and customer-days per month and for ``All`` months (~1% error)."""
    distinct_keys = {
        "n_customers": ["customer_id"],
        "n_customer_days": analysis.CUSTOMER_DAY_KEY,
    }
    purchases = load_purchases(spark, data_dir).select(
        *analysis.CUSTOMER_DAY_KEY, analysis.yearmonth()
    )
    return approximate_distinct_counts(purchases, "yearmonth", distinct_keys)


def _load_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        analysis.aggregate_customer_months(load_purchases(spark, data_dir))
    )
