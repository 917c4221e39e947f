"""Transformations for the purchase analysis.

Purchases have the columns ``customer_id``, ``purchase_date``, ``qty`` and ``amt``. Functions that
take ``purchases`` give the same result for individual purchases and customer-day aggregates.
``daily_df`` and ``monthly_df`` are the outputs of ``customer_days`` and
``aggregate_customer_months``; a function may scan them twice.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.aggregates import total
from tablewright.functions.numeric import shift_bits
from tablewright.operators.joins import union_rows
from tablewright.operators.ordering import top_k
from tablewright.operators.skew import join_per_key_values
from tablewright.operators.timeseries import time_range
from tablewright.workspace import materialize

CUSTOMER_DAY_KEY = ["customer_id", "purchase_date"]
# Reference date for recency in the built-in reports: the day after the recorded period ends.
AS_OF = date(2023, 7, 1)

_TOTAL_COLUMNS = ["order_count", "qty_sum", "amt_sum"]


def yearmonth() -> Column:
    """Return the purchase month as a ``yyyyMM`` string."""
    month_key = F.year("purchase_date") * 100 + F.month("purchase_date")
    return F.lpad(month_key.cast("string"), 6, "0").alias("yearmonth")


def customer_days(purchases: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate by customer and day, adding the month and unit price. Supports streaming input."""
    daily_df = purchases.groupBy(*CUSTOMER_DAY_KEY).agg(
        F.count("*").alias("n_rows"),
        total("qty").alias("qty"),
        total("amt").alias("amt"),
        F.try_divide(total("amt"), total("qty")).alias("price"),
        *extra_aggregates,
    )
    return daily_df.select(
        *CUSTOMER_DAY_KEY, yearmonth(), *daily_df.drop(*CUSTOMER_DAY_KEY).columns
    )


def aggregate_customer_months(purchases: DataFrame) -> DataFrame:
    """Compute the purchase day count, totals, and first and last date per customer and month."""
    # Count distinct dates with a day-of-month bitmask to avoid a second shuffle.
    day_bit = shift_bits(F.lit(1).cast("long"), F.dayofmonth("purchase_date"))
    return purchases.groupBy("customer_id", yearmonth()).agg(
        F.bit_count(F.bit_or(day_bit)).cast("long").alias("order_count"),
        total("qty").alias("qty_sum"),
        total("amt").alias("amt_sum"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )


def daily_trend(daily_df: DataFrame) -> DataFrame:
    """Compute customer count, units, revenue and mean price per date, weighting customers equally."""
    return daily_df.groupBy("purchase_date").agg(
        F.count("*").alias("n_customers"),
        F.sum("qty").alias("qty"),
        F.sum("amt").alias("amt"),
        F.avg("price").alias("mean_price"),
    )


def largest_days(daily_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top customer-days by units, breaking ties by lowest id, then earliest date."""
    columns = [*CUSTOMER_DAY_KEY, "qty", "amt"]
    top_days = top_k(
        daily_df.select(*columns), [F.desc("qty"), *CUSTOMER_DAY_KEY], limit
    )
    return top_days.select("place", *columns)


def customer_totals(monthly_df: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's purchase day count, totals, share of all units, lifetime and recency."""
    grand_total = monthly_df.agg(F.sum("qty_sum").alias("all_qty"))
    totals = monthly_df.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return join_per_key_values(totals, grand_total, []).select(
        "customer_id",
        *_TOTAL_COLUMNS,
        F.try_divide("qty_sum", "all_qty").alias("qty_share"),
        "first_date",
        "last_date",
        F.nullifzero(F.datediff("last_date", "first_date")).alias("life_days"),
        F.datediff(F.lit(as_of), "last_date").alias("recency_days"),
    )


def monthly_shares(monthly_df: DataFrame) -> DataFrame:
    """Return each customer's monthly purchase day count, totals and share of the month's units."""
    month_totals = monthly_df.groupBy("yearmonth").agg(
        F.sum("qty_sum").alias("month_qty")
    )
    return _join_monthly_stats(monthly_df, month_totals).select(
        "customer_id",
        "yearmonth",
        *_TOTAL_COLUMNS,
        F.try_divide("qty_sum", "month_qty").alias("qty_share"),
    )


def monthly_leaders(monthly_df: DataFrame) -> DataFrame:
    """Return each month's top customers by units, including ties, and how many months each led.

    Months whose total units are zero or negative are excluded.
    """
    monthly_stats = monthly_df.groupBy("yearmonth").agg(
        F.sum("qty_sum").alias("month_qty"), F.max("qty_sum").alias("most_qty")
    )
    top_customers = _join_monthly_stats(monthly_df, monthly_stats).filter(
        (F.col("month_qty") > 0) & (F.col("qty_sum") == F.col("most_qty"))
    )
    return top_customers.select(
        "yearmonth",
        "customer_id",
        "qty_sum",
        F.try_divide("qty_sum", "month_qty").alias("qty_share"),
        # Each customer's window partition has at most one row per month.
        F.count("*").over(Window.partitionBy("customer_id")).alias("months_led"),
    )


def find_repeat_customers(purchases: DataFrame) -> DataFrame:
    """Return ``first_date`` and ``last_date`` for customers with at least two purchase dates."""
    date_ranges = purchases.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )
    return date_ranges.filter(F.col("first_date") < F.col("last_date"))


def first_and_last_counts(repeat_customers: DataFrame) -> DataFrame:
    """Count the repeat customers making their first purchase, and their last, on each date."""
    boundary_dates = repeat_customers.unpivot(
        [], ["first_date", "last_date"], "end", "purchase_date"
    )
    return boundary_dates.groupBy("purchase_date").agg(
        F.count_if(F.col("end") == "first_date").alias("n_first"),
        F.count_if(F.col("end") == "last_date").alias("n_last"),
    )


def lifetime_counts(repeat_customers: DataFrame) -> DataFrame:
    """Count repeat customers by the number of days between their first and last purchase."""
    life_days = F.datediff("last_date", "first_date").alias("life_days")
    return repeat_customers.groupBy(life_days).agg(F.count("*").alias("n_customers"))


def cohort_activity(daily_df: DataFrame, num_days: int = 20) -> DataFrame:
    """Aggregate each cohort's daily purchases over ``num_days`` days, zero-filling inactive days.

    A ``first`` cohort groups customers by first purchase date, and its date range starts on that
    date. A ``last`` cohort groups them by last purchase date, and its range ends on that date.
    """
    # Each customer's window partition has at most one row per calendar day.
    customer_window = Window.partitionBy("customer_id")
    day = F.col("purchase_date")
    cohort_dates = {
        "first": F.min(day).over(customer_window),
        "last": F.max(day).over(customer_window),
    }
    cohort_key = ["cohort_kind", "cohort_date"]
    activity = materialize(
        daily_df.withColumns(cohort_dates)
        .unpivot([day.alias("cal_date"), "qty", "amt"], list(cohort_dates), *cohort_key)
        .filter(F.abs(F.datediff("cal_date", "cohort_date")) < num_days)
        .groupBy(*cohort_key, "cal_date")
        .agg(
            F.count("*").alias("n_active"),
            F.sum("qty").alias("qty"),
            F.sum("amt").alias("amt"),
        )
    )
    # Every member is active on the cohort date, so that day's active count is the cohort size.
    cohort_sizes = activity.filter(F.col("cal_date") == F.col("cohort_date"))
    anchor = F.col("cohort_date").cast("timestamp_ntz")

    def build_spine(kind: str, start: Column | None, end: Column | None) -> DataFrame:
        cohorts = cohort_sizes.filter(F.col("cohort_kind") == kind)
        cohorts = cohorts.select("cohort_date", F.col("n_active").alias("n_customers"))
        return time_range(
            cohorts, start, end, timedelta(days=1), "cal_date", periods=num_days
        )

    spines = {
        "first": build_spine("first", anchor, None),
        "last": build_spine("last", None, anchor),
    }
    date_spine = union_rows(spines, "cohort_kind").withColumn(
        "cal_date", F.to_date("cal_date")
    )
    day_offset = F.when(F.col("cohort_kind") == "last", num_days - 1).otherwise(0)
    day_no = (F.datediff("cal_date", "cohort_date") + day_offset).alias("day_no")
    filled = date_spine.join(activity, [*cohort_key, "cal_date"], "left").fillna(0)
    return filled.select(
        *cohort_key, day_no, "cal_date", "n_customers", "n_active", "qty", "amt"
    )


def _join_monthly_stats(df: DataFrame, monthly_stats: DataFrame) -> DataFrame:
    # The broadcast size is bounded: four-digit years cover fewer than 120,000 months.
    return join_per_key_values(df, F.broadcast(monthly_stats), ["yearmonth"])
