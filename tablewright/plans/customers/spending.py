"""Joins and unions of shop purchases, restaurant bills and credit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite_or_null
from tablewright.operators.cleaning import mask_nan
from tablewright.operators.grouping import summarize, drop_null_keys
from tablewright.operators.joins import combine_with_fill, union_rows
from tablewright.operators.skew import look_up, tiled_join
from tablewright.sources.tables import load_table

CUSTOMER_KEY = ["customer_id"]


def purchases_credit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the customer's credit attributes, which are null if unmatched."""
    purchases = load_table(spark, data_dir, "purchases").drop("loaded_on")
    records = _load_credit_attributes(
        spark, data_dir, "status", "bank_name", "bureau_score"
    )
    return mask_nan(
        look_up(purchases, records, CUSTOMER_KEY).fillna({"has_record": False})
    )


def bill_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join loyalty card bills to shop purchases on customer id (many-to-many)."""
    bills = drop_null_keys(load_table(spark, data_dir, "bills"), CUSTOMER_KEY).select(
        "customer_id", "bill_id", F.col("total_bill").alias("amount_x")
    )
    purchases = load_table(spark, data_dir, "purchases").select(
        "customer_id", "ymd", "qty", F.col("amt").alias("amount_y")
    )
    joined = tiled_join(mask_nan(bills), mask_nan(purchases), CUSTOMER_KEY)
    return joined.select("customer_id", "bill_id", "ymd", "qty", "amount_x", "amount_y")


def customer_outer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop spend, dining spend and credit limit for customers in any of the three tables.

    ``total_strict`` is null if either spend is missing, while ``total_filled`` treats a missing
    one as 0. A union followed by one aggregation replaces two aggregations and two outer joins.
    """

    def load_amounts(table_name: str, amount_column: str, alias: str) -> DataFrame:
        df = load_table(spark, data_dir, table_name)
        return df.select(
            "customer_id", F.zeroifnull(finite_or_null(amount_column)).alias(alias)
        )

    tables = [
        load_amounts("purchases", "amt", "shop_amt"),
        load_amounts("bills", "total_bill", "dining_amt"),
        _load_credit_attributes(spark, data_dir, "credit_limit"),
    ]
    measures = {
        "shop_amt": ("shop_amt", F.sum),
        "dining_amt": ("dining_amt", F.sum),
        "credit_limit": (finite_or_null("credit_limit"), "max"),
        "n_records": ("has_record", "count"),
    }
    total_spend = F.col("shop_amt") + F.col("dining_amt")
    derived_columns = {
        "total_strict": total_spend,
        "total_filled": combine_with_fill("shop_amt", "dining_amt", 0),
        "in_all": total_spend.isNotNull() & (F.col("n_records") > 0),
    }
    return (
        summarize(union_rows(tables), CUSTOMER_KEY, measures)
        .withColumns(derived_columns)
        .drop("n_records")
    )


def spend_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union purchases and bills into one spending table, tagged ``shop`` or ``dining``."""
    shop = load_table(spark, data_dir, "purchases").select(
        "customer_id", "amt", "ymd", "qty"
    )
    dining = load_table(spark, data_dir, "bills").select(
        "customer_id", F.col("total_bill").alias("amt"), "venue_id", "tip"
    )
    return mask_nan(union_rows({"shop": shop, "dining": dining}))


def shop_and_dining_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with both a shop purchase and a loyalty card bill."""
    purchases, bills = (
        load_table(spark, data_dir, name) for name in ("purchases", "bills")
    )
    return (
        purchases.select(*CUSTOMER_KEY)
        .distinct()
        .intersect(bills.select(*CUSTOMER_KEY).distinct())
    )


def _load_credit_attributes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_table(spark, data_dir, "credit_records").select(
        F.col("custid").alias("customer_id"), F.lit(True).alias("has_record"), *columns
    )
