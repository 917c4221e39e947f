"""The bills loader and the two tip rate definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning import mask_non_finite
from tablewright.sources.tables import load_table

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MEALS = ["Lunch", "Dinner"]


def load_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bills, replacing NaN and infinite amounts with null."""
    return mask_non_finite(load_table(spark, data_dir, "bills"))


def with_tip_pct(bills: DataFrame) -> DataFrame:
    """Add ``tip_pct`` as ``tip / total_bill``, or null when the total is 0."""
    return bills.withColumn("tip_pct", F.try_divide("tip", "total_bill"))


def with_net_rate(bills: DataFrame) -> DataFrame:
    """Keep bills whose total exceeds the tip, and add ``rate`` as ``tip / (total_bill - tip)``."""
    net_amount = F.col("total_bill") - F.col("tip")
    return bills.filter(net_amount > 0).withColumn(
        "rate", F.try_divide("tip", net_amount)
    )
