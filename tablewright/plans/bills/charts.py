"""Chart data for tip rates, where the rate is ``tip / (total_bill - tip)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.bootstrap import bootstrap_means
from tablewright.operators.charts import box_plot, histogram, kernel_density
from tablewright.operators.selection import move_keys_first
from tablewright.plans import SEED
from tablewright.plans.bills.rates import load_bills, with_net_rate
from tablewright.sources.outputs import OutputFolder

# Rates at or above these limits are excluded because they would distort the chart scale.
BAR_CHART_LIMIT = 1.0
BOX_CHART_LIMIT = 0.5


def run_tip_boxes(bills: DataFrame, output: OutputFolder) -> DataFrame:
    """Return box plot statistics of the tip rate per weekday, and write the outlier bills."""
    rates = with_net_rate(bills).filter(F.col("rate") < BOX_CHART_LIMIT)
    box_stats, outliers = box_plot(rates, "rate", ["day_name"])
    output.write("outlying_bills", outliers)
    return move_keys_first(
        box_stats.withColumnRenamed("n_rows", "n_bills"), ["day_name", "n_bills"]
    )


def tip_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the tip rate."""
    rates = with_net_rate(load_bills(spark, data_dir))
    return histogram(rates, "rate", 50).withColumnRenamed("n_rows", "n_bills")


def tip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the tip rate at 1,000 points."""
    return kernel_density(with_net_rate(load_bills(spark, data_dir)), "rate")


def tip_facet_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip rate and its 95% bootstrap CI per weekday, meal and smoker group."""
    rates = with_net_rate(load_bills(spark, data_dir)).filter(
        F.col("rate") < BAR_CHART_LIMIT
    )
    means = bootstrap_means(
        rates, ["bill_id"], "rate", ["day_name", "meal", "smoker"], seed=SEED
    )
    return means.withColumnsRenamed({"n_rows": "n_bills", "mean": "mean_rate"})


def tip_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the tip rate per weekday."""
    return run_tip_boxes(
        load_bills(spark, data_dir), OutputFolder.fresh(spark, "tip_boxes")
    )
