"""Summary reports on tips and bills. Strings are matched exactly and duplicates are counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.binning import (
    bin_statistics,
    fit_equal_width_bins,
    fit_quantile_bins,
)
from tablewright.operators.categoricals import category_counts, declare_dictionary
from tablewright.operators.cleaning import mask_non_finite
from tablewright.operators.grouping import summarize, drop_null_keys
from tablewright.operators.joins import union_rows
from tablewright.operators.ranking import top_k_per_group
from tablewright.operators.reshape import crosstab, pivot_table, with_row_shares
from tablewright.operators.summaries import describe, bincount
from tablewright.plans.bills.rates import WEEKDAYS, load_bills, with_tip_pct
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table

LISTED_PARTY_SIZES = range(1, 7)
COMMON_PARTY_SIZES = range(2, 6)


def run_tip_summary(bills: DataFrame, output: OutputFolder) -> DataFrame:
    """Write tip rate, bill and guest statistics per weekday and smoker group."""
    rate_stats = ("count", "min", "max", "mean", "std", "range")
    bill_stats = ("count", "mean", "max", "var")
    measures = {
        "n_bills": ("total_bill", "size"),
        **{f"pct_{stat}": ("tip_pct", stat) for stat in rate_stats},
        **{f"bill_{stat}": ("total_bill", stat) for stat in bill_stats},
        "tip_max": ("tip", "max"),
        "guests": ("party_size", "sum"),
    }
    report = summarize(
        with_tip_pct(mask_non_finite(bills)), ["day_name", "smoker"], measures
    )
    return output.report("tip_summary", report)


def tip_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tips and bills by weekday and smoker group."""
    bills = load_table(spark, data_dir, "bills")
    return run_tip_summary(bills, OutputFolder.fresh(spark, "tip_summary"))


def tip_top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five bills by tip rate per smoker group and the largest per group and weekday.

    Ties are broken in favour of the later bill (highest ``bill_id``).
    """
    output_columns = ["smoker", "day_name", "total_bill", "tip_pct"]
    bills = with_tip_pct(load_bills(spark, data_dir)).select("bill_id", *output_columns)

    def get_top_k(column: str, by: list[str], k: int) -> DataFrame:
        order_by = [F.desc(column), F.desc("bill_id")]
        return top_k_per_group(drop_null_keys(bills, [column, *by]), by, order_by, k)

    rankings = {
        "tip_pct": get_top_k("tip_pct", ["smoker"], 5),
        "total_bill": get_top_k("total_bill", ["smoker", "day_name"], 1),
    }
    return union_rows(rankings, "ranking").select(
        "ranking", "bill_id", "place", *output_columns
    )


def tip_pivot_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean tip rate and party size per meal and weekday on smoker group, with margins."""
    bills = drop_null_keys(
        with_tip_pct(load_bills(spark, data_dir)), ["tip_pct", "party_size"]
    )
    measures = {
        "pct": ("tip_pct", "mean"),
        "size": ("party_size", "mean"),
        "n": ("smoker", "size"),
    }
    smoker_labels = {"No": "no", "Yes": "yes"}
    pivoted = pivot_table(
        bills, ["meal", "day_name"], "smoker", measures, smoker_labels, margins=True
    )
    return pivoted.drop("n_no", "n_yes").withColumnRenamed("n_all", "n_bills")


def party_size_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate bills by weekday and party size, with margins and shares of common sizes."""
    size = F.col("party_size")
    size_group = F.when(size.isin(*LISTED_PARTY_SIZES), size.cast("string")).when(
        size.isNotNull(), "other"
    )
    bills = load_bills(spark, data_dir).withColumn("size_group", size_group)
    size_labels = [*map(str, LISTED_PARTY_SIZES), "other"]
    counts = crosstab(bills, ["day_name"], "size_group", size_labels, margins=True)
    return with_row_shares(counts, {f"share_{n}": f"n_{n}" for n in COMMON_PARTY_SIZES})


def bill_bucket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip statistics by bill total, in four equal-width bins and in deciles."""
    bills = drop_null_keys(load_bills(spark, data_dir), ["total_bill"])
    binnings = {
        "width": fit_equal_width_bins(bills, ["total_bill"], 4),
        "quantile": fit_quantile_bins(bills, ["total_bill"], 10),
    }
    aggregates = {
        "n_bills": F.count("*"),
        "tip_count": F.count("tip"),
        "tip_min": F.min("tip"),
        "tip_max": F.max("tip"),
        "tip_mean": F.avg("tip"),
    }
    stats_by_binning = {
        name: bin_statistics(bills, "total_bill", bins, aggregates)
        for name, bins in binnings.items()
    }
    return union_rows(stats_by_binning, "binning").fillna(0, ["n_bills", "tip_count"])


def tip_describe_by_smoker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of bill totals, tips and tip rates per smoker group."""
    bills = drop_null_keys(with_tip_pct(load_bills(spark, data_dir)), ["smoker"])
    return describe(
        bills, ["total_bill", "tip", "tip_pct"], ["smoker"], few_groups=True
    )


def party_size_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill count and revenue for party sizes 0 to the maximum, including unused sizes."""
    totals = bincount(load_bills(spark, data_dir), "party_size", "total_bill")
    return totals.toDF("party_size", "n_bills", "revenue")


def bill_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bills per weekday, numbered in calendar order, with 0 for days that have none."""
    weekdays = declare_dictionary(spark, WEEKDAYS)
    counts = category_counts(load_bills(spark, data_dir), "day_name", weekdays)
    return counts.toDF("day_no", "day_name", "n_bills")
