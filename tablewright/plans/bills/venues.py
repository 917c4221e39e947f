"""Per-venue bill statistics. The data may be skewed, with one venue holding many of the bills."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.aggregates import weighted_mean
from tablewright.functions.lookups import index_in
from tablewright.operators.expand import expand_grid
from tablewright.operators.grouping import demean, minmax_scale, summarize
from tablewright.operators.joins import reindex, union_rows
from tablewright.operators.quantiles import QUARTILES, quantiles
from tablewright.operators.ranking import RankSpec, with_ranks
from tablewright.operators.summaries import most_frequent
from tablewright.operators.user_functions import (
    GroupSummary,
    Record,
    TableFunction,
    apply_to_groups,
    map_cells,
    map_rows,
    map_rows_with_summary,
    summarize_groups,
)
from tablewright.plans.bills.rates import MEALS, WEEKDAYS, load_bills, with_tip_pct
from tablewright.workspace import materialize

VENUE_KEY = ["venue_id"]
_PARTIAL_STATS_COLUMNS = ["low", "high", "n", "total"]


def paid_bills(bills: DataFrame, above: float = 0.0) -> DataFrame:
    """Return the bills whose total is greater than ``above``."""
    return bills.where(F.col("total_bill") > above)


def venue_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tip rate quantiles per venue, and the mean weighted by party size."""
    bills = with_tip_pct(load_bills(spark, data_dir))
    probabilities = {**QUARTILES, "q90": 0.9}
    venue_stats = bills.groupBy(*VENUE_KEY).agg(
        F.count("tip_pct").alias("n_rates"),
        weighted_mean("tip_pct", "party_size").alias("weighted_mean"),
    )
    return venue_stats.join(
        quantiles(bills, "tip_pct", probabilities, VENUE_KEY), VENUE_KEY, "left"
    ).select("venue_id", "n_rates", *probabilities, "weighted_mean")


def venue_bill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and standardize bill totals within each venue, and min-max scale them globally.

    Ranking requires a shuffle, so it runs first, while the rows are narrow. The result is
    materialized because each later step scans it again to compute its statistics.
    """
    return (
        load_bills(spark, data_dir)
        .transform(paid_bills)
        .select("bill_id", "venue_id", "total_bill")
        .transform(
            with_ranks,
            "total_bill",
            {"venue_rank": RankSpec(descending=True)},
            VENUE_KEY,
        )
        .transform(materialize)
        .transform(demean, "total_bill", VENUE_KEY, mean="venue_mean", zscore="zscore")
        .transform(minmax_scale, "total_bill")
        .select(
            "bill_id",
            "venue_id",
            "venue_mean",
            "demeaned",
            "zscore",
            "venue_rank",
            "scaled",
        )
    )


def venue_slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bills for every venue, weekday and meal, with zero counts for empty slots."""
    bills = load_bills(spark, data_dir)
    slot_columns = ["day_name", "meal"]
    measures = {
        "n_bills": ("bill_id", "size"),
        "guests": ("party_size", "sum"),
        "mean_bill": ("total_bill", "mean"),
    }
    grid = expand_grid(
        bills.select(*VENUE_KEY).distinct(), {"day_name": WEEKDAYS, "meal": MEALS}
    )
    slot_no = index_in("day_name", WEEKDAYS) * len(MEALS) + index_in("meal", MEALS)
    return (
        reindex(summarize(bills, [*VENUE_KEY, *slot_columns], measures), grid)
        .select("venue_id", slot_no.alias("slot_no"), *slot_columns, *measures)
        .fillna(0, ["n_bills", "guests"])
    )


def venue_usual_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's most frequent party size and its bill count; ties go to the smallest."""
    modes = most_frequent(load_bills(spark, data_dir), "party_size", VENUE_KEY)
    return modes.withColumnRenamed("n_rows", "n_bills")


def venue_user_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Python UDFs per cell, per row, as a group aggregation and as a group transform.

    Demonstrates the four ways to run logic that built-in column expressions do not cover.
    """
    amount_columns = ["total_bill", "tip"]
    bills = (
        load_bills(spark, data_dir)
        .select("bill_id", "venue_id", *amount_columns)
        .dropna()
    )
    aggregator = GroupSummary(
        _summarize_bills,
        _merge_summaries,
        "n long, tip_mean double, tip_squares double, smallest_bill double, largest_bill double",
    )
    venue_stats = summarize_groups(bills, VENUE_KEY, aggregator)
    score_schema = "venue_range double, tip_norm double"
    scored = map_rows_with_summary(
        bills, VENUE_KEY, venue_stats, _score_bills, score_schema, lost_degrees=1
    )
    return scored.select(
        "bill_id",
        "venue_id",
        map_cells("tip", format, "string", ".2f").alias("tip_text"),
        map_rows(amount_columns, _row_range, "double").alias("row_range"),
        "venue_range",
        "tip_norm",
    )


def venue_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two pandas table functions per venue, each of which changes the row count.

    ``top`` returns the five bills with the highest tip rate in ascending order. ``stats`` returns
    the min, max, count and mean of the tip rate.
    """
    rates = (
        with_tip_pct(load_bills(spark, data_dir))
        .select(*VENUE_KEY, "bill_id", "tip_pct")
        .dropna()
    )
    top_func = TableFunction.selecting(_get_top_bills, "bill_id long, tip_pct double")
    stats_func = TableFunction(
        _compute_partial_stats,
        _merge_partial_stats,
        "low double, high double, n double, total double",
        _finalize_stats,
        "stat_name string, result double",
    )
    top_bills = apply_to_groups(rates, VENUE_KEY, top_func, n=5, column="tip_pct")
    results = {
        "top": top_bills.withColumnRenamed("tip_pct", "result"),
        "stats": apply_to_groups(rates, VENUE_KEY, stats_func, column="tip_pct"),
    }
    combined = union_rows(results, "function_name")
    return combined.select(
        "function_name", "venue_id", "row_no", "bill_id", "stat_name", "result"
    )


def _get_top_bills(bills: pd.DataFrame, n: int, column: str) -> pd.DataFrame:
    return bills.iloc[np.lexsort([bills["bill_id"], bills[column]])[-n:]]


def _compute_partial_stats(bills: pd.DataFrame, column: str) -> pd.DataFrame:
    values = bills[column].to_numpy()
    return _reduce_to_stats_row(values, values, np.ones(len(values)), values)


def _merge_partial_stats(tallies: pd.DataFrame, column: str) -> pd.DataFrame:
    return _reduce_to_stats_row(
        *(tallies[name].to_numpy() for name in _PARTIAL_STATS_COLUMNS)
    )


def _reduce_to_stats_row(
    mins: np.ndarray, maxes: np.ndarray, n: np.ndarray, sums: np.ndarray
) -> pd.DataFrame:
    return pd.DataFrame(
        np.array([[mins.min(), maxes.max(), n.sum(), sums.sum()]]),
        columns=_PARTIAL_STATS_COLUMNS,
    )


def _finalize_stats(tally: pd.DataFrame, column: str) -> pd.DataFrame:
    ((min_value, max_value, n, total),) = tally.to_numpy()
    stats = {"min": min_value, "max": max_value, "count": n, "mean": total / n}
    return pd.DataFrame({"stat_name": stats.keys(), "result": stats.values()})


def _row_range(row: Record) -> float:
    return max(row.values()) - min(row.values())


def _summarize_bills(bills: pd.DataFrame) -> Record:
    tips = bills["tip"].to_numpy()
    totals = bills["total_bill"].to_numpy()
    # Shift by the first tip so that identical tips have a variance of exactly 0.
    offsets = tips - tips[0]
    return {
        "n": len(tips),
        "tip_mean": tips[0] + offsets.mean(),
        "tip_squares": offsets.var() * len(tips),
        "smallest_bill": totals.min(),
        "largest_bill": totals.max(),
    }


def _merge_summaries(a: Record, b: Record) -> Record:
    n = a["n"] + b["n"]
    delta = b["tip_mean"] - a["tip_mean"]
    return {
        "n": n,
        "tip_mean": a["tip_mean"] + delta * b["n"] / n,
        "tip_squares": a["tip_squares"]
        + b["tip_squares"]
        + delta**2 * a["n"] * b["n"] / n,
        "smallest_bill": min(a["smallest_bill"], b["smallest_bill"]),
        "largest_bill": max(a["largest_bill"], b["largest_bill"]),
    }


def _score_bills(bills: pd.DataFrame, venue: Record, lost_degrees: int) -> Record:
    sum_squares = venue["tip_squares"]
    stddev = (
        math.sqrt(sum_squares / (venue["n"] - lost_degrees))
        if sum_squares > 0
        else math.nan
    )
    return {
        "venue_range": venue["largest_bill"] - venue["smallest_bill"],
        "tip_norm": (bills["tip"].to_numpy() - venue["tip_mean"]) / stddev,
    }
