"""Correlation of daily stock returns with the market index and with peer stocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.aggregates import correlation, intercept, slope
from tablewright.operators.cleaning import mask_non_finite
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.series import Series, with_series_columns
from tablewright.operators.skew import TILE_ROWS, pairs_within_groups
from tablewright.plans.stocks.quotes import TICKER_KEY, get_latest_quotes, load_quotes
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table
from tablewright.workspace import materialize

# Each ticker row holds up to twelve months of returns, so scale the tile size down accordingly.
TICKERS_PER_TILE = TILE_ROWS // 12


def run_index_fit(
    quotes: DataFrame, index: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write stock and index ``daily_returns`` and their linear regressions, ``yearly_fits``.

    Only dates with an index close are included. Missing prices and index levels are forward-filled.
    """
    price_columns = {"stock_return": "close_px", "index_return": "index_level"}

    def build_return_columns(series: Series) -> dict[str, Column]:
        return {
            name: series.percent_change(price, fill=True)
            for name, price in price_columns.items()
        }

    joined = get_latest_quotes(quotes).join(mask_non_finite(index), "trade_date")
    returns = with_series_columns(
        joined, TICKER_KEY, ["trade_date"], build_return_columns, short=True
    )
    returns = drop_null_keys(
        returns.select("ticker", "trade_date", *price_columns), list(price_columns)
    )
    returns = output.write("daily_returns", returns)
    fits = returns.groupBy("ticker", F.year("trade_date").alias("yr")).agg(
        F.count("*").alias("n_days"),
        correlation("stock_return", "index_return").alias("correlation"),
        slope("stock_return", "index_return").alias("slope"),
        intercept("stock_return", "index_return").alias("intercept"),
    )
    return output.write("yearly_fits", fits)


def stock_index_yearly_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's yearly correlation and least-squares fit against the market index."""
    quotes, index = (
        load_table(spark, data_dir, name) for name in ("stock_closes", "index_closes")
    )
    return run_index_fit(quotes, index, OutputFolder.fresh(spark, "index_fit"))


def stock_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly pairwise correlations of daily returns per peer group, over common dates.

    Returns are collected into one row per ticker and year before pairing, so each pair's days are
    aggregated before the final shuffle. The maps are nested by month because Spark map lookups
    are linear scans.
    """
    returns = with_series_columns(
        load_quotes(spark, data_dir),
        TICKER_KEY,
        ["trade_date"],
        lambda series: {"change": series.percent_change("close_px")},
        short=True,
    )
    ticker_year_key = ["peer_group", "yr", "ticker"]
    returns_by_year = (
        drop_null_keys(returns, ["peer_group", "change"])
        .withColumns(
            {"yr": F.year("trade_date"), "day": F.day("trade_date").cast("tinyint")}
        )
        .groupBy(*ticker_year_key, F.month("trade_date").alias("month"))
        .agg(_collect_map("day", "change").alias("days"))
        .groupBy(*ticker_year_key)
        .agg(_collect_map("month", "days").alias("months"))
    )
    paired_returns = (
        pairs_within_groups(
            materialize(returns_by_year),
            ["peer_group", "yr"],
            "ticker",
            TICKERS_PER_TILE,
        )
        .select("*", F.explode("months_a").alias("month", "days_a"))
        .withColumn("days_b", F.try_element_at("months_b", F.col("month")))
        .select("*", F.explode("days_a").alias("day", "change_a"))
        .withColumn("change_b", F.try_element_at("days_b", F.col("day")))
        .filter(F.isnotnull("change_b"))
    )
    return paired_returns.groupBy("peer_group", "yr", "ticker_a", "ticker_b").agg(
        F.count("*").alias("n_days"),
        correlation("change_a", "change_b").alias("correlation"),
    )


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))
