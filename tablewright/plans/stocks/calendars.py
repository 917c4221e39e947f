"""Resample prices to regular calendars from each ticker's first to last quote, ignoring holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates
from tablewright.operators.series import Series, with_series_columns
from tablewright.operators.timeseries import upsample_daily
from tablewright.plans.stocks.quotes import TICKER_KEY, get_latest_quotes, load_quotes
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table


def run_moving_averages(quotes: DataFrame, output: OutputFolder) -> DataFrame:
    """Write each ticker's weekday prices with two simple and one exponential moving average."""

    def build_moving_averages(series: Series) -> dict[str, Column]:
        return {
            "ma250": series.rolling_mean("close_px", 250),
            "ma30": series.rolling_mean("close_px", 30, min_values=20),
            "ewm30": series.ewm_mean("close_px", span=30),
        }

    daily_prices = upsample_daily(
        get_latest_quotes(quotes), "trade_date", TICKER_KEY, "cal_date"
    )
    weekday_prices = daily_prices.filter(dates.is_weekday("cal_date")).select(
        "ticker", "cal_date", "close_px"
    )
    smoothed = with_series_columns(
        weekday_prices, TICKER_KEY, ["cal_date"], build_moving_averages, short=True
    )
    return output.write("moving_averages", smoothed)


def stock_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's simple and exponential moving averages on a gapless weekday series."""
    quotes = load_table(spark, data_dir, "stock_closes")
    return run_moving_averages(quotes, OutputFolder.fresh(spark, "moving_averages"))


def stock_asof_anchor_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's as-of price, however stale, on weekly, option-expiry and month-end dates."""
    calendars = {
        "wednesday": dates.is_day_of_week("anchor_date", dates.WEDNESDAY),
        "third_friday": dates.is_day_of_week(
            "anchor_date", dates.FRIDAY, week_of_month=3
        ),
        "month_end": dates.is_month_end("anchor_date"),
        "last_weekday": dates.is_last_weekday_of_month("anchor_date"),
    }

    def forward_fill_prices(series: Series) -> dict[str, Column]:
        price_date = F.when(F.isnotnull("close_px"), F.col("trade_date"))
        return {
            "price_date": series.fill_forward(price_date),
            "close_px": series.fill_forward("close_px"),
        }

    quotes = load_quotes(spark, data_dir)
    filled_quotes = with_series_columns(
        quotes, TICKER_KEY, ["trade_date"], forward_fill_prices, short=True
    )
    calendar_names = F.array(
        *(F.when(is_anchor, name) for name, is_anchor in calendars.items())
    )
    return (
        upsample_daily(filled_quotes, "trade_date", TICKER_KEY, "anchor_date")
        .withColumn("calendar_name", F.explode(calendar_names))
        .filter(F.isnotnull("calendar_name"))
        .select("ticker", "calendar_name", "anchor_date", "price_date", "close_px")
    )
