"""Apply corrections to stock quotes, reshape them, and store them partitioned by month.

After ``get_latest_quotes`` deduplicates them, each ticker has at most one row per calendar day,
which bounds the length of its series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import week_start
from tablewright.functions.periods import MONTH, QUARTER
from tablewright.operators.cleaning import drop_duplicates, mask_non_finite
from tablewright.operators.joins import union_rows
from tablewright.operators.reshape import pivot
from tablewright.operators.selection import move_keys_first
from tablewright.operators.series import with_series_columns
from tablewright.operators.timeseries import TimeSlice, resample_periods
from tablewright.sources.store import TableStore
from tablewright.sources.tables import load_table
from tablewright.workspace import make_unique_path

TICKER_KEY = ["ticker"]
DAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
DATE_SLICES = ["2021", "2022-05", "2023-01-06:2023-01-11"]


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per ticker and date, replacing non-finite prices with null."""
    latest = drop_duplicates(
        quotes, ["ticker", "trade_date"], ["quote_id"], keep="last"
    )
    return mask_non_finite(latest.drop("quote_id"))


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored prices and deduplicate them with ``get_latest_quotes``."""
    return get_latest_quotes(load_table(spark, data_dir, "stock_closes"))


def store_quotes(store: TableStore, name: str, quotes: DataFrame) -> None:
    """Store quotes partitioned by month, replacing any existing table with that name."""
    quotes_with_month = quotes.withColumn("trade_month", F.trunc("trade_date", "month"))
    store.put(name, quotes_with_month, partition_by=["trade_month"])


def select_quotes(stored_quotes: DataFrame, date_range: TimeSlice) -> DataFrame:
    """Filter stored quotes to a date range, using partition pruning on ``trade_month``."""
    month_range = TimeSlice(
        date_range.first and date_range.first.replace(day=1), date_range.last
    )
    return date_range.select(
        month_range.select(stored_quotes, "trade_month"), "trade_date"
    ).drop("trade_month")


def quote_store_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all quotes, then read back a year, a month and a date range unchanged."""
    store = TableStore(spark, make_unique_path(spark, "quote_store"))
    store_quotes(store, "quotes", load_table(spark, data_dir, "stock_closes"))
    stored_quotes = store.get("quotes")
    slices = {
        spec: select_quotes(stored_quotes, TimeSlice.parse(spec))
        for spec in DATE_SLICES
    }
    return move_keys_first(union_rows(slices, "slice_name"), ["quote_id"])


def stock_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot prices to one row per ticker and week, with one column per day of the week."""
    date_columns = {
        "week_start": week_start("trade_date"),
        "weekday": F.weekday("trade_date"),
    }
    quotes = load_quotes(spark, data_dir).withColumns(date_columns)
    day_names = dict(enumerate(DAY_COLUMNS))
    return pivot(quotes, ["ticker", "week_start"], "weekday", ["close_px"], day_names)


def stock_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's monthly mean price over its history, including months with no quotes."""
    aggregations = {"n_prices": F.count("close_px"), "mean_close": F.avg("close_px")}
    months = resample_periods(
        load_quotes(spark, data_dir), "trade_date", MONTH, aggregations, TICKER_KEY
    )
    numbered_months = with_series_columns(
        months,
        TICKER_KEY,
        ["period"],
        lambda series: {"month_no": series.row_number() - 1},
        short=True,
    )
    return numbered_months.select(
        "ticker",
        MONTH.last_day("period").alias("month_end"),
        MONTH.name("period").alias("period_name"),
        QUARTER.name(MONTH.convert("period", QUARTER)).alias("quarter_name"),
        F.col("month_no").cast("int"),
        F.zeroifnull("n_prices").alias("n_prices"),
        "mean_close",
    )
