"""Tests for the table store and the embedded database."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tablewright.operators.timeseries import TimeSlice
from tablewright.plans.stocks.quotes import select_quotes, store_quotes
from tablewright.sources.store import TableStore
from tests.support import NAN, assert_rows, table


def test_table_overwrite_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [("007", 1, NAN), (None, 2, None)]
    df = table(spark, "code string, n smallint, x double", rows)
    assert "sales" not in store
    assert store.put("sales", df, partition_by=["code"]).dtypes == df.dtypes
    with pytest.raises(SparkRuntimeException):
        store.put(
            "sales", spark.range(1).select(F.raise_error("stop").cast("int").alias("n"))
        )
    assert_rows(store.get("sales"), rows)
    assert_rows(store.put("sales", store.get("sales").filter("n = 2")), rows[1:])
    with pytest.raises(KeyError):
        store.get("other")


def test_select_quotes_prunes_month_partitions(spark, tmp_path):
    trade_dates = [
        date(2022, 4, 30),
        date(2022, 5, 1),
        date(2022, 5, 9),
        date(2022, 6, 1),
    ]
    store = TableStore(spark, str(tmp_path))
    store_quotes(store, "quotes", table(spark, "trade_date date", zip(trade_dates)))
    for file in tmp_path.glob("quotes/*/trade_month=2022-0[46]-01/*.parquet"):
        file.write_bytes(b"made-up bytes that fail any job that reads them")
    selected_df = select_quotes(
        store.get("quotes"), TimeSlice.parse("2022-05-02:2022-05-31")
    )
    assert_rows(selected_df, [(trade_dates[2],)])
