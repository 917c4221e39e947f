"""Test time-based slicing, time ranges and resampling."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.timeseries import TimeBins, TimeSlice, resample, time_range
from tests.support import assert_rows, table


@pytest.mark.parametrize("closed", ["left", "right"])
@pytest.mark.parametrize("label", ["left", "right"])
def test_resampling_matches_pandas(spark, closed, label):
    minutes = [*range(-3, 12), 31]
    times = [datetime(1970, 1, 1) + timedelta(minutes=minute) for minute in minutes]
    bins = TimeBins(timedelta(minutes=5), closed, label, shift=timedelta(seconds=-1))
    df = table(spark, "t timestamp_ntz, v long", [*zip(times, minutes), (None, 1)])
    result = resample(df, "t", bins, {"v": F.sum("v")}).fillna(0)
    sums = pd.Series(minutes, times).resample("5min", closed=closed, label=label).sum()
    expected = zip((sums.index + bins.shift).to_pydatetime(), sums)
    assert_rows(result.select("bin_label", "v"), expected)


@pytest.mark.parametrize(
    "text", ["2024", "2024-02", "2023-12-31:2024-01", ":2024-02-28", "2025:"]
)
def test_slices_match_pandas(spark, text):
    times = pd.date_range("2023-12-25", "2025-01-05", freq="18h").to_series()
    start, colon, end = text.partition(":")
    expected = times.loc[start or None : (end if colon else start) or None]
    df = table(spark, "t timestamp_ntz", zip(times))
    assert_rows(
        TimeSlice.parse(text).select(df, "t"), zip(expected.index.to_pydatetime())
    )


def test_time_range_includes_end_and_skips_reversed_or_null_bounds(spark):
    start = datetime(2000, 1, 1)
    step = timedelta(minutes=90)
    bounds = [(start, start + 2 * step), (start, start - step / 2), (start, None)]
    df = table(spark, "a timestamp_ntz, b timestamp_ntz", bounds)
    result = time_range(df, "a", "b", step, "t")
    assert_rows(result.select("t"), [(start + n * step,) for n in range(3)])


@pytest.mark.parametrize("given", ["start", "end"])
def test_time_range_from_one_bound_and_periods(spark, given):
    timestamp = datetime(2023, 3, 12, 1, 30)
    step = timedelta(minutes=20)
    df = table(spark, "at timestamp_ntz", [(timestamp,)])
    bounds = {"start": None, "end": None, given: "at"}
    expected = pd.date_range(**{given: timestamp}, periods=9, freq=step).to_pydatetime()
    assert_rows(
        time_range(df, *bounds.values(), step, "t", periods=9).select("t"),
        zip(expected),
    )
    with pytest.raises(ValueError, match="exactly two"):
        time_range(df, *bounds.values(), step, "t")
