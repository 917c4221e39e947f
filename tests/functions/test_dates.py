"""Tests for calendars, periods, date parsing and time zones."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.functions import dates, zones
from tablewright.functions.date_parsing import extract_timestamp, parse_timestamp
from tablewright.functions.periods import MONTH, QUARTER, YEAR
from tests.support import evaluate

DAYS = pd.date_range("2023-11-20", "2025-01-10")


def evaluate_on_dates(spark, column):
    return evaluate(spark, "d date", [(day.date(),) for day in DAYS], column)


def of_texts(spark, texts, column):
    return evaluate(spark, "s string", [(text,) for text in texts], column)


def test_calendars_match_pandas(spark):
    calendars = {
        "B": dates.is_weekday("d"),
        "ME": dates.is_month_end("d"),
        "BME": dates.is_last_weekday_of_month("d"),
        "W-WED": dates.is_day_of_week("d", dates.WEDNESDAY),
        "WOM-3FRI": dates.is_day_of_week("d", dates.FRIDAY, week_of_month=3),
    }
    for frequency, column in calendars.items():
        expected = pd.date_range(DAYS[0], DAYS[-1], freq=frequency)
        assert list(DAYS[evaluate_on_dates(spark, column)]) == list(expected)


@pytest.mark.parametrize("count", [-2, -1, 0, 1, 2])
def test_month_end_offsets_match_pandas(spark, count):
    expected = (DAYS + pd.offsets.MonthEnd(count)).date
    assert evaluate_on_dates(spark, dates.add_month_ends("d", count)) == list(expected)


@pytest.mark.parametrize(
    ("frequency", "code"), [(MONTH, "M"), (QUARTER, "Q"), (YEAR, "Y")]
)
def test_periods_match_pandas(spark, frequency, code):
    period = frequency.of_date("d") + 5
    expected = DAYS.to_period(code) + 5
    assert evaluate_on_dates(spark, frequency.name(period)) == list(
        expected.astype(str)
    )
    assert evaluate_on_dates(spark, frequency.first_day(period)) == list(
        expected.start_time.date
    )
    assert evaluate_on_dates(spark, frequency.last_day(period)) == list(
        expected.end_time.date
    )
    first_month = MONTH.name(frequency.convert(period, MONTH, end=False))
    assert evaluate_on_dates(spark, first_month) == list(
        expected.asfreq("M", "start").astype(str)
    )
    assert all(
        evaluate_on_dates(spark, frequency.parse(frequency.name(period)) == period)
    )
    assert (
        of_texts(spark, ["2020Q5", "2020-13", "", None], frequency.parse("s"))
        == [None] * 4
    )


def test_preserves_local_times_in_session_dst_gap(spark):
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSS"
    text = "2023-03-12T02:30:00.250"
    timestamp = parse_timestamp("s", [pattern])
    assert of_texts(spark, [text], timestamp) == [
        datetime(2023, 3, 12, 2, 30, 0, 250_000)
    ]
    assert of_texts(
        spark, [text, None], dates.format_timestamp_ntz(timestamp, pattern)
    ) == [text, None]


def test_extracts_timestamps_from_free_text(spark):
    expected = {
        "2011-01-03": datetime(2011, 1, 3),
        "2011/1/3T04:05:06.5": datetime(2011, 1, 3, 4, 5, 6, 500_000),
        "booked 20110103.": datetime(2011, 1, 3),
        "Jan 31, 1997 10:45 PM": datetime(1997, 1, 31, 22, 45),
        "on Tuesday, 3rd of Sept. 2024 at 12 a.m.": datetime(2024, 9, 3),
        "9pm, 05-MAR-98": datetime(1998, 3, 5, 21),
        "6/12/2011": datetime(2011, 6, 12),
        "25.12.11 08:00": datetime(2011, 12, 25, 8),
        "2023-02-30": None,
        "13/13/2022": None,
        "2023-01-01 25:00": None,
        "order 123456789": None,
        None: None,
    }
    assert (
        dict(zip(expected, of_texts(spark, expected, extract_timestamp("s"))))
        == expected
    )
    day_first = of_texts(
        spark, ["6/12/2011", "12/25/2011"], extract_timestamp("s", day_first=True)
    )
    assert day_first == [datetime(2011, 12, 6), datetime(2011, 12, 25)]


def test_extracts_first_valid_date_and_skips_false_matches(spark):
    day = datetime(2023, 3, 5)
    evening = datetime(2023, 3, 5, 21, 5)
    expected = {
        "ref 12-34-56, booked 3/5/2023": day,
        "order 99999999 on 20230305": day,
        "voucher V20231024, used 3/5/23": day,
        "2023-02-30, sorry: 2023-03-05": day,
        "20230305T210500": evening,
        "2023-Mar-05": day,
        "2023-Mar-05 21:05": evening,
        "Sun Mar  5 21:05:00 2023": evening,
        "Sun Mar 5 21:05:00 CET 2023": evening,
        "room 1204 March 5, 2023": day,
        "5\xa0March\xa02023: moved to 2023-04-01 10:30": day,
        "called 8:15 for 5 Mar 2023 at 9:05 pm": evening,
        "21:05 March 5 2023": evening,
        "we may march in 2023": None,
    }
    assert (
        dict(zip(expected, of_texts(spark, expected, extract_timestamp("s"))))
        == expected
    )


def test_add_elapsed_handles_dst_transitions(spark):
    shifted = zones.add_elapsed(
        "t", zones.valid_zone_or_null(F.lit("US/Eastern")), timedelta(hours=2)
    )
    rows = [(datetime(2012, 11, 4, 0, 30),), (datetime(2012, 3, 11, 1, 30),)]
    expected = [datetime(2012, 11, 4, 1, 30), datetime(2012, 3, 11, 4, 30)]
    assert evaluate(spark, "t timestamp_ntz", rows, shifted) == expected


def test_date_from_number_returns_null_for_invalid_dates(spark):
    rows = [(20240229,), (20230229,), (220415,), (-20240229,), (2**40,), (None,)]
    result = evaluate(spark, "n long", rows, dates.date_from_number("n"))
    assert result == [date(2024, 2, 29), *[None] * 5]
