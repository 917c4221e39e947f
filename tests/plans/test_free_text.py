"""Test free-text and local timestamp jobs against Python's regex and datetime libraries."""

import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

from pandas.tseries.offsets import MonthEnd

from tablewright.plans.passengers import free_text
from tablewright.plans.readings.measures import readings_zone_convert
from tests.support import assert_rows, read_parquet_rows

BOOKING_FORMAT_PATTERNS = [
    (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\w{3} \d\d?, \d{4} \d\d?:\d\d [AP]M", "%b %d, %Y %I:%M %p"),
]


def booked_at(text, formats=BOOKING_FORMAT_PATTERNS):
    text = (text or "").strip(" ")
    for pattern, date_format in formats:
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                continue
    return None


def test_extracts_emails_and_match_spans(spark, any_data):
    email_regex = re.compile(free_text.EMAIL_PATTERN, re.IGNORECASE | re.ASCII)
    expected = [
        (
            row["passenger_id"],
            match_no,
            match[0],
            *match.groups(),
            *match.span(),
            not match.start(),
        )
        for row in read_parquet_rows(any_data, "passengers")
        for match_no, match in enumerate(email_regex.finditer(row["contact"] or ""))
    ]
    assert_rows(free_text.contact_email_extract(spark, any_data), expected)


def test_text_cleanup(spark, any_data):
    def clean_contact(text):
        if text is None:
            return [None] * 7
        parts = [part.strip(" \t\n\v\f\r") for part in text.split(",")]
        comma_fields = text.count(","), text.find(","), text.replace(",", "")
        return (
            parts,
            "::".join(parts),
            *comma_fields,
            ".org" in text,
            re.split(r"(?a)\s+", text),
        )

    def clean_name(name):
        return (None, None) if name is None else (name.title(), name[:4].upper())

    expected = [
        (
            row["passenger_id"],
            *clean_contact(row["contact"]),
            *clean_name(row["full_name"]),
        )
        for row in read_parquet_rows(any_data, "passengers")
    ]
    assert_rows(free_text.contact_text_cleanup(spark, any_data), expected)


def test_booking_date_parsing(spark, any_data):
    def derive_date_fields(ts):
        if ts is None:
            return [None] * 11
        delta = datetime(2024, 1, 1) - ts
        micros = (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        month_ends = (
            MonthEnd().rollforward(ts),
            MonthEnd().rollback(ts),
            ts + MonthEnd(2),
        )
        fields = (
            ts.year,
            ts.month,
            ts.date().isoformat(),
            micros,
            delta.days,
            delta.seconds,
        )
        return ts, *fields, ts + timedelta(12), *(end.date() for end in month_ends)

    expected = [
        (row["passenger_id"], *derive_date_fields(booked_at(row["booked_text"])))
        for row in read_parquet_rows(any_data, "passengers")
    ]
    assert_rows(free_text.booking_date_parse(spark, any_data), expected)


def test_date_format_inference_matches_explicit_formats(spark, data_dir):
    expected = []
    for row in read_parquet_rows(data_dir, "passengers"):
        text = row["booked_text"]
        month_first = booked_at(text)
        day_first = booked_at(text, BOOKING_FORMAT_PATTERNS[::-1])
        expected.append(
            (
                row["passenger_id"],
                text,
                month_first,
                day_first,
                month_first != day_first,
            )
        )
    assert_rows(free_text.booking_date_guess(spark, data_dir), expected)


def test_time_zone_conversion(spark, any_data):
    valid_zones = {"UTC", *(name for name in available_timezones() if "/" in name)}

    def convert_timestamp(ts, tz_name):
        if ts is None or tz_name not in valid_zones:
            return "unknown", None, None, None
        zone = ZoneInfo(tz_name)
        first, second = (
            ts.replace(tzinfo=zone, fold=fold).astimezone(UTC) for fold in (0, 1)
        )
        kind = (
            "plain" if first == second else "repeated" if first < second else "skipped"
        )
        shifted = first + timedelta(hours=2)
        conversions = [
            (first, UTC),
            (first, ZoneInfo("Europe/Berlin")),
            (shifted, zone),
        ]
        return kind, *(
            instant.astimezone(tz).replace(tzinfo=None) for instant, tz in conversions
        )

    expected = {
        (row["reading_id"], *convert_timestamp(row["read_at"], row["tz_name"]))
        for row in read_parquet_rows(any_data, "readings")
    }
    assert_rows(readings_zone_convert(spark, any_data), expected)
