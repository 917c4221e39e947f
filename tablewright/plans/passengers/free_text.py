"""Parse and clean free-text passenger fields: email addresses, names and booking dates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import dates, strings
from tablewright.functions.columns import evaluate_once
from tablewright.functions.date_parsing import extract_timestamp, parse_timestamp
from tablewright.functions.patterns import find_all, first_match, replace_matches
from tablewright.plans.passengers.exploration import KEY, load_passengers

# The pattern captures an email's username, domain and suffix; the template labels each group.
EMAIL_PATTERN = r"([A-Z0-9._%+-]+)@([A-Z0-9.-]+)\.([A-Z]{2,4})"
EMAIL_PARTS_TEMPLATE = r"Username: \1, Domain: \2, Suffix: \3"
# Anchor matches to the start of a token or the end of the previous match. This finds the same
# addresses, but keeps the search time linear in the length of a long token.
_EMAIL_SEARCH_PATTERN = rf"(?i)(?:\G|(?<![A-Z0-9._%+-])){EMAIL_PATTERN}"

BOOKING_FORMATS = [
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "MMM d, yyyy h:mm a",
]
DEPARTURE = datetime(2024, 1, 1)
PAYMENT_TERM = timedelta(days=12)


def contact_email_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every email address from the contact text, with its capture groups and offsets."""
    group_names = ["user_name", "domain_name", "suffix"]
    matches = F.posexplode(
        find_all("contact", _EMAIL_SEARCH_PATTERN, group_names)
    ).alias("match_no", "match")
    contacts = load_passengers(spark, data_dir).filter(F.col("contact").contains("@"))
    return contacts.select(KEY, matches).select(
        KEY,
        "match_no",
        F.col("match.text").alias("address"),
        *(f"match.{group_name}" for group_name in group_names),
        F.col("match.start").alias("start_pos"),
        F.col("match.end").alias("end_pos"),
        (F.col("match.start") == 0).alias("at_start"),
    )


def contact_first_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's first email address, its host, and whether the text starts with it."""
    first_email = first_match(
        "contact", _EMAIL_SEARCH_PATTERN, ["user_name", "domain_name", "suffix"]
    )
    matched = load_passengers(spark, data_dir).withColumn(
        "first", evaluate_once(first_email)
    )
    return matched.select(
        KEY,
        F.col("first.text").alias("address"),
        F.concat("first.domain_name", F.lit("."), "first.suffix").alias("host"),
        (F.col("first.start") == 0).alias("at_start"),
    )


def contact_email_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact text with email addresses redacted, and with them split into labeled parts."""
    return load_passengers(spark, data_dir).select(
        KEY,
        F.regexp_count("contact", F.lit(_EMAIL_SEARCH_PATTERN)).alias("n_addresses"),
        replace_matches("contact", _EMAIL_SEARCH_PATTERN, "REDACTED").alias("redacted"),
        replace_matches("contact", _EMAIL_SEARCH_PATTERN, EMAIL_PARTS_TEMPLATE).alias(
            "rewritten"
        ),
    )


def contact_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, trim and search the contact text, and normalize the case of passenger names."""
    parts = F.transform(strings.split_on("contact", ","), strings.strip)
    passengers = load_passengers(spark, data_dir).withColumn("pieces", parts)
    return passengers.select(
        KEY,
        "pieces",
        F.array_join("pieces", "::").alias("joined"),
        strings.count_occurrences("contact", ",").alias("n_commas"),
        strings.find("contact", ",").alias("first_comma"),
        strings.replace_text("contact", ",", "").alias("no_commas"),
        F.col("contact").contains(".org").alias("has_org"),
        F.split("contact", r"\s+").alias("tokens"),
        strings.title_case("full_name").alias("name_title"),
        F.upper(strings.slice_text("full_name", stop=4)).alias("name_short"),
    )


def booking_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse booking timestamps with the first matching format and add derived date columns.

    ``days_before`` and ``seconds_rest`` together give the time remaining until departure.
    """
    booked_at = parse_timestamp(F.trim("booked_text"), BOOKING_FORMATS)
    passengers = load_passengers(spark, data_dir).withColumn(
        "booked_at", evaluate_once(booked_at)
    )
    booking_date = F.col("booked_at").cast("date")
    days_before, seconds_rest = dates.elapsed_days_and_seconds(
        "booked_at", dates.timestamp_ntz_literal(DEPARTURE)
    )
    return passengers.select(
        KEY,
        "booked_at",
        F.year(booking_date).alias("booked_year"),
        F.month(booking_date).alias("booked_month"),
        booking_date.cast("string").alias("day_text"),
        dates.to_epoch_micros("booked_at").alias("epoch_micros"),
        days_before.alias("days_before"),
        seconds_rest.alias("seconds_rest"),
        (F.col("booked_at") + PAYMENT_TERM).alias("due_at"),
        dates.month_end_on_or_after(booking_date).alias("month_end_next"),
        dates.month_end_on_or_before(booking_date).alias("month_end_prev"),
        dates.add_month_ends(booking_date, 2).alias("second_month_end"),
    )


def booking_date_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse booking timestamps by inferring their format, both month-first and day-first.

    ``is_ambiguous`` flags rows where the two results differ.
    """
    timestamp_columns = {
        "booked_at": extract_timestamp("booked_text"),
        "booked_at_day_first": extract_timestamp("booked_text", day_first=True),
    }
    parsed = (
        load_passengers(spark, data_dir)
        .select(KEY, "booked_text")
        .withColumns(timestamp_columns)
    )
    return parsed.withColumn("is_ambiguous", ~F.equal_null(*timestamp_columns))
