"""Functions for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.numeric import floor_divide

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the driver's local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a naive timestamp, interpreted as UTC, to microseconds since the Unix epoch."""
    return F.call_function(
        "div",
        as_column(timestamp) - timestamp_ntz_literal(_EPOCH),
        F.expr(_ONE_MICROSECOND),
    )


def from_epoch_micros(epoch_micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a naive timestamp; the inverse of ``to_epoch_micros``."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(_ONE_MICROSECOND) * as_column(
        epoch_micros
    )


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its fields, or return null if it is invalid or outside years 1 to 9999."""
    in_range = year.between(1, 9999) & month.between(1, 12) & (day >= 1)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    is_valid_day = (day <= 28) | (day <= days_in_month)
    return F.when(in_range, F.when(is_valid_day, F.make_date(year, month, day)))


def date_from_number(column: ColumnOrName, first_year: int = 1000) -> Column:
    """Convert a ``yyyyMMdd`` number to a date, null if invalid. Needs eight digits by default."""
    number = as_column(column)
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = (number % 100).cast("int")
    return F.when(
        number.between(first_year * 10_000, 99_999_999), try_make_date(year, month, day)
    )


def format_timestamp_ntz(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a naive timestamp with a Spark datetime pattern.

    ``F.date_format`` converts through the session time zone, which shifts timestamps that fall in
    a DST gap. The JSON writer formats them unchanged.
    """
    record = F.struct(as_column(timestamp).cast("timestamp_ntz").alias("time"))
    return F.get_json_object(
        F.to_json(record, {"timestampNTZFormat": pattern}), "$.time"
    )


def elapsed_days_and_seconds(
    start: ColumnOrName, end: ColumnOrName
) -> tuple[Column, Column]:
    """Return the days from ``start`` to ``end``, rounded down, and the remaining whole seconds."""
    elapsed_micros = to_epoch_micros(end) - to_epoch_micros(start)
    day_micros = duration_to_micros(timedelta(days=1))
    second_micros = duration_to_micros(timedelta(seconds=1))
    return floor_divide(elapsed_micros, day_micros).cast("int"), (
        F.pmod(elapsed_micros, day_micros) / second_micros
    ).cast("int")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def month_end_on_or_after(date: ColumnOrName) -> Column:
    """Return the nearest month end on or after the date."""
    return F.last_day(date)


def month_end_on_or_before(date: ColumnOrName) -> Column:
    """Return the nearest month end on or before the date."""
    return F.date_sub(F.trunc(F.date_add(date, 1), "month"), 1)


def add_month_ends(date: ColumnOrName, n: int) -> Column:
    """Return the ``n``-th month end strictly after the date, or before it if ``n`` is negative."""
    start = month_end_on_or_before(date) if n > 0 else month_end_on_or_after(date)
    return F.last_day(F.add_months(start, n))


def is_weekday(date: ColumnOrName) -> Column:
    """Check whether the date falls on Monday to Friday, ignoring holidays."""
    return F.weekday(date) <= FRIDAY


def is_day_of_week(
    date: ColumnOrName, day: int, week_of_month: int | None = None
) -> Column:
    """Check whether the date is the given day of the week, optionally the n-th in its month."""
    matches_day = F.weekday(date) == day
    if week_of_month is None:
        return matches_day
    return matches_day & F.dayofmonth(date).between(
        7 * week_of_month - 6, 7 * week_of_month
    )


def is_month_end(date: ColumnOrName) -> Column:
    """Check whether the date is the last day of its month."""
    return as_column(date) == F.last_day(date)


def is_last_weekday_of_month(date: ColumnOrName) -> Column:
    """Check whether the date is the last weekday (Monday to Friday) of its month."""
    month_end = F.last_day(date)
    weekend_days = F.greatest(F.weekday(month_end) - FRIDAY, F.lit(0))
    return as_column(date) == F.date_sub(month_end, weekend_days)
