"""Column functions for local (wall-clock) timestamps, with a time zone that can vary per row.

A nonexistent time in a clock-change gap (e.g. DST) is shifted forward by the length of the gap. An
ambiguous time in an overlap resolves to the earlier instant.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.strings import matches_fully

# Exclude SystemV names, which Java accepts but are not part of the IANA database.
_ZONE_NAME = r"UTC|(?!SystemV/)[A-Za-z]+(?:/[A-Za-z0-9_+-]+){1,2}"


def valid_zone_or_null(zone: ColumnOrName) -> Column:
    """Return ``zone`` if it is ``UTC`` or an exact IANA ``Area/Location`` name, otherwise null.

    Spark's conversions fail the job on an unknown zone, so validate names from input data first.
    """
    # Parsing returns null if the zone is missing from the executor's time zone database.
    probe = F.try_to_timestamp(F.concat(F.lit("2000-01-01 00:00:00 "), zone))
    return F.when(matches_fully(zone, _ZONE_NAME) & probe.isNotNull(), as_column(zone))


def to_utc(time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a local timestamp in ``zone`` to UTC."""
    return F.convert_timezone(as_column(zone), F.lit("UTC"), time)


def from_utc(time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), as_column(zone), time)


def add_elapsed(time: ColumnOrName, zone: ColumnOrName, duration: timedelta) -> Column:
    """Add an elapsed ``duration`` to a local timestamp in ``zone``, allowing for offset changes."""
    return from_utc(to_utc(time, zone) + duration, zone)


def classify_local_time(time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Label a time ``skipped`` (gap), ``repeated`` (overlap), ``plain`` or ``unknown`` (null)."""
    time, day = as_column(time), timedelta(days=1)
    instant = to_utc(time, zone)
    # An ambiguous time is also valid under the post-transition offset, sampled one day later.
    later_offset = from_utc(instant + day, zone) - (instant + day)
    second_instant = time - later_offset
    return (
        F.when(instant.isNull(), "unknown")
        .when(from_utc(instant, zone) != time, "skipped")
        .when(
            (second_instant > instant) & (from_utc(second_instant, zone) == time),
            "repeated",
        )
        .otherwise("plain")
    )
