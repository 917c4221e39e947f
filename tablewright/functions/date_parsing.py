"""Parse timezone-naive timestamps from strings, using explicit formats or regex extraction."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, bind_once
from tablewright.functions.dates import from_epoch_micros, try_make_date
from tablewright.functions.strings import escape, matches_fully

# English month names; the first three letters are the abbreviation.
_MONTHS = (
    "january february march april may june july august september october november december"
).split()
# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
_CENTURY_PIVOT = 69

_MONTH = "(" + "|".join([*_MONTHS, "sept", *(name[:3] for name in _MONTHS)]) + r")\.?"
_DAY = r"(\d{1,2})(?:st|nd|rd|th)?"
_YEAR = r"(\d{4}|\d{2})"
_YEAR_FIRST = r"(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})"
_COMPACT = r"(?<![a-z#])(\d{4})(\d{2})(\d{2})"
_YEAR_LAST = rf"(\d{{1,2}})[-/.](\d{{1,2}})[-/.]{_YEAR}"
_MONTH_NAME_FIRST = rf"\b{_MONTH}[\s-]*{_DAY}[,\s-]+{_YEAR}"
_MONTH_NAME_SECOND = rf"{_DAY}[\s-]*(?:of\s+)?{_MONTH}[,\s-]*{_YEAR}"
_YEAR_THEN_MONTH_NAME = rf"(\d{{4}})[-/.\s]+{_MONTH}[-/\s]*{_DAY}"
# Rewrite compact ISO 8601 and ctime-style timestamps as a date followed by a separate time.
_NORMALIZATION_RULES = {
    r"(?<!\d)(\d{8})t(\d\d)(\d\d)(\d\d)(?!\d)": "$1 $2:$3:$4",
    r"(?<!\d)(\d{8})t(\d\d)(\d\d)(?!\d)": "$1 $2:$3",
    rf"\b{_MONTH} +{_DAY} +(\d\d?:[\d:.]+) +(?:(?![ap]m)\S{{3,5}} +)?(\d{{4}})\b": "$1 $2 $4 $3",
}
_TIME_OF_DAY = (
    r"(?<![\d:])(\d{1,2})(?=:\d|\s*[ap]\.?m\b)"
    r"(?::(\d{2})(?::(\d{2}(?:\.\d{1,6})?))?)?(?:\s*([ap])\.?m\b)?"
)


def parse_timestamp(column: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse with the first Spark datetime pattern that matches the whole string, or return null."""
    # Parse as UTC so that DST transitions in the session time zone can't shift the result.
    utc_text = F.concat(column, F.lit(" Z"))
    candidates = [
        F.when(
            matches_fully(column, _build_prefilter_regex(pattern)),
            F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")),
        )
        for pattern in formats
    ]
    return from_epoch_micros(F.unix_micros(F.coalesce(*candidates)))


def extract_timestamp(column: ColumnOrName, *, day_first: bool = False) -> Column:
    """Extract the first valid date from free text, with the time after it or else the one before.

    Supports dates like ``2023-03-05``, ``20230305``, ``3/5/23``, ``March 5th, 2023``,
    ``5 Mar 2023`` and ``2023-Mar-05``, times like ``21:05``, ``21:05:30.5`` and ``9:05 pm``, and
    timestamps like ``20230305T210500`` and ``Sun Mar 5 21:05:00 2023``. With ``day_first``,
    ``3/5/2023`` is parsed as 3 May. If the preferred field order gives an invalid date, the other
    is used. Returns null if there is no valid date or the time is invalid. Time zone names are
    ignored.
    """
    text = F.regexp_replace(F.lower(column), r"\h", " ")
    for pattern, replacement in _NORMALIZATION_RULES.items():
        text = F.regexp_replace(text, pattern, replacement)
    date_formats = [
        (_YEAR_FIRST, ["ymd"]),
        (_YEAR_LAST, ["dmy", "mdy"] if day_first else ["mdy", "dmy"]),
        (_MONTH_NAME_FIRST, ["mdy"]),
        (_MONTH_NAME_SECOND, ["dmy"]),
        (rf"{_YEAR_THEN_MONTH_NAME}(?!\w*,?\s+\d{{4}})", ["ymd"]),
        (_COMPACT, ["ymd"]),
    ]

    def extract_first_timestamp(text: Column) -> Column:
        def add_time_of_day(dates: Column) -> Column:
            first_date = F.get(dates, 0)
            next_date = F.get(
                F.filter(dates, lambda date: date["start"] >= first_date["end"]), 0
            )
            search_text = F.left(
                text, F.coalesce(next_date["start"] - 1, F.length(text))
            )
            after_date = F.substr(search_text, first_date["end"])
            time_text = F.when(after_date.rlike(_TIME_OF_DAY), after_date).otherwise(
                search_text
            )
            return first_date["date"].cast("timestamp_ntz") + bind_once(
                time_text, _extract_time_of_day
            )

        matches = F.concat(
            *(_find_dates(text, pattern, orders) for pattern, orders in date_formats)
        )
        return bind_once(F.sort_array(matches), add_time_of_day)

    return bind_once(text, extract_first_timestamp)


def _build_prefilter_regex(pattern: str) -> str:
    """Build a cheap regex that rejects most strings that would make Spark's parser throw."""

    def token_to_regex(token: re.Match) -> str:
        literal = token[1]
        letter = token[2]
        width = len(token[0])
        if letter is None:
            return escape(token[0] if literal is None else literal)
        if letter in "aE" or (letter == "M" and width > 2):
            return "[A-Za-z]+"
        if letter == "y" and width == 4:
            return r"(?!0000)\d{4}"
        return rf"\d{{1,{max(width, 2)}}}"

    return re.sub(r"'([^']*)'|([A-Za-z])\2*|.", token_to_regex, pattern)


def _find_dates(text: Column, pattern: str, field_orders: Sequence[str]) -> Column:
    """Return ``start``, ``end`` and ``date`` for each match valid in one of ``field_orders``."""
    bounded_pattern = rf"(?<!\d)(?<!\d:){pattern}(?!:?\d)"

    def parse_match(match: Column) -> Column:
        date = F.coalesce(
            *(_parse_date_match(match, pattern, order) for order in field_orders)
        )
        start = F.instr(text, match).alias("start")
        return F.struct(
            start, (start + F.length(match)).alias("end"), date.alias("date")
        )

    matches = F.transform(
        F.regexp_extract_all(text, F.lit(bounded_pattern), 0), parse_match
    )
    return F.filter(matches, lambda match: match["date"].isNotNull())


def _parse_date_match(match: Column, pattern: str, field_order: str) -> Column:
    anchored_pattern = rf"\A{pattern}\z"
    parts = {
        name: F.regexp_extract(match, anchored_pattern, group)
        for group, name in enumerate(field_order, 1)
    }
    year = parts["y"].cast("int")
    century = (
        F.when(F.length(parts["y"]) > 2, 0)
        .when(year >= _CENTURY_PIVOT, 1900)
        .otherwise(2000)
    )
    month_abbrs = F.lit(",".join(name[:3] for name in _MONTHS))
    month_from_name = F.find_in_set(F.left(parts["m"], F.lit(3)), month_abbrs)
    month = month_from_name if _MONTH in pattern else parts["m"].cast("int")
    fields = F.array(century + year, month, parts["d"].cast("int"))
    return bind_once(fields, lambda ymd: try_make_date(ymd[0], ymd[1], ymd[2]))


def _extract_time_of_day(text: Column) -> Column:
    def extract_number(group: int, data_type: str) -> Column:
        return F.concat(F.lit("0"), F.regexp_extract(text, _TIME_OF_DAY, group)).cast(
            data_type
        )

    hour = extract_number(1, "int")
    minute = extract_number(2, "int")
    second = extract_number(3, "decimal(8,6)")
    am_pm = F.regexp_extract(text, _TIME_OF_DAY, 4)
    pm_offset = F.when(am_pm == "p", 12).otherwise(0)
    hour = F.when(am_pm == "", hour).when(hour <= 12, hour % 12 + pm_offset)
    is_valid = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(is_valid, F.make_dt_interval(F.lit(0), hour, minute, second))
