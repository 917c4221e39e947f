"""Date range filtering, calendar generation, downsampling and upsampling."""

from __future__ import annotations

import calendar
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.dates import (
    from_epoch_micros,
    duration_to_micros,
    to_epoch_micros,
)
from tablewright.functions.numeric import floor_divide
from tablewright.functions.periods import Frequency
from tablewright.operators.expand import expand_range, fill_gaps
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.series import with_series_columns

Side = Literal["left", "right"]


@dataclass(frozen=True)
class TimeSlice:
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that side unbounded."""

    first: date | None
    last: date | None

    @classmethod
    def parse(cls, text: str) -> TimeSlice:
        """Parse ``2021``, ``2022-05``, ``2023-01-06`` or a range such as ``2021:2022``.

        A partial date covers its whole period, and either end of a range may be omitted.
        """
        start, colon, end = text.partition(":")
        end = end if colon else start
        return cls(
            _parse_period(start)[0] if start else None,
            _parse_period(end)[1] if end else None,
        )

    def select(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter to rows within the range, using predicates that can be pushed down to the scan."""
        data_type = df.schema[time_column].dataType
        if self.first:
            df = df.filter(F.col(time_column) >= F.lit(self.first).cast(data_type))
        if self.last:
            df = df.filter(
                F.col(time_column) < F.date_add(F.lit(self.last), 1).cast(data_type)
            )
        return df


@dataclass(frozen=True)
class TimeBins:
    """Fixed-width bins anchored at the Unix epoch, so midnight-aligned if the width divides a day.

    ``closed`` is the inclusive edge. A bin is labelled with its ``label`` edge plus ``shift``.
    """

    width: timedelta
    closed: Side = "left"
    label: Side = "left"
    shift: timedelta = timedelta(0)

    def number(self, timestamp: ColumnOrName) -> Column:
        """Return the index of the bin that contains a wall-clock timestamp."""
        offset_micros = 1 if self.closed == "right" else 0
        return floor_divide(
            to_epoch_micros(timestamp) - offset_micros, duration_to_micros(self.width)
        )

    def start(self, bin_index: ColumnOrName) -> Column:
        """Return the wall-clock start time of a bin."""
        return from_epoch_micros(as_column(bin_index) * duration_to_micros(self.width))


def resample(
    df: DataFrame,
    time_column: str,
    bins: TimeBins,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
    *,
    keep_empty: bool = True,
) -> DataFrame:
    """Aggregate each series into bins identified by ``bin_start``, ``bin_end`` and ``bin_label``.

    With ``keep_empty``, empty bins between the first and last row of a series are included with
    null aggregates. Rows with a null key or timestamp are dropped.
    """
    binned_df = _aggregate_by_slot(
        df, bins.number(time_column), "_bin", aggregates, by, time_column, keep_empty
    )
    edges = {"left": bins.start("_bin"), "right": bins.start(F.col("_bin") + 1)}
    return binned_df.select(
        *by,
        edges["left"].alias("bin_start"),
        edges["right"].alias("bin_end"),
        (edges[bins.label] + bins.shift).alias("bin_label"),
        *aggregates,
    )


def resample_ohlc(
    df: DataFrame,
    time_column: str,
    bins: TimeBins,
    value_column: str,
    tiebreaker: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the open, high, low, close and value count of each non-empty bin."""
    sort_key = F.struct(time_column, tiebreaker, value_column)
    aggregates = {
        "open_value": F.min(sort_key)[value_column],
        "high_value": F.max(value_column),
        "low_value": F.min(value_column),
        "close_value": F.max(sort_key)[value_column],
        "n_values": F.count("*"),
    }
    return resample(
        df.filter(F.isnotnull(value_column)),
        time_column,
        bins,
        aggregates,
        by,
        keep_empty=False,
    )


def resample_periods(
    df: DataFrame,
    time_column: str,
    frequency: Frequency,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
    *,
    keep_empty: bool = True,
) -> DataFrame:
    """Aggregate like ``resample``, but by month, quarter or year, given in a ``period`` column."""
    return _aggregate_by_slot(
        df,
        frequency.of_date(time_column),
        "period",
        aggregates,
        by,
        time_column,
        keep_empty,
    )


def time_range(
    df: DataFrame,
    start: ColumnOrName | None,
    end: ColumnOrName | None,
    step: timedelta,
    name: str,
    *,
    periods: int | None = None,
) -> DataFrame:
    """Expand each row into a range of wall-clock timestamps spaced ``step`` apart.

    Exactly two of ``start``, ``end`` and ``periods`` must be given.
    """
    if sum(arg is None for arg in (start, end, periods)) != 1:
        raise ValueError("give exactly two of start, end and periods")
    step_micros = F.lit(duration_to_micros(step)).cast("long")
    if periods is None:
        num_steps = floor_divide(
            to_epoch_micros(end) - to_epoch_micros(start), step_micros
        )
    else:
        num_steps = F.lit(periods - 1)
    start_micros = (
        to_epoch_micros(end) - num_steps * step_micros
        if start is None
        else to_epoch_micros(start)
    )
    expanded_df = expand_range(df, F.lit(0), num_steps, name)
    return expanded_df.withColumn(
        name, from_epoch_micros(start_micros + F.col(name) * step_micros)
    )


def upsample_daily(
    df: DataFrame, date_column: str, by: Sequence[str], name: str
) -> DataFrame:
    """Forward-fill each series to daily frequency, with the calendar date in column ``name``.

    A series must have at most one row per date, which also bounds its length. Filter the result by
    a calendar predicate, such as ``is_weekday``, to get the latest row as of each matching date.
    """
    intervals_df = with_series_columns(
        df,
        by,
        [date_column],
        lambda series: {"_next_day": series.shift(date_column, -1)},
        short=True,
    )
    num_days = F.coalesce(F.datediff("_next_day", date_column), F.lit(1))
    return (
        intervals_df.withColumn(
            name, F.explode(F.sequence(F.lit(0), num_days - 1, F.lit(1)))
        )
        .withColumn(name, F.date_add(date_column, F.col(name)))
        .drop("_next_day")
    )


def _aggregate_by_slot(
    df: DataFrame,
    bin_expr: Column,
    name: str,
    aggregates: Mapping[str, Column],
    by: Sequence[str],
    time_column: str,
    keep_empty: bool,
) -> DataFrame:
    aggregated_df = (
        drop_null_keys(df, [*by, time_column])
        .groupBy(*by, bin_expr.alias(name))
        .agg(*(column.alias(alias) for alias, column in aggregates.items()))
    )
    return fill_gaps(aggregated_df, name, by) if keep_empty else aggregated_df


def _parse_period(text: str) -> tuple[date, date]:
    match [int(field) for field in text.split("-")]:
        case [year]:
            return date(year, 1, 1), date(year, 12, 31)
        case [year, month]:
            return date(year, month, 1), date(
                year, month, calendar.monthrange(year, month)[1]
            )
        case [year, month, day]:
            return date(year, month, day), date(year, month, day)
    raise ValueError(f"{text!r} is not a year, a month or a date")
