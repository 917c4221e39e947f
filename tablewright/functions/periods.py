"""Calendar periods: months, quarters and years.

A period is encoded as an integer ordinal counted from year 0. Adding ``n`` advances it by ``n``
periods, and subtracting two ordinals gives the number of periods between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Frequency:
    """A period frequency: its length in months and the patterns that format and parse its name."""

    months: int
    name_format: str
    name_pattern: str

    @property
    def per_year(self) -> int:
        """Number of periods per year."""
        return 12 // self.months

    def of_fields(self, year: ColumnOrName, period_of_year: ColumnOrName) -> Column:
        """Build a period from a year and a one-based period number; null if out of range."""
        year = as_column(year)
        period_of_year = as_column(period_of_year)
        is_valid = year.between(1, 9999) & period_of_year.between(1, self.per_year)
        return F.when(is_valid, year * self.per_year + period_of_year - 1)

    def of_date(self, date: ColumnOrName) -> Column:
        """Return the period that contains the date."""
        return F.year(date) * self.per_year + ((F.month(date) - 1) / self.months).cast(
            "int"
        )

    def parse(self, name: ColumnOrName) -> Column:
        """Parse a name like ``2022-05``, ``2022-5``, ``2022Q2`` or ``2022-q2``; null if invalid."""
        year, period_of_year = (
            F.regexp_extract(name, rf"\A{self.name_pattern}\z", n) for n in (1, 2)
        )
        return self.of_fields(
            year.try_cast("int"), F.coalesce(period_of_year.try_cast("int"), F.lit(1))
        )

    def name(self, period: ColumnOrName) -> Column:
        """Format the period as a string, such as ``2022-05``, ``2022Q2`` or ``2022``."""
        formatted = F.format_string(
            self.name_format, self._year(period), self._index(period) + 1
        )
        return F.when(F.isnotnull(period), formatted)

    def first_day(self, period: ColumnOrName) -> Column:
        """Return the first date of the period."""
        return F.make_date(
            self._year(period), self._index(period) * self.months + 1, F.lit(1)
        )

    def last_day(self, period: ColumnOrName) -> Column:
        """Return the last date of the period."""
        return F.date_sub(self.first_day(as_column(period) + 1), 1)

    def convert(
        self, period: ColumnOrName, target: Frequency, *, end: bool = True
    ) -> Column:
        """Convert to ``target`` using the period's last day, or its first if ``end`` is false."""
        return target.of_date(self.last_day(period) if end else self.first_day(period))

    def _year(self, period: ColumnOrName) -> Column:
        return (as_column(period) / self.per_year).cast("int")

    def _index(self, period: ColumnOrName) -> Column:
        return (as_column(period) % self.per_year).cast("int")


MONTH = Frequency(1, "%04d-%02d", r"(\d{4})-(\d{1,2})")
QUARTER = Frequency(3, "%04dQ%d", r"(\d{4})-?[Qq](\d)")
YEAR = Frequency(12, "%04d", r"(\d{4})()")
