"""Helpers for date ranges and lists of dates."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MONTH = "2024-01"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. It is empty if `end` precedes `start`."""

    start: date
    end: date

    @classmethod
    def month(cls, text: str) -> Period:
        """Parse a calendar month in `yyyy-MM` format."""
        try:
            start = datetime.strptime(text, "%Y-%m").date()
        except ValueError:
            raise ValueError(f"{text!r} is not a month like {DEFAULT_MONTH}") from None
        return cls(
            start, start.replace(day=calendar.monthrange(start.year, start.month)[1])
        )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period in `yyyy-MM-dd..yyyy-MM-dd` format."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def week_from(cls, start: date) -> Period:
        """Return the seven-day period beginning on `start`."""
        return cls(start, start + timedelta(days=6))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return max((self.end - self.start).days + 1, 0)

    def previous(self) -> Period:
        """Return the period of the same length that ends the day before this one starts."""
        length = timedelta(days=self.days)
        return Period(self.start - length, self.end - length)

    def holds(self, date_col: str = "date") -> Column:
        """Return a predicate matching rows whose `date_col` falls within the period."""
        return F.col(date_col).between(self.start, self.end)

    def day_names(self) -> list[str]:
        """Return the period's dates as `yyyy-MM-dd` strings."""
        return [str(self.start + timedelta(days=offset)) for offset in range(self.days)]

    def dates(self) -> Column:
        """Return the period's dates as an array column."""
        return F.slice(F.sequence(F.lit(self.start), F.lit(self.end)), 1, self.days)


DEFAULT_PERIOD = Period(date(2024, 1, 5), date(2024, 1, 20))
DEFAULT_WEEK = Period.week_from(date(2024, 1, 25))


def collect_distinct_dates(df: DataFrame) -> list[str]:
    """Collect the distinct dates in `df` as sorted `yyyy-MM-dd` strings.

    There is at most one entry per calendar day, so the result is small enough for the driver.
    """
    dates_df = df.select("date").distinct()
    return sorted(
        day for (day,) in dates_df.select(F.col("date").cast("string")).collect()
    )


def on_dates(days: Iterable[str]) -> Column:
    """Return a predicate matching rows whose `date` is in `days`, given as `yyyy-MM-dd`."""
    return F.col("date").isin([F.expr(f"DATE '{day}'") for day in days])
