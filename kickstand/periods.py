"""Date ranges and calendar helpers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        """Return the period of ``days`` days ending on ``last``, inclusive."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def after(cls, day: date, days: int) -> Period:
        """Return the period of ``days`` days starting the day after ``day``."""
        return cls(day + timedelta(days=1), day + timedelta(days=days))

    @property
    def days(self) -> int:
        """The number of days in a bounded period."""
        if self.first is None or self.last is None:
            raise ValueError("An open period has no length")
        return max((self.last - self.first).days + 1, 0)

    def with_history(self, days: int) -> Period:
        """Return this period extended by a lookback of ``days`` days."""
        return Period(self.first and self.first - timedelta(days=days), self.last)

    def overlap(self, other: Period) -> Period:
        start_dates = filter(None, (self.first, other.first))
        end_dates = filter(None, (self.last, other.last))
        return Period(max(start_dates, default=None), min(end_dates, default=None))

    def dates(self) -> Column:
        """Return the dates of a bounded period as an array column."""
        if not self.days:
            return F.array().cast("array<date>")
        return F.sequence(F.lit(self.first), F.lit(self.last))

    def covers(self, column: str) -> Column:
        """Return whether a date column is in the period, as a predicate that can be pushed down to Parquet."""
        predicate = F.lit(True)
        if self.first is not None:
            predicate &= F.col(column) >= self.first
        if self.last is not None:
            predicate &= F.col(column) <= self.last
        return predicate


ALL_TIME = Period()


def start_of_week(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def day_before(day: date) -> date:
    return day - timedelta(days=1)


def utc_today() -> date:
    return datetime.now(timezone.utc).date()
