"""Inclusive ranges of business dates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def of(cls, day: date) -> Period:
        """Create a single-day period."""
        return cls(day, day)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def from_earliest(self, days: Iterable[date]) -> Period:
        """Return the part of the period from the earliest of ``days`` onwards; empty if ``days`` is empty."""
        return Period(max(min(days, default=date.max), self.first), self.last)

    def holds(self, column: str) -> Column:
        """Return a predicate that is true when the date in ``column`` falls within the period."""
        return F.col(column).between(self.first, self.last)

    def each_day(self) -> Column:
        """Return a column that explodes each row into one row per day of the period."""
        days = (
            F.sequence(F.lit(self.first), F.lit(self.last))
            if self
            else F.array().cast("array<date>")
        )
        return F.explode(days)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per day, with the date in ``on_date``."""
        return spark.range(1, numPartitions=1).select(self.each_day().alias("on_date"))

    def __contains__(self, day: object) -> bool:
        return isinstance(day, date) and self.first <= day <= self.last

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))


EMPTY_PERIOD = Period(date.max, date.min)


def group_consecutive_days(days: Iterable[date]) -> list[Period]:
    """Group ``days`` into the fewest contiguous periods that cover exactly those days, in chronological order."""
    periods: list[Period] = []
    for day in sorted(set(days)):
        if periods and periods[-1].last + ONE_DAY == day:
            periods[-1] = Period(periods[-1].first, day)
        else:
            periods.append(Period.of(day))
    return periods
