"""UTC calendar arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from roamlake.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range. Omitting a bound leaves that side unbounded."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the range from {self.first} to {self.last} has no days")

    @classmethod
    def lookback(cls, run_date: date, depth: int) -> DayRange:
        """Return the range of ``depth`` days ending on ``run_date``."""
        return cls(run_date - timedelta(days=depth - 1), run_date)

    @classmethod
    def following(cls, run_date: date, num_days: int) -> DayRange:
        """Return the range of ``num_days`` days starting the day after ``run_date``."""
        return cls(run_date + timedelta(days=1), run_date + timedelta(days=num_days))

    @classmethod
    def of_day_numbers(cls, first: int, last: int) -> DayRange:
        """Build a range from two epoch days. A bound outside Python's date range is treated as unbounded."""
        ordinals = (
            min(max(EPOCH.toordinal() + epoch_day, 1), date.max.toordinal())
            for epoch_day in (first, last)
        )
        return cls(*map(date.fromordinal, ordinals))

    @classmethod
    def parse(cls, text: str) -> DayRange:
        """Read ``2022-05-31`` or ``2022-05-01..2022-05-31``, the form that ``str`` gives."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def merged(cls, ranges: Iterable[DayRange]) -> list[DayRange]:
        """Merge overlapping ranges into a sorted list of disjoint ranges."""
        result: list[DayRange] = []
        for day_range in sorted(ranges, key=lambda r: r.first):
            if result and result[-1].overlaps(day_range):
                result[-1] = cls(result[-1].first, max(result[-1].last, day_range.last))
            else:
                result.append(day_range)
        return result

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def overlaps(self, other: DayRange) -> bool:
        return self.first <= other.last and other.first <= self.last

    def covers(self, day: ColumnOrName = "date") -> Column:
        """Return whether a date column falls within the range."""
        first, last = (
            F.lit(str(bound)).cast("date") for bound in (self.first, self.last)
        )
        start_condition = (
            F.lit(True) if self.first == date.min else as_column(day) >= first
        )
        return (
            start_condition
            if self.last == date.max
            else start_condition & (as_column(day) <= last)
        )


def midnight_after(day: date) -> datetime:
    """Return midnight UTC at the start of the next day."""
    return datetime.combine(day + timedelta(days=1), time(), timezone.utc)


def time_bucket(
    ts: ColumnOrName, bucket_seconds: int, shift_seconds: int = 0
) -> Column:
    """Return the index of the time bucket containing ``ts`` plus the shift, counted from the Unix epoch."""
    return F.floor((F.unix_seconds(ts) + shift_seconds) / bucket_seconds)


def utc_day(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(ts, DAY_SECONDS).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    return F.pmod(time_bucket(ts, HOUR_SECONDS), F.lit(24)).cast("int")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def to_local_time(ts: ColumnOrName, tz: ColumnOrName = "timezone") -> Column:
    """Shift ``ts`` so that, rendered in UTC, it shows the wall-clock time in ``tz``; null if ``tz`` is null."""
    return F.from_utc_timestamp(ts, as_column(tz))
