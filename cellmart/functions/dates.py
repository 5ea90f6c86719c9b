"""Date ranges and calendar arithmetic, independent of the session time zone."""

import calendar
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
END_OF_TIME = date(9999, 12, 31)

# Day and month names are padded to the length of "Wednesday" and "September".
NAME_WIDTH = 9


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def midnight(day: date) -> datetime:
    """Return the start of the day as a datetime."""
    return datetime.combine(day, time.min)


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __str__(self) -> str:
        return f"{self.first}:{self.last}"

    @classmethod
    def days_ending(cls, last: date, days: int) -> "Period":
        """Return the period of ``days`` days ending on ``last``, inclusive."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def months_ending(cls, last: date, months: int) -> "Period":
        """Return the period of ``months`` months ending on ``last``, inclusive."""
        return cls(add_months(last + ONE_DAY, -months), last)

    @classmethod
    def months_after(cls, day: date, months: int) -> "Period":
        """Return the period of ``months`` months starting the day after ``day``."""
        return cls(day + ONE_DAY, add_months(day + ONE_DAY, months) - ONE_DAY)

    @classmethod
    def month_of(cls, day: date) -> "Period":
        """Return the calendar month containing ``day``."""
        first = day.replace(day=1)
        return cls(first, add_months(first, 1) - ONE_DAY)

    def month_starts(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [
            add_months(self.first.replace(day=1), offset) for offset in range(months)
        ]

    def mondays(self) -> list[date]:
        """Return every Monday in the period."""
        offsets = range(-self.first.weekday() % 7, (self.last - self.first).days + 1, 7)
        return [self.first + timedelta(days=offset) for offset in offsets]

    def contains(self, day: Column) -> Column:
        """Return true if ``day`` is within the period, or null if ``day`` is null."""
        return day.between(self.first, self.last)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` alone would apply a time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(day: Column) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def ceil_to_day(timestamp: Column) -> Column:
    """Round a timestamp up to a date; exactly midnight keeps its own date."""
    day = F.to_date(timestamp)
    return F.when(timestamp == day.cast("timestamp_ntz"), day).otherwise(
        F.date_add(day, 1)
    )


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday on or before it."""
    return F.trunc(day, "week")


def month_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def completed_years(start_date: Column, as_of: date) -> Column:
    """Return the full years from ``start_date`` to ``as_of``, incrementing on each anniversary."""
    return F.floor((date_key(F.lit(as_of)) - date_key(start_date)) / 10000)


def completed_months(start_date: Column, as_of: date) -> Column:
    """Return the full months from ``start_date`` to ``as_of``.

    The last day of a shorter month completes the month, so March 31 to April 30 counts as one.
    """
    months = month_index(F.lit(as_of)) - month_index(start_date)
    if as_of == Period.month_of(as_of).last:
        return months
    return months - (F.dayofmonth(start_date) > as_of.day).cast("int")


def effective_end_date(end_date: Column) -> Column:
    """Replace a null end date with the ``END_OF_TIME`` sentinel so it can be compared."""
    return F.coalesce(end_date, F.lit(END_OF_TIME))


def not_ended(end_date: Column, as_of: date | Column) -> Column:
    """Return true if the inclusive end date is null or on or after ``as_of``. Never null."""
    return end_date.isNull() | (end_date >= as_of)


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(day) >= 5


def quarter_label(day: Column) -> Column:
    """Return the quarter as 'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def day_name(day: Column) -> Column:
    """Return the English weekday name, right-padded to ``NAME_WIDTH``."""
    return F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ")


def month_name(day: Column) -> Column:
    """Return the English month name, right-padded to ``NAME_WIDTH``."""
    return F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ")
