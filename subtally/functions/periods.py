"""The reporting calendar.

Times are local wall-clock times (`timestamp_ntz`), and nothing here depends on the session's zone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_add,
    date_format,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    trunc,
)

from subtally.conventions import REPORT_HOUR

ONE_DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_date(value: date | str) -> date:
    """A date, given as such or as text like '2024-11-06'. Any other text is an error."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(value)):
        raise ValueError(f"{value!r} is not a date of the form YYYY-MM-DD")
    return date.fromisoformat(value)


def yesterday() -> date:
    """The day that a run started today reports on."""
    return date.today() - ONE_DAY


def first_of_month(day: date, offset: int = 0) -> date:
    """The first day of the month that lies `offset` months after that of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DayRange:
    """The calendar days from `first` through `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"reversed range: {self.first} is after {self.last}")

    @classmethod
    def of(cls, first: date | str, last: date | str | None = None) -> DayRange:
        """The range between two dates or ISO texts; one day if `last` is left out."""
        return cls(as_date(first), as_date(first if last is None else last))

    @classmethod
    def month_of(cls, day: date, offset: int = 0) -> DayRange:
        """The whole month of `day`, or the one `offset` months later."""
        return cls(
            first_of_month(day, offset), first_of_month(day, offset + 1) - ONE_DAY
        )

    @classmethod
    def year(cls, year: int) -> DayRange:
        """A whole calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def report_years(cls, report_date: date) -> DayRange:
        """The whole year of `report_date` and the year before."""
        return cls(date(report_date.year - 1, 1, 1), date(report_date.year, 12, 31))

    @classmethod
    def report_history(cls, report_date: date) -> DayRange:
        """The part of the two report years that has passed by the end of `report_date`."""
        return cls(date(report_date.year - 1, 1, 1), report_date)

    @classmethod
    def finished_months(cls, report_date: date) -> DayRange:
        """The months of the two report years before that of `report_date`."""
        return cls(
            date(report_date.year - 1, 1, 1), first_of_month(report_date) - ONE_DAY
        )

    @classmethod
    def year_to_date(cls, report_date: date) -> DayRange:
        """The year of `report_date` up to that day."""
        return cls(date(report_date.year, 1, 1), report_date)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def with_days_before(self, days: int) -> DayRange:
        """This range, starting `days` days earlier."""
        return DayRange(self.first - timedelta(days=days), self.last)

    def with_month_before(self) -> DayRange:
        """This range, starting on the first day of the month before."""
        return DayRange(first_of_month(self.first, -1), self.last)

    def contains(self, column: str) -> Column:
        """Whether a date or time falls in the range."""
        return (col(column) >= lit(self.first)) & is_on_or_before(column, self.last)

    def each_day(self) -> Column:
        """A generator that repeats a row for every day of the range."""
        return explode(sequence(lit(self.first), lit(self.last)))

    def each_month(self) -> Column:
        """A generator that repeats a row for the start of every month that the range touches."""
        return explode(month_sequence(lit(first_of_month(self.first)), lit(self.last)))


class DaySet(frozenset[date]):
    """Any calendar days."""

    def contains(self, column: str) -> Column:
        """Whether a date or time falls on one of the days."""
        if not self:
            return lit(False)
        span = DayRange(min(self), max(self))
        if len(span) == len(self):
            return span.contains(column)
        return span.contains(column) & to_date(column).isin(sorted(self))


Days = DayRange | DaySet


def is_on_or_before(column: str, last_day: date) -> Column:
    """Whether a date or time falls on or before `last_day`."""
    return col(column) < date_add(lit(last_day), 1)


def month_start(moment: Column | str) -> Column:
    """The first day of the month of a date or time."""
    return trunc(to_date(moment), "month")


def month_sequence(first: Column, last: Column) -> Column:
    """The array of dates from the month start `first` through `last`, one month apart."""
    return sequence(first, last, expr("INTERVAL 1 MONTH"))


def month_number(day: Column | str) -> Column:
    """Months since year 0, so that neighbouring months differ by 1 across year ends too."""
    return F.year(day) * 12 + F.month(day) - 1


def day_bit(moment: Column | str) -> Column:
    """One bit for the day of the month. `bit_or` gathers a month's distinct days in one number,
    with a plain partial aggregate and regardless of repeated rows."""
    return call_function("shiftleft", lit(1), dayofmonth(to_date(moment)) - 1)


def day_start(day: Column | str) -> Column:
    """The start of the day of a date or time."""
    return to_date(day).cast("timestamp_ntz")


def to_micros(moment: str) -> Column:
    """A local time as microseconds since 1970-01-01 on the same clock."""
    seconds = (col(moment) - expr(_EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def to_interval(length: timedelta) -> Column:
    """A length of time in whole seconds, to add to or subtract from a time."""
    return expr(f"INTERVAL {int(length.total_seconds())} SECONDS")


def report_run_time(day: Column | str) -> Column:
    """When the morning run that reports on the day of a date or time starts."""
    return day_start(day) + to_interval(timedelta(days=1, hours=REPORT_HOUR))


def format_file_date(day: date) -> str:
    """The day, month and year as they stand in output names, like '06112024'."""
    return f"{day:%d%m%Y}"


def period_columns(moment: str) -> dict[str, Column]:
    """The reporting calendar around a date or time column, for `DataFrame.withColumns`."""
    day = to_date(moment)
    first, last = month_start(day), F.last_day(day)
    return {
        "day": day,
        "previous_day": date_sub(day, 1),
        "month_start": first,
        "month_end": last,
        "days_in_month": dayofmonth(last),
        "days_left": datediff(last, day),
        "previous_month_start": add_months(first, -1),
        "year_ago_month_start": add_months(first, -12),
        "day_label": date_format(day, "yyyy-MM-dd"),
        "month_label": date_format(day, "yyyy-MM"),
        "file_stamp": date_format(day, "ddMMyyyy"),
    }
