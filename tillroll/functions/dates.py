"""Range, period, week and calendar helpers for sale dates stored as Julian day numbers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Julian day number of 1970-01-01.
UNIX_EPOCH_DAY = 2440588

# First days of sales periods 1 to 4: 1999-11-02, 2000-01-03, 2000-08-02 and 2000-11-02.
PERIOD_CUTS = (2451485, 2451547, 2451759, 2451851)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of Julian day numbers; empty if ``start`` is after ``end``."""

    start: int
    end: int

    @classmethod
    def of_dates(cls, start_date: date, end_date: date) -> "DateRange":
        """Create an inclusive range from two calendar dates."""
        epoch = date(1970, 1, 1)
        return cls(
            UNIX_EPOCH_DAY + (start_date - epoch).days,
            UNIX_EPOCH_DAY + (end_date - epoch).days,
        )

    @property
    def days(self) -> range:
        """All day numbers in the range."""
        return range(self.start, self.end + 1)

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` is within the range."""
        return day.between(self.start, self.end)


# Default date range for reports: 1999-08-01 to 2000-12-15.
REPORTING_RANGE = DateRange(2451392, 2451894)

# Default seasons for comparison reports: August to October of 1999 and 2000.
AUTUMN_1999 = DateRange(2451392, 2451484)
AUTUMN_2000 = DateRange(2451759, 2451850)

# Years 1 to 9999. An incorrect clock can produce sale dates outside this range.
CALENDAR_RANGE = DateRange.of_dates(date.min, date.max)


def period_of(day: Column, cuts: Sequence[int] = PERIOD_CUTS) -> Column:
    """Return the period index: the number of boundaries in ``cuts`` on or before ``day``.

    The first and last periods are unbounded.
    """
    if not cuts or any(earlier >= later for earlier, later in pairwise(cuts)):
        raise ValueError(
            f"period cuts must be one or more ascending day numbers, got {cuts}"
        )
    return sum((day >= cut).cast("int") for cut in cuts)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``, or null on 64-bit overflow."""
    return F.try_subtract(day, F.pmod(day, F.lit(7)))


def week_end(day: Column) -> Column:
    """Return the Sunday on or after ``day``, or null on 64-bit overflow."""
    return F.try_add(day, 6 - F.pmod(day, F.lit(7)))


def day_number(when: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` column to a Julian day number."""
    return F.unix_date(when.cast("date")).cast("bigint") + UNIX_EPOCH_DAY


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit(datetime)`` would apply the local time zone."""
    return F.lit(text).cast("timestamp_ntz")


def calendar_date(day: Column) -> Column:
    """Convert a Julian day number to a Gregorian date, or null outside years 1 to 9999."""
    days_since_epoch = (day - UNIX_EPOCH_DAY).cast("int")
    return F.when(CALENDAR_RANGE.holds(day), F.date_from_unix_date(days_since_epoch))


def month_of(day: Column) -> Column:
    """Return the month as a ``yyyymm`` partition key.

    Days are clamped to ``CALENDAR_RANGE``, and null maps to its first month. This keeps the
    cardinality below 120,000 for any input and makes the key monotonic in ``day``.
    """
    min_day = F.lit(CALENDAR_RANGE.start)
    max_day = F.lit(CALENDAR_RANGE.end)
    clamped_date = calendar_date(F.least(F.greatest(day, min_day), max_day))
    return F.year(clamped_date) * 100 + F.month(clamped_date)
