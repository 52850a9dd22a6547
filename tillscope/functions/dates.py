"""Date and time expressions, all zone-free.

Sale times are local times without a zone (``TIMESTAMP_NTZ``). Every helper
here works on them without going through the session time zone, so a job
gives the same answer whatever zone the cluster runs in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first sale time as delivered: day-month-year hour:minute, zero padding optional.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})\z"


def parse_day_first(text: Column) -> Column:
    """Parse ``d-M-yyyy H:m`` text to TIMESTAMP_NTZ; null when it does not parse.

    Both ``02-05-2017 04:06`` and ``2-5-2017 4:06`` give 2 May 2017 04:06.
    Null, empty, differently laid out or impossible values (31 February,
    hour 24) give null rather than an error.
    """
    part = [F.regexp_extract(text, DAY_FIRST_PATTERN, i).cast("int") for i in range(1, 6)]
    day, month, year, hour, minute = part
    return F.when(
        text.rlike(DAY_FIRST_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def local_time(value: _dt.datetime) -> Column:
    """A constant TIMESTAMP_NTZ; from text, as a Python datetime would pass through the session's zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_day(ts: Column) -> Column:
    """The calendar date of a zone-free timestamp."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def week_label(monday: Column) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd`` for the Monday-to-Sunday week starting at ``monday``."""
    return F.concat(monday.cast("string"), F.lit("/"), F.date_add(monday, 6).cast("string"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def month_label(month: Column) -> Column:
    """``yyyy-MM`` for a month given by its first day."""
    return F.substring(month.cast("string"), 1, 7)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (floor).

    Subtracting two zone-free timestamps gives a day-time interval in plain
    elapsed time, so daylight saving never adds or drops an hour.
    """
    elapsed = end - start
    days = F.extract(F.lit("DAY"), elapsed).cast("bigint")
    return F.when(elapsed < F.make_dt_interval(days), days - 1).otherwise(days)


def add_days(ts: Column, days: int) -> Column:
    """``ts`` plus an exact number of 24-hour days."""
    return ts + F.make_dt_interval(F.lit(days))
