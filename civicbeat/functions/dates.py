"""Day keys and calendar parts.

Incident times are instants (``timestamp``); their day is the UTC calendar
day whatever the session time zone, so it is computed from microseconds
since the epoch.  Weather readings carry local wall-clock times
(``timestamp_ntz``) whose day is simply their date part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(instant: Column) -> Column:
    """UTC calendar date of a ``timestamp`` column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_day(wall_clock: Column) -> Column:
    """Date part of a ``timestamp_ntz`` (or date) column."""
    return F.to_date(wall_clock)


def day_key(day: Column) -> Column:
    """A date as its ``yyyyMMdd`` text key."""
    return F.date_format(day, "yyyyMMdd")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def year_start(day: Column) -> Column:
    return F.trunc(day, "year")


def unix_day_number(day: Column) -> Column:
    """Days from 1970-01-01 to a date, as a double (the x axis of trend lines)."""
    return F.unix_date(day).cast("double")


def calendar_columns(day: Column) -> list[Column]:
    """The twelve calendar-dimension columns derived from one date column.

    ``year_week`` counts Sunday-started weeks with a week 0 before the first
    Sunday of the year; ``year_day`` is the day of the month; fiscal year and
    quarter are the calendar ones; ``week_day`` is '0' (Sunday) to '6'.
    """
    dow = F.dayofweek(day)  # 1 = Sunday .. 7 = Saturday
    return [
        day_key(day).alias("date_id"),
        day.alias("full_date"),
        F.year(day).cast("bigint").alias("year"),
        F.floor((F.dayofyear(day) + F.lit(7) - dow) / F.lit(7)).cast("bigint").alias("year_week"),
        F.dayofmonth(day).cast("bigint").alias("year_day"),
        F.year(day).cast("bigint").alias("fiscal_year"),
        F.quarter(day).cast("string").alias("fiscal_qtr"),
        F.month(day).cast("bigint").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        (dow - F.lit(1)).cast("string").alias("week_day"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.when(dow.isin(1, 7), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("day_is_weekday"),
    ]
