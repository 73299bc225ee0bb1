"""Parse and format date and time strings. Invalid input yields null, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railstar.functions.columns import ColumnOrName, as_column

MINUTES_PER_DAY = 1440

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_HHMM_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]"


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def iso_week(date: ColumnOrName) -> Column:
    """Return the ISO week with its week-based year, such as ``2025-W01`` for 30 December 2024."""
    return F.format_string(
        "%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), date), F.weekofyear(date)
    )


def minute_of_day(text: ColumnOrName, *, half_minutes: bool = False) -> Column:
    """Parse a strict ``HHmm`` time into minutes since midnight, returning null if invalid.

    With ``half_minutes``, a working time with an ``H`` suffix is accepted and rounded down.
    """
    text = as_column(text)
    hhmm = F.substring(text, 1, 4).try_cast("int")
    hours = F.substring(text, 1, 2).try_cast("int")
    return F.when(
        text.rlike(_HHMM_PATTERN + (r"H?\z" if half_minutes else r"\z")),
        hhmm - hours * 40,
    )


def parse_working_time(text: ColumnOrName) -> Column:
    """Parse a working time into minutes since midnight, returning null if invalid.

    An ``H`` suffix adds half a minute.
    """
    half_minute = F.when(as_column(text).endswith("H"), 0.5).otherwise(0.0)
    return minute_of_day(text, half_minutes=True) + half_minute


def hour_of(minute: ColumnOrName) -> Column:
    """Convert minutes since midnight to the hour of the day."""
    return (as_column(minute) / 60).cast("int")


def format_clock_time(minute: ColumnOrName) -> Column:
    """Format minutes since midnight as ``HHmm``."""
    return F.lpad(
        (hour_of(minute) * 100 + as_column(minute) % 60).cast("string"), 4, "0"
    )
