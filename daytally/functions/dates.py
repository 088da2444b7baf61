"""Date arithmetic. Timestamps are handled as epoch offsets, so results don't depend on the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    signum,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# A date's report runs, and its actuals are due, at 06:00 UTC on the next day.
REPORT_DELAY = timedelta(days=1, hours=6)

_GREGORIAN_REFORM_YEAR = 1582
_MAX_TIMESTAMP_DAYS = 10**8

# Rows can have any date, but only dates in this *calendar range* are enumerated or get their own partitions.
CALENDAR_YEARS = range(1970, 2100)
# A collection of dates, in which None represents both null and all dates outside the calendar range.
Dates = Collection[date | None]


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, it is exact for dates before 1582, which clock resets can produce."""
    return expr(f"DATE'{day.isoformat()}'")


def is_in_calendar_range(day: date | None) -> bool:
    """Check whether a date falls within ``CALENDAR_YEARS``."""
    return day is not None and day.year in CALENDAR_YEARS


def calendar_date_or_null(column: str) -> Column:
    """Return the date if it is within the calendar range, otherwise null."""
    return expr(f"if({_calendar_range_sql(column)}, `{column}`, NULL)")


def is_in_dates(column: str, dates: Dates) -> Column:
    """Check whether a date column matches one of ``dates``. Supports predicate pushdown."""
    literals = ", ".join(sorted(f"DATE'{day.isoformat()}'" for day in dates if day))
    # A pushed-down filter misses the ten days skipped by the Gregorian reform, so prevent pushdown for that year.
    can_push_down = not any(day and day.year == _GREGORIAN_REFORM_YEAR for day in dates)
    date_sql = (
        f"`{column}`"
        if can_push_down
        else f"date_from_unix_date(unix_date(`{column}`))"
    )
    is_listed = expr(f"{date_sql} IN ({literals})") if literals else lit(False)
    return (
        is_listed | expr(f"`{column}` IS NULL OR NOT ({_calendar_range_sql(column)})")
        if None in dates
        else is_listed
    )


def is_between(column: str, start: date | None, end: date | None) -> Column:
    """Check whether a date column is within an inclusive range. None leaves that end unbounded."""
    bounds = [
        f"`{column}` {op} DATE'{day.isoformat()}'"
        for op, day in ((">=", start), ("<=", end))
        if day
    ]
    return expr(" AND ".join([f"`{column}` IS NOT NULL", *bounds]))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def days_late(day: Column | str, received_at: Column | str) -> Column:
    """Return the number of days from a message's business date to its UTC arrival date."""
    return datediff(utc_date(received_at), day).cast("bigint")


def in_utc_month(instant: str, month: date | None) -> Column:
    """Check whether a timestamp is in the UTC month starting on ``month``, or outside the calendar range if None."""
    if month is None:
        return ~year(utc_date(instant)).between(CALENDAR_YEARS[0], CALENDAR_YEARS[-1])
    start = date_literal(month)
    return (col(instant) >= _offset_from_utc_midnight(start)) & (
        col(instant) < _offset_from_utc_midnight(add_months(start, 1))
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp at which a date starts in UTC."""
    return _offset_from_utc_midnight(date_literal(day))


def report_deadline(day: Column | str) -> Column:
    """Return the timestamp at which a date's report runs."""
    return _offset_from_utc_midnight(day, REPORT_DELAY)


def _offset_from_utc_midnight(
    day: Column | str, offset: timedelta = timedelta()
) -> Column:
    # Dates have a wider range than timestamps, so clamp extreme dates to avoid overflow.
    days = unix_date(day).cast("bigint")
    days = when(
        F.abs(days) > _MAX_TIMESTAMP_DAYS,
        signum(days).cast("bigint") * _MAX_TIMESTAMP_DAYS,
    ).otherwise(days)
    return timestamp_seconds(days * SECONDS_PER_DAY + int(offset.total_seconds()))


def _calendar_range_sql(column: str) -> str:
    return f"`{column}` >= DATE'{CALENDAR_YEARS[0]}-01-01' AND `{column}` <= DATE'{CALENDAR_YEARS[-1]}-12-31'"
