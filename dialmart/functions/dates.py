"""Date and time helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    date_format,
    datediff,
    dayofweek,
    dayofyear,
    explode,
    lit,
    make_dt_interval,
    quarter,
    sequence,
    timestamp_diff,
    transform,
    trunc,
    year,
)

from dialmart.functions.parsing import to_column

SUNDAY, SATURDAY = 1, 7


def to_day(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def start_of_month(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_day(day), "month")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(day) * 12 + F.month(day)


def sunday_week_number(day: Column | str) -> Column:
    """Return the week of the year, with weeks starting on Sunday. Days before the first Sunday are in week 0."""
    last_sunday = dayofyear(day) - (dayofweek(day) - SUNDAY)
    return ceil(last_sunday / 7).cast("int")


def quarter_year_label(day: Column | str) -> Column:
    """Format a date as its quarter and year, e.g. `Q3,2025`."""
    return concat(
        lit("Q"), quarter(day).cast("string"), lit(","), year(day).cast("string")
    )


def month_year_label(day: Column | str) -> Column:
    """Format a date as its month and year, e.g. `March-2025`."""
    return date_format(day, "MMMM-yyyy")


def floor_timestamp(timestamp: Column | str, minutes: int) -> Column:
    """Round a `timestamp_ntz` down to a multiple of `minutes` within its hour."""
    minute = F.minute(timestamp) - F.minute(timestamp) % minutes
    return to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp), mins=minute
    )


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    return explode(
        transform(sequence(lit(0), datediff(end, start), lit(1)), lambda n: start + n)
    )


def explode_hours(start: Column, end: Column) -> Column:
    """Generate one row per hour from `start` to `end`, inclusive, with both truncated to the hour."""
    hours = sequence(
        lit(0), timestamp_diff("HOUR", floor_timestamp(start, 60), end).cast("int")
    )
    return explode(
        transform(
            hours,
            lambda hour: floor_timestamp(start, 60) + make_dt_interval(hours=hour),
        )
    )


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def shift_month(day: date, months: int) -> date:
    """Shift `day` by `months` and return the first day of the resulting month."""
    years, month = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month + 1, 1)


def month_ends(start: date, end: date) -> list[date]:
    """Return the month-end dates from `start` to `end`, inclusive."""
    return [day for day in date_range(start, end) if (day + timedelta(days=1)).day == 1]
