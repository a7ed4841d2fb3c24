"""Strict parsers for raw string columns. Malformed values become null instead of failing the job.

Spark's casts are too lenient (`2.0`, `2025-1-5`, `2025-01-05Tnoon`), so values must match a regex first.
Patterns end in `\\z` because `$` would allow a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_integer(text: Column | str) -> Column:
    """Return whether `text` is 1 to 18 ASCII digits, optionally surrounded by spaces."""
    return to_column(text).rlike(r"^ *[0-9]{1,18} *\z")


def readable_integer(text: Column | str) -> Column:
    """Parse `text` as a `bigint`, returning null if it fails `is_integer`."""
    return when(is_integer(text), to_column(text).try_cast("bigint"))


def readable_date(text: Column | str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    text = to_column(text)
    return when(text.rlike(rf"^{DAY_PATTERN}\z"), text.try_cast("date"))


def readable_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if invalid."""
    text = to_column(text)
    return when(
        text.rlike(rf"^{DAY_PATTERN} {TIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def leading_day(text: Column | str) -> Column:
    """Parse the `yyyy-MM-dd` prefix of `text` as a date, ignoring the rest."""
    return readable_date(substring(text, 1, len("yyyy-MM-dd")))
