"""Numeric expressions and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, try_divide, when

from dialmart.functions.parsing import to_column

AMOUNT_TYPE = "decimal(18,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def non_negative(value: Column | str) -> Column:
    """Cast a duration to `bigint`, replacing null and negative values with 0."""
    return greatest(to_column(value).cast("bigint"), lit(0))


def handle_seconds() -> Column:
    """Return a call leg's handle time: the sum of talk, hold and wrap-up seconds."""
    return (
        non_negative("talk_seconds")
        + non_negative("hold_seconds")
        + non_negative("wrap_seconds")
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def to_amount(value: Column | str) -> Column:
    """Cast to a decimal amount with two decimal places, replacing null with 0.00."""
    return zero_if_null(value).cast(AMOUNT_TYPE)


def sum_amount(value: Column | str) -> Column:
    """Return the sum of amounts as a decimal, or 0.00 if there are no non-null values."""
    return to_amount(F.sum(value))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, to_column(value))))
